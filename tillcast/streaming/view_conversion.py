"""View-to-payment conversion: views of a shop followed by a payment from the same account within an hour."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import interval
from tillcast.operators.counts import count_by_account_timestamp
from tillcast.operators.zones import Zoning, build_zone_filter
from tillcast.sources.batch_tables import AppendTable, TotalsTable
from tillcast.streaming.job import LOG_TABLES, StreamJob

MAX_WAIT = timedelta(hours=1)

_ACCOUNT_DAY_KEY = ["user_id", "shop_id", "view_date"]
_ZONING = Zoning(("shop_id", "user_id"), block_days=1)


class ViewConversionStream(StreamJob):
    """Count views and converted views per shop and day. A view and its payment may arrive in either order."""

    sources = LOG_TABLES
    columns = ("log_name", "shop_id", "user_id", "timestamp")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = TotalsTable(
            spark,
            f"{folder}/conversions",
            "shop_id bigint, view_date date, view_events bigint, converted_views bigint",
            {"view_events": "sum", "converted_views": "sum"},
        )
        self._instants = AppendTable(
            spark,
            f"{folder}/instants",
            "shop_id bigint, user_id bigint, timestamp timestamp_ntz, zone bigint, pays bigint, views bigint",
            sort_by=["zone"],
        )

    def absorb(self, batch_id: str, batch_df: DataFrame) -> None:
        event_counts = count_by_account_timestamp(
            batch_df.filter("user_id IS NOT NULL OR log_name = 'view'"), shuffle=False
        )
        new_events = self._instants.apply(batch_id, _ZONING.placed(event_counts))
        # A new payment can convert views from the preceding hour. Whether those views had already converted
        # depends on payments up to an hour after it.
        first_day, last_day = (
            (F.col("timestamp") + interval(offset)).cast("date")
            for offset in (-MAX_WAIT, MAX_WAIT)
        )
        lookup_zones = _ZONING.reach(
            new_events.filter("user_id IS NOT NULL"), first_day, last_day
        )
        stored_events = _ZONING.screened(
            self._instants.read(build_zone_filter(lookup_zones), before=batch_id),
            lookup_zones,
        )
        self.table.apply(batch_id, _compute_increments(new_events, stored_events))


def _compute_increments(new_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count new views and newly converted views per shop and day.

    ``stored_events`` may include events unrelated to ``new_events``; these do not affect the result.
    """
    all_events = new_events.withColumn("is_old", F.lit(False)).unionByName(
        stored_events.withColumn("is_old", F.lit(True))
    )
    dated_events = _assign_view_dates(all_events)
    is_old = F.col("is_old")
    is_payment = F.col("pays") > 0
    flagged_events = dated_events.withColumns(
        {
            "converts": _has_payment_within_max_wait(is_payment),
            "was_counted": is_old & _has_payment_within_max_wait(is_payment & is_old),
        }
    )
    return (
        flagged_events.filter(
            "views > 0 AND NOT was_counted AND (converts OR NOT is_old)"
        )
        .groupBy("shop_id", "view_date")
        .agg(
            F.expr("sum(IF(is_old, 0, views)) AS view_events"),
            F.expr("sum(IF(converts, views, 0)) AS converted_views"),
        )
    )


def _assign_view_dates(events: DataFrame) -> DataFrame:
    """Set ``view_date`` to the event date, and replicate payments to any earlier date whose views they can convert.

    Conversions can then be computed within (account, shop, day) partitions, which reduces skew from
    high-volume accounts. Only payments just after midnight are shuffled twice.
    """
    event_date = F.col("timestamp").cast("date")
    lookback_date = (F.col("timestamp") - interval(MAX_WAIT)).cast("date")
    days_back = F.when(
        F.col("pays") > 0, F.datediff(event_date, lookback_date)
    ).otherwise(0)
    exploded = events.withColumn("back", F.explode(F.sequence(F.lit(0), days_back)))
    views = F.when(F.col("back") == 0, F.col("views")).otherwise(0)
    return exploded.withColumns(
        {"view_date": F.date_sub(event_date, "back"), "views": views}
    ).drop("back")


def _has_payment_within_max_wait(is_payment: Column) -> Column:
    descending_window = Window.partitionBy(_ACCOUNT_DAY_KEY).orderBy(
        F.desc("timestamp")
    )
    time_to_payment = F.min(F.when(is_payment, F.col("timestamp"))).over(
        descending_window
    ) - F.col("timestamp")
    return F.coalesce(time_to_payment <= interval(MAX_WAIT), F.lit(False))


def stream_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs as streams and return each shop's daily views and how many converted within an hour."""
    return ViewConversionStream.replay(spark, data_dir)


STREAM_VIEW_CONVERSION_SQL = """
SELECT v.shop_id, v."timestamp"::DATE AS view_date, count(*) AS view_events,
    count(*) FILTER (p."timestamp" <= v."timestamp" + INTERVAL 1 HOUR) AS converted_views
FROM user_view v ASOF LEFT JOIN user_pay p
    ON p.shop_id = v.shop_id AND p.user_id = v.user_id AND p."timestamp" >= v."timestamp"
WHERE v.shop_id IS NOT NULL AND v."timestamp" IS NOT NULL GROUP BY ALL
"""
