"""Streaming payment traffic per city, aggregated over sliding windows that advance hourly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import hour_number_to_date, hour_number, hour_start
from tillcast.operators.counts import filter_countable_events
from tillcast.operators.dimension import get_group_memberships
from tillcast.operators.zones import Zoning
from tillcast.sources.batch_tables import TotalsTable
from tillcast.sources.readers import read_shops
from tillcast.streaming.job import StreamJob

PERIOD_HOURS = 3

_ZONING = Zoning(("shop_id",), block_days=1)


class CityTrafficStream(StreamJob):
    """Counts payments and distinct shops with payments per city and window. Unknown cities are grouped under null.

    A shop increments a window's ``active_shops`` only in the batch where it first appears in that window.
    This makes the distinct count additive and avoids collecting a large city's shop IDs into a single set.
    """

    sources = ("user_pay",)
    columns = ("shop_id", "timestamp")

    def __init__(self, spark: SparkSession, folder: str, shops_df: DataFrame):
        super().__init__(spark, folder)
        self.table = TotalsTable(
            spark,
            f"{folder}/traffic",
            "city_name string, period_start timestamp_ntz, pay_events bigint, active_shops bigint",
            {"pay_events": "sum", "active_shops": "sum"},
        )
        self._shop_hours = TotalsTable(
            spark,
            f"{folder}/shop_hours",
            "shop_id bigint, zone bigint, hour int, count bigint",
            {"count": "sum"},
            sort_by=["zone"],
        )
        self._cities = get_group_memberships(
            shops_df.filter("city_name IS NOT NULL"), "city_name"
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> StreamJob:
        return cls(spark, folder, read_shops(spark, data_dir))

    def absorb(self, batch: str, batch_df: DataFrame) -> None:
        hourly_df = (
            filter_countable_events(batch_df)
            .groupBy("shop_id", "event_date", hour_number().alias("hour"))
            .count()
        )
        new_counts_df = self._shop_hours.apply(batch, _ZONING.placed(hourly_df))
        start_date, end_date = (
            hour_number_to_date(F.col("hour") + offset)
            for offset in (1 - PERIOD_HOURS, PERIOD_HOURS - 1)
        )
        history_df = _ZONING.within(
            self._shop_hours.increments(before=batch),
            _ZONING.reach(new_counts_df, start_date, end_date),
        )
        old_counts_df = history_df.withColumnRenamed("count", "old_count")
        shop_periods_df = (
            new_counts_df.unionByName(old_counts_df, allowMissingColumns=True)
            # Repartition by shop before the explode triples the rows; the aggregation and join reuse this shuffle.
            .repartition("shop_id")
            .withColumn(
                "period",
                F.explode(F.sequence(F.col("hour") - (PERIOD_HOURS - 1), "hour")),
            )
            .groupBy("shop_id", "period")
            .agg(
                F.sum("count").alias("count"),
                (F.count("old_count") == 0).alias("is_new"),
            )
            .filter("count IS NOT NULL")
        )
        increments_df = (
            shop_periods_df.join(self._cities, "shop_id", "left")
            .groupBy("city_name", "period")
            .agg(
                F.sum("count").alias("pay_events"),
                F.count_if("is_new").alias("active_shops"),
            )
        )
        self.table.apply(
            batch, increments_df.withColumn("period_start", hour_start("period"))
        )


def stream_city_payment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment log and return payment and active shop counts per city and three-hour sliding window."""
    return CityTrafficStream.replay(spark, data_dir)


STREAM_CITY_PAYMENT_TRAFFIC_SQL = """
SELECT city_name, period_start, count(*) AS pay_events, count(DISTINCT shop_id) AS active_shops
FROM (
    SELECT shop_id, date_trunc('hour', "timestamp") - to_hours(unnest([0, 1, 2])) AS period_start
    FROM user_pay WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL
) LEFT JOIN (SELECT DISTINCT shop_id, city_name FROM shop_info WHERE city_name IS NOT NULL) USING (shop_id)
GROUP BY ALL
"""
