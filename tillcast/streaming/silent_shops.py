"""Alerts for shops that stop receiving payments after a streak of daily payments.

Each missing day removes two weeks of a shop's strict feature rows, so outages should be detected early.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import count_daily_events
from tillcast.operators.day_filters import collect_distinct_days
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.operators.zones import Zoning, build_zone_filter
from tillcast.plans import shared_sql as sql
from tillcast.sources.batch_tables import TotalsTable, UpsertTable
from tillcast.streaming.job import StreamJob

STREAK_DAYS = 7
SILENT_DAYS = 3

_ALERT_KEY = ["shop_id", "last_pay_date"]
_ZONING = Zoning(("shop_id",), block_days=28)


class SilentShopStream(StreamJob):
    """Emit an alert each time a shop has seven consecutive days with payments followed by three without.

    Event time is the latest payment date across all shops. Late payments can add, update or retract alerts;
    a retracted alert is overwritten with a tombstone (a null count) and filtered out on read.
    """

    sources = ("user_pay",)
    columns = ("shop_id", "timestamp")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        alert_schema = "shop_id bigint, last_pay_date date, week_pay_events bigint, resumed_date date"
        self.table = UpsertTable(spark, f"{folder}/alerts", alert_schema, _ALERT_KEY)
        day_schema = "event_date date, pay_events bigint"
        aggregations = {"pay_events": "sum"}
        self._market_days = TotalsTable(
            spark, f"{folder}/market_days", day_schema, aggregations
        )
        self._shop_days = TotalsTable(
            spark,
            f"{folder}/shop_days",
            f"shop_id bigint, zone bigint, {day_schema}",
            aggregations,
            sort_by=["zone"],
        )

    def absorb(self, batch_id: str, batch_df: DataFrame) -> None:
        new_counts = self._shop_days.apply(
            batch_id, _ZONING.placed(count_daily_events(batch_df))
        )
        market_counts = new_counts.groupBy("event_date").agg(
            F.sum("pay_events").alias("pay_events")
        )
        new_days = collect_distinct_days(
            self._market_days.apply(batch_id, market_counts)
        )
        if not new_days:
            return
        old_days = collect_distinct_days(self._market_days.increments(before=batch_id))
        latest_day = max(old_days | new_days)
        shop_cutoffs = new_counts.groupBy("shop_id").agg(
            F.date_sub(F.min("event_date"), SILENT_DAYS).alias("since")
        )
        blocks = F.lit(
            sorted({day // _ZONING.block_days for day in old_days | new_days})
        ).cast("array<bigint>")
        shop_blocks = shop_cutoffs.withColumn("block", F.explode(blocks))
        shop_blocks = shop_blocks.filter(
            F.col("block") >= _ZONING.block(F.col("since") - STREAK_DAYS)
        )
        scan_filter = build_zone_filter(
            shop_blocks.select(_ZONING.zone_in(F.col("block")).alias("zone"))
        )

        # Each shop is re-evaluated based on its earliest new payment. Advancing event time affects all shops,
        # but only for days whose alert status was still pending.
        pending_since = F.lit(None).cast("date")
        if old_days and latest_day not in old_days:
            pending_since = _as_date(max(old_days) - SILENT_DAYS)
            scan_filter |= F.col("event_date") > pending_since - STREAK_DAYS
        alerts, daily_pay = (
            df.join(shop_cutoffs, "shop_id", "left").withColumn(
                "since", F.least("since", pending_since)
            )
            for df in (
                _filter_active_alerts(self.table.read(before=batch_id)),
                self._shop_days.increments().filter(scan_filter),
            )
        )
        daily_pay = daily_pay.filter(
            F.col("event_date") > F.col("since") - STREAK_DAYS
        ).repartition("shop_id")
        daily_pay = daily_pay.groupBy("shop_id", "event_date").agg(
            F.sum("pay_events").alias("pay_events")
        )
        changes = _diff_alerts(
            alerts.filter("last_pay_date >= since").drop("since"),
            detect_silent_shops(daily_pay, _as_date(latest_day)),
        )
        self.table.apply(
            batch_id,
            changes.unionByName(
                _update_resumed_dates(
                    alerts.filter("last_pay_date < since"), new_counts
                )
            ),
        )

    def read(self) -> DataFrame:
        return _filter_active_alerts(self.table.read())


def detect_silent_shops(daily_pay: DataFrame, as_of_date: Column) -> DataFrame:
    """Return alerts for payment streaks followed by ``SILENT_DAYS`` days without payments before ``as_of_date``."""
    streak_window = SHOP_DAYS.in_order.rowsBetween(1 - STREAK_DAYS, 0)
    candidates = daily_pay.select(
        "shop_id",
        F.col("event_date").alias("last_pay_date"),
        F.sum("pay_events").over(streak_window).alias("week_pay_events"),
        F.lead("event_date").over(SHOP_DAYS.in_order).alias("resumed_date"),
        F.lag("event_date", STREAK_DAYS - 1)
        .over(SHOP_DAYS.in_order)
        .alias("week_start"),
    )
    has_streak = F.datediff("last_pay_date", "week_start") == STREAK_DAYS - 1
    is_silent = (
        F.datediff(F.coalesce("resumed_date", as_of_date), "last_pay_date")
        > SILENT_DAYS
    )
    return candidates.filter(has_streak & is_silent).drop("week_start")


def _diff_alerts(stored_alerts: DataFrame, recomputed_alerts: DataFrame) -> DataFrame:
    old_alerts = stored_alerts.toDF(*_ALERT_KEY, "old_events", "old_resumed")
    joined = recomputed_alerts.join(old_alerts, _ALERT_KEY, "full")
    return joined.filter(
        "NOT (week_pay_events <=> old_events AND resumed_date <=> old_resumed)"
    ).select(recomputed_alerts.columns)


def _update_resumed_dates(alerts: DataFrame, new_counts: DataFrame) -> DataFrame:
    within_gap = "event_date > last_pay_date AND (resumed_date IS NULL OR event_date < resumed_date)"
    gap_payments = alerts.join(new_counts, "shop_id").filter(within_gap)
    return gap_payments.groupBy(*_ALERT_KEY, "week_pay_events").agg(
        F.min("event_date").alias("resumed_date")
    )


def _filter_active_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter("week_pay_events IS NOT NULL")


def _as_date(epoch_day: int) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))


def stream_silent_shop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment log as a stream and return alerts for shops inactive after a week of daily payments."""
    return SilentShopStream.replay(spark, data_dir)


STREAM_SILENT_SHOP_ALERTS_SQL = f"""
WITH {sql.PAY_DAYS}
SELECT a.shop_id, a.d AS last_pay_date, sum(b.n)::BIGINT AS week_pay_events,
    (SELECT min(d) FROM pay WHERE shop_id = a.shop_id AND d > a.d) AS resumed_date
FROM pay a JOIN pay b ON b.shop_id = a.shop_id AND b.d BETWEEN a.d - 6 AND a.d + 3
WHERE a.d + 4 <= (SELECT max(d) FROM pay)
GROUP BY a.shop_id, a.d HAVING count(*) = 7 AND max(b.d) = a.d
"""
