"""State for incrementally updating the strict lag table with new and late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import SERIES
from tillcast.operators.eligibility import STRICT_RULE, payment_date
from tillcast.operators.lags import with_lags
from tillcast.operators.sizing import with_join_hint
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.operators.zones import Zoning
from tillcast.plans.feature_tables import (
    COUNT_COLUMNS,
    LAG_DAYS,
    LAG_DEPTH,
    build_anchors,
)
from tillcast.sources.batch_tables import TotalsTable
from tillcast.sources.writers import materialize

_LAG_ZONING = Zoning(("shop_id",), LAG_DEPTH)


class LagHistory:
    """Stored daily counts and first payment dates, used to compute the lag rows changed by a batch.

    A batch affects only its own shops, within 14 days of its event dates, so only those zones of the
    history are shuffled. Counts never decrease, so changes can be derived from the batch without
    reading the wide lag table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._activity = TotalsTable(
            spark,
            f"{folder}/activity",
            "shop_id bigint, event_date date, pay_events bigint, view_events bigint, zone bigint",
            dict.fromkeys(SERIES, "sum"),
            sort_by=["zone"],
        )
        self._first_days = TotalsTable(
            spark,
            f"{folder}/first_days",
            "shop_id bigint, first_date date",
            {"first_date": "min"},
        )

    def add(self, batch_id: str, activity: DataFrame) -> DataFrame:
        """Add a batch of ``aggregate_daily_activity`` output and return the new or updated anchors.

        Their ``change_type`` is ``insert`` or ``update``. This is idempotent: replaying a batch stores
        nothing and returns the same rows.
        """
        batch_counts = self._activity.apply(batch_id, _LAG_ZONING.placed(activity))
        shops = self._first_days.apply(
            batch_id,
            batch_counts.groupBy("shop_id").agg(
                F.min(payment_date()).alias("first_date")
            ),
        )
        if batch_id == self._activity.batches[0]:
            changes = build_anchors(batch_counts).withColumn(
                "change_type", F.lit("insert")
            )
        else:
            changes = _detect_anchor_changes(
                self._affected_days(batch_id, batch_counts, shops)
            )
        return changes.select("shop_id", "event_date", "change_type", *COUNT_COLUMNS)

    def _affected_days(
        self, batch_id: str, batch_counts: DataFrame, shops: DataFrame
    ) -> DataFrame:
        """Return the current and previous counts for the date ranges affected by the batch."""
        n_shops = shops.count()
        stored_first_dates = self._first_days.increments(before=batch_id).join(
            with_join_hint(shops, n_shops), "shop_id", "left_semi"
        )
        shops = (
            stored_first_dates.withColumn("old_first_date", F.col("first_date"))
            .unionByName(shops, allowMissingColumns=True)
            .groupBy("shop_id")
            .agg(
                *(F.min(name).alias(name) for name in ("first_date", "old_first_date"))
            )
        )
        # An earlier first payment ends the warm-up sooner, so days after the old first date can become eligible.
        newly_eligible = shops.filter("first_date < old_first_date").select(
            "shop_id",
            F.date_add("old_first_date", STRICT_RULE.warmup - LAG_DEPTH).alias(
                "event_date"
            ),
        )
        affected_dates = batch_counts.select("shop_id", "event_date").union(
            newly_eligible
        )
        event_date = F.col("event_date")
        affected_zones = materialize(
            _LAG_ZONING.reach(
                affected_dates, event_date - LAG_DEPTH, event_date + LAG_DEPTH
            ).distinct(),
            "batch-reach",
        )
        history = _LAG_ZONING.within(
            self._activity.increments(before=batch_id), affected_zones
        )
        old_counts = {f"old_{series}": F.col(series) for series in SERIES}
        return (
            history.withColumns(old_counts)
            .unionByName(batch_counts, allowMissingColumns=True)
            .repartition("shop_id")
            .groupBy("shop_id", "event_date")
            .agg(*(F.sum(name).alias(name) for name in (*SERIES, *old_counts)))
            .join(with_join_hint(shops, n_shops, "shuffle_hash"), "shop_id")
        )


def _detect_anchor_changes(daily_counts: DataFrame) -> DataFrame:
    same_counts = "pay_events = old_pay_events AND view_events = old_view_events"
    window_counts = daily_counts.withColumns(
        {
            "old_full_days": SHOP_DAYS.between(
                "count(old_pay_events, old_view_events)", -LAG_DEPTH, -1
            ),
            "unchanged_days": SHOP_DAYS.between(
                f"count_if({same_counts})", -LAG_DEPTH, -1
            ),
        }
    )
    was_anchor = (
        F.col("old_pay_events").isNotNull()
        & (F.col("old_full_days") == LAG_DEPTH)
        & (F.datediff("event_date", "old_first_date") > STRICT_RULE.warmup)
    )
    has_changed = (F.col("pay_events") > F.col("old_pay_events")) | (
        F.col("unchanged_days") < LAG_DEPTH
    )
    return (
        with_lags(window_counts, SERIES, LAG_DAYS, "drop")
        .withColumn(
            "change_type", F.when(~was_anchor, "insert").when(has_changed, "update")
        )
        .filter(
            F.col("pay_events").isNotNull()
            & STRICT_RULE.warmed_up()
            & F.col("change_type").isNotNull()
        )
    )
