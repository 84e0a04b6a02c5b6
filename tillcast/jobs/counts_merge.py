"""Incrementally merge daily feed batches into the stored daily counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import filter_countable_events, union_logs
from tillcast.operators.feed import (
    count_events_per_delivery,
    is_valid_event,
    get_pending_deliveries,
    get_distinct_valid_events,
)
from tillcast.plans import shared_sql as sql
from tillcast.sources.batch_tables import TotalsTable
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import read_logs, read_table
from tillcast.sources.writers import materialize

_KEY_COLUMNS = ("log_name", "shop_id", "event_date")
_LOGS_BATCH = "logs"


class DailyCounts:
    """A stored table of event counts per log, shop and day, updated incrementally from the feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = TotalsTable(
            spark,
            path,
            "log_name string, shop_id bigint, event_date date, nevents bigint, feed_events bigint, last_batch date",
            {"nevents": "sum", "feed_events": "sum", "last_batch": "max"},
        )

    def load_logs(self, payments_df: DataFrame, views_df: DataFrame) -> None:
        """Load the initial counts from the payment and view logs, unless they are already loaded."""
        counts_df = (
            filter_countable_events(union_logs(payments_df, views_df))
            .groupBy(*_KEY_COLUMNS)
            .count()
        )
        self.table.apply(
            _LOGS_BATCH,
            counts_df.selectExpr(
                *_KEY_COLUMNS,
                "count AS nevents",
                "0 AS feed_events",
                "NULL AS last_batch",
            ),
        )

    def merge_feed(
        self, feed_df: DataFrame, max_batches: int | None = None
    ) -> list[date]:
        """Merge pending daily feed batches, oldest first, and return their delivery dates.

        Each batch is merged only once, so ``feed_df`` must contain only complete deliveries. Raises
        ``LateDeliveryError`` if an already merged batch has new events. Each merge writes only that batch's counts.
        """
        pending_batches = get_pending_deliveries(
            count_events_per_delivery(feed_df.filter(is_valid_event())),
            self.table.batches,
        )
        delivery_dates = list(pending_batches)[:max_batches]
        events_df = filter_countable_events(get_distinct_valid_events(feed_df)).filter(
            F.col("received_date").isin(delivery_dates)
        )
        counts_df = events_df.groupBy(*_KEY_COLUMNS, "received_date").count()
        pending_df = materialize(
            counts_df.selectExpr(
                *_KEY_COLUMNS,
                "count AS nevents",
                "count AS feed_events",
                "received_date AS last_batch",
            ),
            "feed-counts",
            partition_by=["last_batch"],
        )
        for delivery_date in delivery_dates:
            self.table.apply(
                pending_batches[delivery_date],
                pending_df.filter(F.col("last_batch") == delivery_date),
            )
        return delivery_dates

    def read(self) -> DataFrame:
        """Return the total event count, feed event count and latest delivery date for each key."""
        return self.table.read()


def daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily counts of both logs after merging all feed batches."""
    counts = DailyCounts(spark, scratch_folder(spark, "daily-counts"))
    counts.load_logs(*read_logs(spark, data_dir))
    counts.merge_feed(read_table(spark, data_dir, "event_feed"))
    return counts.read()


DAILY_COUNTS_MERGE_SQL = f"""
WITH {sql.LOGS}
SELECT log_name, shop_id, "timestamp"::DATE AS event_date, count(*) AS nevents, count(feed_id) AS feed_events,
    max(received_at)::DATE AS last_batch
FROM (FROM logs UNION ALL BY NAME SELECT DISTINCT * FROM event_feed)
WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL AND log_name IN ('pay', 'view') GROUP BY ALL
"""
