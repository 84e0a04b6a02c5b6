"""Incrementally refresh a stored lag table with new and late-arriving events."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.lag_history import LagHistory
from tillcast.operators.counts import aggregate_activity, aggregate_daily_activity
from tillcast.operators.feed import (
    is_valid_event,
    with_received_date,
    deduplicate_deliveries,
)
from tillcast.plans import shared_sql as sql
from tillcast.plans.feature_tables import COUNT_COLUMNS
from tillcast.sources.batch_tables import AppendTable, UpsertTable
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import read_logs, read_table

_LOGS_BATCH = "logs"
_EVENTS_SCHEMA = "feed_id bigint, received_date date, log_name string, shop_id bigint, timestamp timestamp_ntz"
_ROWS_SCHEMA = "shop_id bigint, anchor_date date, change_type string, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)


class LagTable:
    """Incrementally maintained table of strict anchors and their 29 counts, equivalent to a full rebuild."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            spark, f"{folder}/lags", _ROWS_SCHEMA, ["shop_id", "anchor_date"]
        )
        self._history = LagHistory(spark, folder)
        self._events = AppendTable(
            spark, f"{folder}/feed_events", _EVENTS_SCHEMA, sort_by=["received_date"]
        )

    def load_logs(self, payments: DataFrame, views: DataFrame) -> None:
        """Build and store the initial table from both logs, unless they are already loaded."""
        self._upsert(_LOGS_BATCH, aggregate_daily_activity(payments, views))

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Ingest unprocessed feed events and return the upserted rows.

        Events are deduplicated by ``feed_id``, so feeds may overlap or be replayed. Any interrupted refresh
        is completed first.
        """
        for stored_batch_id in self._events.batches:
            if stored_batch_id not in self.table.batches:
                self._upsert(
                    stored_batch_id,
                    aggregate_activity(
                        self._events.read_batch(stored_batch_id), "event_date"
                    ),
                )
        batch_id = f"refresh-{len(self._events.batches) + 1}"
        deliveries = with_received_date(feed.filter(is_valid_event())).to(
            self._events.schema
        )
        events = deduplicate_deliveries(deliveries, self._events, batch_id)
        if self._events.batches and events.isEmpty():
            return self.table.read().limit(0)
        return self._upsert(
            batch_id,
            aggregate_activity(self._events.apply(batch_id, events), "event_date"),
        )

    def read(self) -> DataFrame:
        """Return one row per shop and anchor date."""
        return self.table.read().drop("change_type")

    def _upsert(self, batch_id: str, activity: DataFrame) -> DataFrame:
        changes = self._history.add(batch_id, activity).withColumnRenamed(
            "event_date", "anchor_date"
        )
        return self.table.apply(batch_id, changes)


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag table from both logs, refresh it from the feed and return the upserted rows."""
    table = LagTable(spark, scratch_folder(spark, "lag-table"))
    table.load_logs(*read_logs(spark, data_dir))
    return table.refresh(read_table(spark, data_dir, "event_feed"))


_LAG_ROWS_SQL = f"{sql.ANCHORS} SELECT shop_id, d AS anchor_date, pay_events, {sql.LAGS} FROM anchors"

FEATURE_TABLE_REFRESH_SQL = f"""
WITH old_rows AS (WITH {_LAG_ROWS_SQL}), everything AS (
    SELECT 'pay' AS source, * FROM user_pay UNION ALL SELECT 'view', * FROM user_view
    UNION ALL SELECT log_name, shop_id, user_id, "timestamp" FROM (SELECT DISTINCT * FROM event_feed)
), new_rows AS (
    WITH user_pay AS (FROM everything WHERE source = 'pay'), user_view AS (FROM everything WHERE source = 'view'),
    {_LAG_ROWS_SQL}
)
SELECT shop_id, anchor_date, CASE WHEN o.pay_events IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    n.* EXCLUDE (shop_id, anchor_date)
FROM (FROM new_rows EXCEPT FROM old_rows) n LEFT JOIN old_rows o USING (shop_id, anchor_date)
"""
