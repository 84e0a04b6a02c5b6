"""The strict feature table, maintained incrementally from the payment and view streams."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.lag_history import LagHistory
from tillcast.operators.counts import aggregate_activity
from tillcast.operators.sizing import with_join_hint
from tillcast.plans.feature_tables import (
    FEATURE_SCHEMA,
    FEATURE_TABLE_STRICT_SQL,
    to_feature_table,
)
from tillcast.sources.batch_tables import UpsertTable
from tillcast.sources.readers import read_shops
from tillcast.streaming.job import LOG_TABLES, StreamJob


class FeatureTableStream(StreamJob):
    """Maintain the 44-column feature table. Each batch upserts only new or changed rows."""

    sources = LOG_TABLES
    columns = ("log_name", "shop_id", "timestamp")

    def __init__(self, spark: SparkSession, folder: str, shops: DataFrame):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{folder}/features", FEATURE_SCHEMA, ["shop_id", "date"]
        )
        self._history = LagHistory(spark, folder)
        # Lag rows are already partitioned by shop, so this join neither shuffles nor sorts them.
        self._shops = with_join_hint(shops, shops.count(), "shuffle_hash")

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> StreamJob:
        return cls(spark, folder, read_shops(spark, data_dir))

    def absorb(self, batch_id: str, batch_df: DataFrame) -> None:
        changes = self._history.add(
            batch_id, aggregate_activity(batch_df, "event_date")
        )
        self.table.apply(batch_id, to_feature_table(changes, self._shops))


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs as streams, including late events, and return the strict feature table."""
    return FeatureTableStream.replay(spark, data_dir)


STREAM_FEATURE_TABLE_SQL = FEATURE_TABLE_STRICT_SQL
