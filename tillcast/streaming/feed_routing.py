"""Exactly-once ingestion of the event feed, routing late and invalid events to separate outputs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import interval
from tillcast.operators.feed import (
    is_valid_event,
    with_received_date,
    deduplicate_deliveries,
)
from tillcast.sources.batch_tables import AppendTable
from tillcast.sources.schemas import SCHEMAS
from tillcast.streaming.job import StreamJob

OUTPUTS = ("pay", "view", "backfill", "quarantine")


class FeedRouter(StreamJob):
    """Appends each event to one of four ``OUTPUTS``.

    On-time events go to ``pay`` or ``view``, events received more than ``max_delay`` after their event time
    to ``backfill``, and invalid events to ``quarantine``. The outputs are partitions of one table, so a batch
    commits to all of them atomically. The same table is used to deduplicate redelivered events.
    """

    sources = ("event_feed",)
    columns = tuple(SCHEMAS["event_feed"].names)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['event_feed'].toDDL()}, route string, received_date date, output string"
        self.table = AppendTable(
            spark,
            f"{folder}/outputs",
            schema,
            partition_by=["output"],
            sort_by=["received_date"],
        )
        self._max_delay = max_delay

    def absorb(self, batch: str, batch_df: DataFrame) -> None:
        is_late = F.col("received_at") - F.col("timestamp") > interval(self._max_delay)
        route = F.when(
            is_valid_event(), F.when(is_late, "late").otherwise("on_time")
        ).otherwise("invalid")
        output = F.expr(
            "CASE route WHEN 'on_time' THEN log_name WHEN 'late' THEN 'backfill' ELSE 'quarantine' END"
        )
        events_df = deduplicate_deliveries(
            with_received_date(batch_df), self.table, batch
        )
        self.table.apply(
            batch, events_df.withColumn("route", route).withColumn("output", output)
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns, "route")

    def read_output(self, output: str) -> DataFrame:
        """Read the events routed to ``output``, which must be one of ``OUTPUTS``."""
        if output not in OUTPUTS:
            raise ValueError(
                f"output must be one of {', '.join(OUTPUTS)}, not {output!r}"
            )
        return self.table.read(F.col("output") == output).select(*self.columns)


def stream_feed_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return deduplicated events with their route: on time, late or invalid."""
    return FeedRouter.replay(spark, data_dir)


STREAM_FEED_LATE_ROUTING_SQL = """
SELECT DISTINCT *,
    CASE WHEN shop_id IS NULL OR "timestamp" IS NULL OR log_name NOT IN ('pay', 'view') THEN 'invalid'
        WHEN received_at > "timestamp" + INTERVAL 24 HOURS THEN 'late' ELSE 'on_time' END AS route
FROM event_feed
"""
