"""Daily payment and view counts, updated incrementally as log files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import filter_countable_events
from tillcast.plans import shared_sql as sql
from tillcast.sources.batch_tables import TotalsTable
from tillcast.streaming.job import LOG_TABLES, StreamJob


class DailyCountsStream(StreamJob):
    """Maintain event counts and first/last timestamps per log, shop and day, without reading earlier batches."""

    sources = LOG_TABLES
    columns = ("log_name", "shop_id", "timestamp")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = TotalsTable(
            spark,
            f"{folder}/counts",
            "log_name string, shop_id bigint, event_date date,"
            " nevents bigint, first_event timestamp_ntz, last_event timestamp_ntz",
            {"nevents": "sum", "first_event": "min", "last_event": "max"},
        )

    def absorb(self, batch_id: str, batch_df: DataFrame) -> None:
        counts = (
            filter_countable_events(batch_df)
            .groupBy("log_name", "shop_id", "event_date")
            .agg(
                F.count("*").alias("nevents"),
                F.min("timestamp").alias("first_event"),
                F.max("timestamp").alias("last_event"),
            )
        )
        self.table.apply(batch_id, counts)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment and view logs as streams and return their daily counts."""
    return DailyCountsStream.replay(spark, data_dir)


STREAM_DAILY_COUNTS_SQL = f"""
WITH {sql.LOGS}
SELECT log_name, shop_id, d AS event_date, count(*) AS nevents,
    min("timestamp") AS first_event, max("timestamp") AS last_event
FROM dated GROUP BY ALL
"""
