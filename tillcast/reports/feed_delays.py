"""Feed delivery delays, which show how long to wait for late-arriving events before trusting a day's counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import with_event_date
from tillcast.operators.feed import get_distinct_valid_events
from tillcast.operators.timeline import Timeline
from tillcast.sources.readers import read_table

_LOG_DELAYS = Timeline(("log_name",), "delay_days")


def summarise_delivery_delays(feed: DataFrame) -> DataFrame:
    """Return the event count, distinct shop count and cumulative share received per log and delay.

    Delays are in calendar days, clamped to 0 for events timestamped after their received date.
    """
    delay = F.greatest(F.datediff("received_date", "event_date"), F.lit(0)).alias(
        "delay_days"
    )
    by_delay = with_event_date(get_distinct_valid_events(feed)).groupBy(
        "log_name", delay
    )
    delay_counts = by_delay.agg(
        F.count("*").alias("nevents"), F.count_distinct("shop_id").alias("n_shops")
    )
    running_total, total = (
        F.sum("nevents").over(window)
        for window in (_LOG_DELAYS.in_order, _LOG_DELAYS.whole)
    )
    return delay_counts.withColumn("received_share", running_total / total)


def feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each log's feed events received within a given number of days of the event date."""
    return summarise_delivery_delays(read_table(spark, data_dir, "event_feed"))


FEED_DELAY_REPORT_SQL = """
WITH delays AS (
    SELECT DISTINCT feed_id, log_name, shop_id, greatest(received_at::DATE - "timestamp"::DATE, 0) AS delay
    FROM event_feed WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL AND log_name IN ('pay', 'view')
)
SELECT log_name, delay::INTEGER AS delay_days, count(*) AS nevents, count(DISTINCT shop_id) AS n_shops,
    (SELECT avg((e.delay <= d.delay)::INTEGER) FROM delays e WHERE e.log_name = d.log_name) AS received_share
FROM delays d GROUP BY log_name, delay
"""
