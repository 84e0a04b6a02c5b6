"""Batch lookup of event counts by (log, shop, date)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import count_daily_events, union_logs
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_logs, read_table


def look_up_counts(
    probes: DataFrame, payments: DataFrame, views: DataFrame
) -> DataFrame:
    """Add ``nevents`` to each probe by ``log_name``, ``shop_id`` and ``probe_date``, defaulting to 0.

    The logs are aggregated separately and then unioned. Both sides of the join then read directly from a
    shuffle, which lets adaptive query execution split partitions skewed by hot lookup keys.
    """
    daily = union_logs(
        count_daily_events(payments, "nevents"), count_daily_events(views, "nevents")
    )
    joined = probes.join(
        daily.withColumnRenamed("event_date", "probe_date"),
        ["log_name", "shop_id", "probe_date"],
        "left",
    )
    return joined.select(
        *probes.columns, F.coalesce("nevents", F.lit(0)).alias("nevents")
    )


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the payment or view count for each row in ``history_probes``."""
    return look_up_counts(
        read_table(spark, data_dir, "history_probes"), *read_logs(spark, data_dir)
    )


HISTORY_LOOKUP_SQL = f"""
WITH {sql.LOGS}
SELECT p.*, (
    SELECT count(*) FROM dated e WHERE e.log_name = p.log_name AND e.shop_id = p.shop_id AND e.d = p.probe_date
) AS nevents
FROM history_probes p
"""
