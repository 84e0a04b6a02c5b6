"""Find the heavy-hitter accounts in each log without shuffling all account ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch that tracks this many accounts has an error below this fraction of the log's events.
TRACKED_ACCOUNTS = 10_000
SKETCH_ERROR = 0.0005
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_heavy_accounts(events: DataFrame, min_share: float) -> DataFrame:
    """Return the accounts whose estimated ``nevents`` is at least ``min_share`` of their log's ``log_events``.

    Rows with a null ``user_id`` are excluded from both counts. The unioned logs are scanned once.
    """
    if min_share <= SKETCH_ERROR:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    log_sketches = (
        events.filter("user_id IS NOT NULL")
        .groupBy("log_name", merge_group)
        .agg(
            F.count("*").alias("events"),
            F.expr(f"approx_top_k_accumulate(user_id, {TRACKED_ACCOUNTS}) AS sketch"),
        )
        .groupBy("log_name")
        .agg(
            F.sum("events").alias("log_events"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_ACCOUNTS}) AS sketch"),
        )
    )
    top_accounts_sql = f"inline(approx_top_k_estimate(sketch, {TRACKED_ACCOUNTS})) AS (user_id, nevents)"
    estimates = log_sketches.selectExpr("log_name", top_accounts_sql, "log_events")
    return estimates.filter(F.col("nevents") / F.col("log_events") >= min_share)


def exact_heavy_accounts(events: DataFrame, min_share: float) -> DataFrame:
    """Return the accounts with at least ``min_share`` of their log's events, with exact counts.

    A second scan counts the candidates that the sketch cannot rule out. There are at most
    ``TRACKED_ACCOUNTS`` of them per log, so they are broadcast.
    """
    candidates = estimate_heavy_accounts(events, min_share - SKETCH_ERROR).drop(
        "nevents"
    )
    exact_counts = (
        events.join(F.broadcast(candidates), ["log_name", "user_id"])
        .groupBy("log_name", "user_id")
        .agg(F.count("*").alias("nevents"), F.max("log_events").alias("log_events"))
    )
    return exact_counts.filter(F.col("nevents") / F.col("log_events") >= min_share)
