"""Lag features from a mixed event log, with one time series per event type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.eligibility import STRICT_RULE
from tillcast.operators.timeline import Timeline
from tillcast.plans import shared_sql as sql
from tillcast.plans.feature_tables import LAG_DEPTH
from tillcast.sources.readers import read_table

_USER_DAYS = Timeline(("user_id",), "event_date")


def build_event_type_lags(
    events: DataFrame, anchor_type: str = "purchase", depth: int = LAG_DEPTH
) -> DataFrame:
    """Build one row of lags per user, ``anchor_type`` day and event type seen that day or up to ``depth`` days prior.

    The output is in long format, so it supports any number of event types. The range join between anchors
    and daily counts is binned into blocks of ``depth`` days. An anchor's lookback window falls within its
    own block and the previous one, so each count joins to at most ``2 * depth`` anchors.
    """
    valid_events = events.filter(
        "user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL"
    )
    daily = valid_events.groupBy(
        "user_id", "event_type", F.col("ts").cast("date").alias("event_date")
    ).count()
    block = F.floor(F.unix_date("event_date") / depth)
    anchors = (
        daily.filter(F.col("event_type") == anchor_type)
        .withColumn("first_date", F.min("event_date").over(_USER_DAYS.in_order))
        .filter(STRICT_RULE.warmed_up())
        .select(
            "user_id",
            F.col("event_date").alias("anchor_date"),
            F.col("count").alias("anchor_events"),
            F.explode(F.array(block - 1, block)).alias("block"),
        )
    )
    history = (
        anchors.join(daily.withColumn("block", block), ["user_id", "block"])
        .withColumn("age", F.datediff("anchor_date", "event_date"))
        .filter(F.col("age").between(0, depth))
    )
    grouped = history.groupBy("user_id", "anchor_date", "event_type", "anchor_events")
    lagged = grouped.agg(*map(_lag_column, range(1, depth + 1)))
    return lagged.withColumnRenamed("anchor_events", f"{anchor_type}_events")


def _lag_column(days: int) -> Column:
    return F.expr(f"sum(IF(age = {days}, count, 0)) AS nevents_{days}")


def event_type_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchase days with 14 daily lag counts per event type."""
    return build_event_type_lags(read_table(spark, data_dir, "events"))


EVENT_TYPE_LAG_FEATURES_SQL = f"""
WITH daily AS (
    SELECT user_id, event_type, ts::DATE AS d, count(*) AS n FROM events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), anchors AS (
    FROM daily WHERE event_type = 'purchase' QUALIFY d - min(d) OVER (PARTITION BY user_id) > 15
)
SELECT a.user_id, a.d AS anchor_date, h.event_type, a.n AS purchase_events,
    {sql.expand_template("coalesce(max(h.n) FILTER (a.d - h.d = {k}), 0) AS nevents_{k}")}
FROM anchors a JOIN daily h ON h.user_id = a.user_id AND h.d BETWEEN a.d - 14 AND a.d
GROUP BY a.user_id, a.d, h.event_type, a.n
"""
