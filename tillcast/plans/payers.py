"""Payer features, built from the account IDs that the daily counts discard."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import hour_number, interval, to_seconds
from tillcast.operators.counts import (
    count_by_account_timestamp,
    filter_countable_events,
    union_logs,
)
from tillcast.operators.sizing import sum_by_key
from tillcast.operators.timeline import Timeline
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_logs, read_payments

ACCOUNT_DAYS = Timeline(("shop_id", "user_id"), "event_date")


def compute_payer_mix(payments: DataFrame, recent_days: int = 14) -> DataFrame:
    """Segment each shop's daily payers by the recency of their previous payment at that shop.

    Payments are pre-aggregated per account and day, so even a shared guest account adds only one row
    per day to its window. Both steps share one partitioning, sized from the log's row count.
    """
    events = filter_countable_events(payments).withColumn("count", F.lit(1))
    payer_keys = ACCOUNT_DAYS.keys
    account_days = sum_by_key(
        events,
        [*payer_keys, "event_date"],
        ["count"],
        payments.count(),
        together=payer_keys,
    )
    days_since_last_payment = F.datediff(
        "event_date", F.lag("event_date").over(ACCOUNT_DAYS.in_order)
    )
    recency = F.col("days_away")
    user_id = F.col("user_id")
    return (
        account_days.withColumn("days_away", days_since_last_payment)
        .groupBy("shop_id", F.col("event_date").alias("anchor_date"))
        .agg(
            F.sum("count").alias("pay_events"),
            F.sum(F.when(user_id.isNull(), F.col("count")).otherwise(0)).alias(
                "anonymous_events"
            ),
            F.count(user_id).alias("payers"),
            F.count(F.when(recency.isNull(), user_id)).alias("new_payers"),
            F.count(F.when(recency <= recent_days, user_id)).alias("recent_payers"),
            F.count(F.when(recency > recent_days, user_id)).alias("returning_payers"),
        )
    )


def build_view_to_pay_features(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Count payments made within 24 hours of the payer's last view, with the mean delay, per shop and day.

    This is an as-of join implemented as a window over the union of both logs. Events are pre-aggregated by
    timestamp and partitioned by account and hour. Only one summary row per hour enters the account-level
    window, which forward-fills the last view across hour boundaries.
    """
    counts = count_by_account_timestamp(
        union_logs(payments, views.filter("user_id IS NOT NULL"))
    )
    # Non-nullable keys keep the subplans on both sides of the join identical, so Spark reuses the scan and shuffle.
    keys = {
        "shop_id": F.col("shop_id"),
        "user_id": F.coalesce("user_id", F.lit(0)),
        "is_anonymous": F.isnull("user_id"),
        "hour": F.coalesce(hour_number(), F.lit(0)),
    }
    *account_keys, hour_key = keys
    counts = counts.select(
        "timestamp", "pays", "views", *(key.alias(name) for name, key in keys.items())
    )
    counts = counts.repartition(*keys)
    view_time = F.when(F.col("views") > 0, F.col("timestamp"))

    hourly = counts.groupBy(*keys).agg(
        F.max(view_time).alias("last_view"), F.max("pays").alias("most_pays")
    )
    prior_hours_window = (
        Window.partitionBy(*account_keys)
        .orderBy(hour_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_views = hourly.withColumn(
        "carried", F.max("last_view").over(prior_hours_window)
    )
    prior_views = prior_views.filter("most_pays > 0 AND carried IS NOT NULL").select(
        *keys, "carried"
    )

    last_view = F.coalesce(
        F.max(view_time).over(Window.partitionBy(*keys).orderBy("timestamp")), "carried"
    )
    joined = counts.join(prior_views, list(keys), "left")
    has_recent_view = F.col("wait") <= interval(timedelta(days=1))
    return (
        joined.withColumn("wait", F.col("timestamp") - last_view)
        .filter("pays > 0")
        .groupBy("shop_id", F.col("timestamp").cast("date").alias("anchor_date"))
        .agg(
            F.sum("pays").alias("pay_events"),
            F.sum(F.when(has_recent_view, F.col("pays")).otherwise(0)).alias(
                "viewed_payments"
            ),
            F.sum(
                F.when(has_recent_view, F.col("pays") * to_seconds(F.col("wait")))
            ).alias("total_wait"),
        )
        .withColumn("mean_wait_seconds", F.try_divide("total_wait", "viewed_payments"))
        .drop("total_wait")
    )


def payer_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily counts of new, recent and returning payers."""
    return compute_payer_mix(read_payments(spark, data_dir))


def view_to_pay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily count of payments that followed the payer's own view, and the mean delay."""
    return build_view_to_pay_features(*read_logs(spark, data_dir))


PAYER_MIX_FEATURES_SQL = f"""
WITH {sql.LOGS}, paid AS (FROM dated WHERE log_name = 'pay'), classed AS (
    SELECT *, d - (
        SELECT max(e.d) FROM paid e WHERE e.shop_id = p.shop_id AND e.user_id = p.user_id AND e.d < p.d
    ) AS away FROM paid p
)
SELECT shop_id, d AS anchor_date, count(*) AS pay_events, count(*) - count(user_id) AS anonymous_events,
    count(DISTINCT user_id) AS payers, count(DISTINCT user_id) FILTER (away IS NULL) AS new_payers,
    count(DISTINCT user_id) FILTER (away <= 14) AS recent_payers,
    count(DISTINCT user_id) FILTER (away > 14) AS returning_payers
FROM classed GROUP BY shop_id, d
"""

VIEW_TO_PAY_FEATURES_SQL = f"""
WITH {sql.LOGS}, waits AS (
    SELECT p.shop_id, p.d, (epoch_us(p."timestamp") - epoch_us(v."timestamp")) / 1e6 AS wait
    FROM (FROM dated WHERE log_name = 'pay') p ASOF LEFT JOIN (FROM dated WHERE log_name = 'view') v
        ON p.shop_id = v.shop_id AND p.user_id = v.user_id AND p."timestamp" >= v."timestamp"
)
SELECT shop_id, d AS anchor_date, count(*) AS pay_events, count(*) FILTER (wait <= 86400) AS viewed_payments,
    avg(wait) FILTER (wait <= 86400) AS mean_wait_seconds
FROM waits GROUP BY shop_id, d
"""
