"""Reports on the strict feature table: row attrition, feature drift and lag correlations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.operators.counts import LOG_NAMES, aggregate_daily_activity
from tillcast.operators.eligibility import STRICT_RULE, HistoryRule, with_payment_span
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.plans import shared_sql as sql
from tillcast.plans.feature_tables import (
    COUNT_COLUMNS,
    LAG_COLUMNS,
    LAG_DEPTH,
    build_strict_anchors,
)
from tillcast.sources.readers import read_logs, read_shops

RECENT_FROM = date(2024, 4, 1)


def compute_row_attrition(
    activity: DataFrame, shops: DataFrame, rule: HistoryRule = STRICT_RULE
) -> DataFrame:
    """Count each shop's payment days by the first reason, if any, that excludes them from the strict table."""
    prior_day_counts = {
        f"{log}_days_before": SHOP_DAYS.between(f"count({log}_events)", -LAG_DEPTH, -1)
        for log in LOG_NAMES
    }
    reasons = {
        "short_span": ~rule.long_enough(),
        "warmup": ~rule.warmed_up(),
        "pay_gap": F.col("pay_days_before") < LAG_DEPTH,
        "view_gap": F.col("view_days_before") < LAG_DEPTH,
        "anchors": F.lit(True),
    }
    first_reason = F.coalesce(
        *(F.when(condition, reason) for reason, condition in reasons.items())
    )
    per_shop = (
        with_payment_span(activity)
        .withColumns(prior_day_counts)
        .filter("pay_events IS NOT NULL")
        .withColumn("reason", first_reason)
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("pay_days"),
            *(F.count_if(F.col("reason") == r).alias(r) for r in reasons),
        )
    )
    listing_counts = shops.groupBy("shop_id").agg(F.count("*").alias("listings"))
    return per_shop.join(listing_counts, "shop_id", "left").selectExpr(
        "* EXCEPT (anchors, listings)",
        "IF(listings IS NULL, anchors, 0) AS unlisted",
        "IF(listings IS NULL, 0, anchors) AS kept",
        "anchors * coalesce(listings, 0) AS feature_rows",
    )


def compute_feature_drift(anchors: DataFrame, recent_from: date) -> DataFrame:
    """Compare each count column before and on or after ``recent_from``, by mean and Kolmogorov-Smirnov distance.

    The distributions are exact histograms. They stay small because it takes about n^2 / 2 events to produce
    n distinct counts.
    """
    unpivoted = anchors.select(
        (F.col("event_date") >= recent_from).alias("is_new"),
        F.posexplode(F.array(*COUNT_COLUMNS)).alias("feature", "value"),
    )
    # Placeholder rows belong to neither period and keep every feature in the report when there are no anchors.
    placeholders = anchors.sparkSession.range(
        len(COUNT_COLUMNS), numPartitions=1
    ).selectExpr("int(id) AS feature")
    histogram = (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    running_window = Window.partitionBy("feature").orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = ("old", "new")
    old_cdf, new_cdf = (
        F.try_divide(F.sum(p).over(running_window), F.sum(p).over(full_window))
        for p in periods
    )
    report = (
        histogram.withColumn("gap", F.abs(old_cdf - new_cdf))
        .groupBy("feature")
        .agg(
            F.lit(list(COUNT_COLUMNS))[F.col("feature")].alias("feature_name"),
            *(F.sum(p).alias(f"{p}_rows") for p in periods),
            *(
                F.expr(f"try_divide(sum({p} * value), sum({p})) AS {p}_mean")
                for p in periods
            ),
            F.max("gap").alias("max_cdf_gap"),
        )
    )
    return report.drop("feature")


def compute_lag_correlations(anchors: DataFrame) -> DataFrame:
    """Compute each lag column's Pearson correlation with ``pay_events`` per shop; null if either is constant."""
    unpivoted = anchors.select(
        "shop_id",
        "pay_events",
        F.posexplode(F.array(*LAG_COLUMNS)).alias("lag", "value"),
    )
    both_vary = F.expr("min(pay_events) < max(pay_events) AND min(value) < max(value)")
    stddev_product = F.when(
        both_vary, F.sqrt(F.var_pop("pay_events") * F.var_pop("value"))
    )
    per_lag = unpivoted.groupBy("shop_id", "lag").agg(
        F.count("*").alias("n_anchors"),
        (F.covar_pop("pay_events", "value") / stddev_product).alias("correlation"),
    )
    return per_lag.select(
        "shop_id",
        F.lit(list(LOG_NAMES))[(F.col("lag") / LAG_DEPTH).cast("int")].alias(
            "log_name"
        ),
        (F.col("lag") % LAG_DEPTH + 1).alias("lag_days"),
        "n_anchors",
        "correlation",
    )


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each shop's payment days are excluded from the strict feature table, and how many remain."""
    return compute_row_attrition(
        aggregate_daily_activity(*read_logs(spark, data_dir)),
        read_shops(spark, data_dir),
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, recent_from: date = RECENT_FROM
) -> DataFrame:
    """Report each count column's drift between the baseline and recent periods, as a signal to refit."""
    return compute_feature_drift(
        build_strict_anchors(*read_logs(spark, data_dir)), recent_from
    )


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation of each payment and view lag with the daily payment count, per shop."""
    return compute_lag_correlations(build_strict_anchors(*read_logs(spark, data_dir)))


FEATURE_ROW_ATTRITION_SQL = f"""
WITH {sql.ANCHORS}, judged AS (
    SELECT shop_id, (SELECT count(*) FROM shop_info s WHERE s.shop_id = l.shop_id) AS listings,
        CASE WHEN last_d - first_d <= 15 THEN 'span' WHEN d - first_d <= 15 THEN 'warmup'
            WHEN pay_days_before < 14 THEN 'pay' WHEN view_days_before < 14 THEN 'view' END AS reason
    FROM lagged l
)
SELECT shop_id, count(*) AS pay_days,
    count(*) FILTER (reason = 'span') AS short_span, count(*) FILTER (reason = 'warmup') AS warmup,
    count(*) FILTER (reason = 'pay') AS pay_gap, count(*) FILTER (reason = 'view') AS view_gap,
    count(*) FILTER (reason IS NULL AND listings = 0) AS unlisted,
    count(*) FILTER (reason IS NULL AND listings > 0) AS kept, kept * listings AS feature_rows
FROM judged GROUP BY shop_id, listings
"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH {sql.ANCHORS}, cells AS (
    UNPIVOT (SELECT d >= DATE '2024-04-01' AS is_new, pay_events, {sql.LAGS} FROM anchors)
    ON COLUMNS(* EXCLUDE is_new) INTO NAME feature_name VALUE x
), gaps AS (
    SELECT *, abs(
        count(*) FILTER (is_new) OVER up_to / nullif(count(*) FILTER (is_new) OVER whole, 0)
        - count(*) FILTER (NOT is_new) OVER up_to / nullif(count(*) FILTER (NOT is_new) OVER whole, 0)
    ) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature_name), up_to AS (PARTITION BY feature_name ORDER BY x)
)
SELECT feature_name, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
    avg(x) FILTER (NOT is_new) AS old_mean, avg(x) FILTER (is_new) AS new_mean, max(gap) AS max_cdf_gap
FROM (SELECT unnest({list(COUNT_COLUMNS)}) AS feature_name) LEFT JOIN gaps USING (feature_name)
GROUP BY feature_name
"""

LAG_CORRELATIONS_SQL = f"""
WITH {sql.ANCHORS}
SELECT a.shop_id, h.log_name, (a.d - h.d)::INTEGER AS lag_days, count(*) AS n_anchors,
    CASE WHEN min(h.n) < max(h.n) AND min(pay_events) < max(pay_events) THEN corr(pay_events, h.n) END
        AS correlation
FROM anchors a JOIN daily h ON h.shop_id = a.shop_id AND h.d BETWEEN a.d - 14 AND a.d - 1
GROUP BY a.shop_id, h.log_name, lag_days
"""
