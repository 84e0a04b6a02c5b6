"""Features for model scoring on a target date whose payments are not yet known."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import SERIES, union_logs, with_log_indicators
from tillcast.operators.eligibility import STRICT_RULE, payment_date
from tillcast.plans import shared_sql as sql
from tillcast.plans.feature_tables import (
    LAG_COLUMNS,
    LAG_DAYS,
    LAG_DEPTH,
    to_feature_table,
)
from tillcast.sources.readers import read_inputs

TARGET_DAY = date(2024, 5, 1)


def build_scoring_lags(counts: DataFrame, target: date) -> DataFrame:
    """Build the 28 lags for each shop where ``target`` would be an eligible anchor given a payment that day.

    ``counts`` holds ``pay_events`` and ``view_events`` by ``shop_id`` and ``event_date``, with any number
    of rows per day. Days before the lookback window are only needed for the first payment date, so they are
    pre-aggregated into one row per shop before the shuffle, regardless of history length.
    """
    age = F.least(F.datediff(F.lit(target), "event_date"), F.lit(LAG_DEPTH + 1)).alias(
        "age"
    )
    counts_by_age = (
        counts.filter(F.col("event_date") < target)
        .groupBy("shop_id", age)
        .agg(
            F.min(payment_date()).alias("first_date"),
            *(F.sum(series).alias(series) for series in SERIES),
        )
    )
    lags = counts_by_age.groupBy("shop_id").agg(
        F.min("first_date").alias("first_date"),
        *(
            F.expr(f"max(IF(age = {k}, {name}, NULL)) AS {name}_{k}")
            for name in SERIES
            for k in LAG_DAYS
        ),
    )
    return (
        lags.withColumn("event_date", F.lit(target))
        .filter(STRICT_RULE.warmed_up())
        .dropna(subset=LAG_COLUMNS)
    )


def scoring_features(
    payments: DataFrame, views: DataFrame, shops: DataFrame, target: date
) -> DataFrame:
    """Build the strict feature rows for ``target``, omitting the unknown ``pay_events`` label."""
    return to_feature_table(
        build_scoring_lags(with_log_indicators(union_logs(payments, views)), target),
        shops,
        LAG_COLUMNS,
    )


def next_day_scoring_features(
    spark: SparkSession, data_dir: str, target: date = TARGET_DAY
) -> DataFrame:
    """Return the model inputs for ``target``, by default the day after the logs end."""
    return scoring_features(*read_inputs(spark, data_dir), target)


NEXT_DAY_SCORING_FEATURES_SQL = f"""
WITH {sql.LOGS}, {sql.PAY_DAYS}, ready AS (
    SELECT shop_id, DATE '2024-05-01' AS d,
        {sql.expand_template("max(n) FILTER (log_name = 'pay' AND age = {k}) AS pay_events_{k}")},
        {sql.expand_template("max(n) FILTER (log_name = 'view' AND age = {k}) AS view_events_{k}")}
    FROM (SELECT log_name, shop_id, n, DATE '2024-05-01' - d AS age FROM daily)
    WHERE age BETWEEN 1 AND 14 GROUP BY shop_id HAVING count(*) = 28
)
SELECT shop_id, {sql.CALENDAR}, {sql.ATTRIBUTES}, {sql.LAGS}
FROM ready JOIN spans USING (shop_id) JOIN shop_info USING (shop_id) WHERE d - first_d > 15
"""
