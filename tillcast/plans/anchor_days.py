"""Eligibility filters that select the anchor days for feature rows, with each step exposed as a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import format_iso_date
from tillcast.operators.counts import count_daily_events
from tillcast.operators.eligibility import (
    STRICT_RULE,
    ZERO_FILLED_RULE,
    compute_payment_spans,
    with_payment_span,
)
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_payments

VARIANTS = {"strict": STRICT_RULE, "zero_filled": ZERO_FILLED_RULE}


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's first and last payment dates, with a minimum-span flag per feature table variant."""
    return compute_payment_spans(
        count_daily_events(read_payments(spark, data_dir))
    ).select(
        "shop_id",
        *_span_string_columns(),
        F.datediff("last_date", "first_date").alias("span_days"),
        "pay_days",
        *(
            rule.long_enough().alias(f"long_for_{variant}")
            for variant, rule in VARIANTS.items()
        ),
    )


def min_span_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shops that meet the strict feature table's minimum payment span."""
    spans = compute_payment_spans(count_daily_events(read_payments(spark, data_dir)))
    return spans.filter(STRICT_RULE.long_enough()).select(
        "shop_id", *_span_string_columns()
    )


def eligible_shop_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payment days, with span columns, for shops that meet the strict table's minimum span."""
    return (
        _load_payment_days(spark, data_dir)
        .filter(STRICT_RULE.long_enough())
        .select(_day_columns())
    )


def warmup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment days eligible for the strict table after dropping each shop's warm-up period."""
    return (
        _load_payment_days(spark, data_dir)
        .filter(STRICT_RULE.admits())
        .select(_day_columns())
    )


def eligible_anchor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment days that pass the span and warm-up thresholds, once per feature table variant."""
    eligible_variants = F.array(
        *(F.when(rule.admits(), variant) for variant, rule in VARIANTS.items())
    )
    payment_days = _load_payment_days(spark, data_dir).withColumn(
        "variant", F.explode(eligible_variants)
    )
    return payment_days.filter("variant IS NOT NULL").select("variant", *_day_columns())


def _load_payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_payment_span(
        count_daily_events(read_payments(spark, data_dir), "nevents"), "nevents"
    )


def _span_string_columns() -> list[Column]:
    return [format_iso_date(name).alias(name) for name in ("first_date", "last_date")]


def _day_columns() -> list[Column | str]:
    return [
        "shop_id",
        format_iso_date("event_date").alias("date"),
        "nevents",
        *_span_string_columns(),
    ]


_SPAN_COLUMNS_SQL = "strftime(first_d, '%Y-%m-%d') AS first_date, strftime(last_d, '%Y-%m-%d') AS last_date"
_DAY_COLUMNS_SQL = (
    f"shop_id, strftime(d, '%Y-%m-%d') AS date, n AS nevents, {_SPAN_COLUMNS_SQL}"
)

ACTIVITY_SPAN_SQL = f"""
WITH {sql.PAY_DAYS}
SELECT shop_id, {_SPAN_COLUMNS_SQL}, (last_d - first_d)::INTEGER AS span_days, pay_days,
    span_days > 15 AS long_for_strict, span_days > 120 AS long_for_zero_filled
FROM spans
"""

MIN_SPAN_FILTER_SQL = f"WITH {sql.PAY_DAYS} SELECT shop_id, {_SPAN_COLUMNS_SQL} FROM spans WHERE last_d - first_d > 15"

ELIGIBLE_SHOP_JOIN_SQL = f"""
WITH {sql.PAY_DAYS} SELECT {_DAY_COLUMNS_SQL} FROM pay JOIN spans USING (shop_id) WHERE last_d - first_d > 15
"""

WARMUP_FILTER_SQL = f"{ELIGIBLE_SHOP_JOIN_SQL} AND d - first_d > 15"

ELIGIBLE_ANCHOR_DAYS_SQL = f"""
WITH {sql.PAY_DAYS}, days AS (FROM pay JOIN spans USING (shop_id))
SELECT 'strict' AS variant, {_DAY_COLUMNS_SQL} FROM days WHERE last_d - first_d > 15 AND d - first_d > 15
UNION ALL
SELECT 'zero_filled', {_DAY_COLUMNS_SQL} FROM days WHERE last_d - first_d > 120 AND d - first_d > 90
"""
