"""Per-shop, per-day lag feature tables for training payment forecasting models.

Each row represents an *anchor*: a day on which the shop received a payment, together with its lagged
daily payment and view counts. Each log is scanned once and aggregated to daily counts; a single window
pass per shop then computes the history eligibility checks and all lags.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillcast.functions.dates import CALENDAR_COLUMNS, calendar_parts, format_iso_date
from tillcast.operators.counts import (
    SERIES,
    aggregate_daily_activity,
    count_daily_events,
)
from tillcast.operators.dimension import join_shop_attributes
from tillcast.operators.eligibility import (
    STRICT_RULE,
    ZERO_FILLED_RULE,
    HistoryRule,
    with_payment_span,
)
from tillcast.operators.lags import lag_names, with_lags
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_inputs, read_logs, read_payments
from tillcast.sources.schemas import SCHEMAS, SHOP_ATTRIBUTES

LAG_DEPTH = 14
LAG_DAYS = tuple(range(1, LAG_DEPTH + 1))
# Lag offsets for columns _1 to _14 in the original file layout. Models trained on it expect this order.
ORIGINAL_LAG_DAYS = (1, 2, 3, 4, 5, 7, 8, 9, 6, 10, 11, 12, 13, 14)

PAY_LAGS = tuple(lag_names(["pay_events"], LAG_DAYS))
VIEW_LAGS = tuple(lag_names(["view_events"], LAG_DAYS))
LAG_COLUMNS = PAY_LAGS + VIEW_LAGS
COUNT_COLUMNS = ("pay_events", *LAG_COLUMNS)

FEATURE_SCHEMA = StructType(
    [
        StructField("shop_id", LongType()),
        *(StructField(name, IntegerType()) for name in ("year", "month", "day")),
        *(StructField(name, StringType()) for name in ("DoW", "date")),
        *(SCHEMAS["shop_info"][name] for name in SHOP_ATTRIBUTES),
        *(StructField(name, LongType()) for name in COUNT_COLUMNS),
    ]
)
PREVIEW_ROWS = 10


def build_anchors(
    activity: DataFrame,
    rule: HistoryRule = STRICT_RULE,
    missing: str = "drop",
    lag_days: Sequence[int] = LAG_DAYS,
) -> DataFrame:
    """Return the payment days in the daily ``activity`` that satisfy ``rule``, with payment and view lags."""
    lagged = with_lags(with_payment_span(activity), SERIES, lag_days, missing)
    return lagged.filter(F.col("pay_events").isNotNull() & rule.admits())


def build_strict_anchors(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Return the anchors that have both payments and views on each of the preceding 14 days."""
    return build_anchors(aggregate_daily_activity(payments, views))


def to_feature_table(
    df: DataFrame, shops: DataFrame, count_cols: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Join lag rows to ``shops`` and select the shop ID, calendar columns, shop attributes and ``count_cols``."""
    enriched = join_shop_attributes(df, shops).select("*", *calendar_parts())
    return enriched.selectExpr(
        "shop_id", *CALENDAR_COLUMNS, *SHOP_ATTRIBUTES, *count_cols
    )


def strict_features(
    payments: DataFrame,
    views: DataFrame,
    shops: DataFrame,
    rule: HistoryRule = STRICT_RULE,
    lag_days: Sequence[int] = LAG_DAYS,
) -> DataFrame:
    """Build the strict feature table (44 columns by default), dropping rows with any missing lag.

    Lag columns are numbered by their position in ``lag_days``.
    """
    return strict_features_from_activity(
        aggregate_daily_activity(payments, views), shops, rule, lag_days
    )


def strict_features_from_activity(
    activity: DataFrame,
    shops: DataFrame,
    rule: HistoryRule = STRICT_RULE,
    lag_days: Sequence[int] = LAG_DAYS,
) -> DataFrame:
    """Build the ``strict_features`` table from the output of ``aggregate_daily_activity``."""
    anchors = build_anchors(activity, rule, "drop", lag_days)
    features = to_feature_table(
        anchors, shops, ["pay_events", *lag_names(SERIES, lag_days)]
    )
    return _rename_lags_by_position(features, lag_days)


def zero_filled_features(
    payments: DataFrame,
    views: DataFrame,
    rule: HistoryRule = ZERO_FILLED_RULE,
    lag_days: Sequence[int] = LAG_DAYS,
) -> DataFrame:
    """Build the feature table with missing lags filled with 0 and no shop attributes (35 columns by default).

    Lag columns are numbered by their position in ``lag_days``.
    """
    return zero_filled_features_from_activity(
        aggregate_daily_activity(payments, views), rule, lag_days
    )


def zero_filled_features_from_activity(
    activity: DataFrame,
    rule: HistoryRule = ZERO_FILLED_RULE,
    lag_days: Sequence[int] = LAG_DAYS,
) -> DataFrame:
    """Build the ``zero_filled_features`` table from the output of ``aggregate_daily_activity``."""
    anchors = build_anchors(activity, rule, "zero", lag_days)
    nevents = F.col("pay_events").alias("nevents")
    features = anchors.select(
        "shop_id", *calendar_parts(), nevents, *lag_names(SERIES, lag_days)
    )
    return _rename_lags_by_position(features, lag_days)


def get_first_rows(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows ordered by all columns. Each task keeps only its local top ``limit``."""
    return df.orderBy(df.columns).limit(limit)


def _rename_lags_by_position(df: DataFrame, lag_days: Sequence[int]) -> DataFrame:
    names = lag_names(SERIES, range(1, len(lag_days) + 1))
    return df.toDF(*df.columns[: -len(names)], *names)


def feature_table_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 44-column feature table, where column ``_k`` holds the count from ``k`` days earlier."""
    return strict_features(*read_inputs(spark, data_dir))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 44-column feature table in the original layout, where ``_6`` to ``_9`` hold lags 7, 8, 9, 6."""
    return strict_features(*read_inputs(spark, data_dir), lag_days=ORIGINAL_LAG_DAYS)


def feature_table_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 35-column feature table for shops with a long history, using 0 for days without events."""
    return zero_filled_features(*read_logs(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the strict feature table, ordered by shop and date."""
    return get_first_rows(feature_table_strict(spark, data_dir))


def self_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment days with 14 daily payment lags, for use when no view log is available."""
    lagged = with_lags(
        count_daily_events(read_payments(spark, data_dir)),
        ["pay_events"],
        LAG_DAYS,
        "drop",
    )
    return lagged.select(
        "shop_id", format_iso_date("event_date").alias("date"), "pay_events", *PAY_LAGS
    )


def cross_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment days with 14 daily view lags. The lagged days do not need to have payments."""
    lagged = with_lags(
        aggregate_daily_activity(*read_logs(spark, data_dir)),
        ["view_events"],
        LAG_DAYS,
        "drop",
    )
    payment_days = lagged.filter("pay_events IS NOT NULL")
    return payment_days.select(
        "shop_id", format_iso_date("event_date").alias("date"), "pay_events", *VIEW_LAGS
    )


FEATURE_TABLE_STRICT_SQL = f"""
WITH {sql.ANCHORS}
SELECT shop_id, {sql.CALENDAR}, {sql.ATTRIBUTES}, pay_events, {sql.LAGS}
FROM anchors JOIN shop_info USING (shop_id)
"""

FEATURE_PROJECTION_SQL = f"""
SELECT * REPLACE (
    pay_events_7 AS pay_events_6, pay_events_8 AS pay_events_7,
    pay_events_9 AS pay_events_8, pay_events_6 AS pay_events_9,
    view_events_7 AS view_events_6, view_events_8 AS view_events_7,
    view_events_9 AS view_events_8, view_events_6 AS view_events_9
) FROM ({FEATURE_TABLE_STRICT_SQL})
"""

FEATURE_TABLE_ZERO_FILLED_SQL = f"""
WITH {sql.ANCHORS}
SELECT shop_id, {sql.CALENDAR}, pay_events AS nevents, {sql.LAGS}
FROM lagged WHERE last_d - first_d > 120 AND d - first_d > 90
"""

PREVIEW_SQL = f"FROM ({FEATURE_TABLE_STRICT_SQL}) ORDER BY ALL NULLS FIRST LIMIT 10"

SELF_LAG_FEATURES_SQL = f"""
WITH {sql.ANCHORS}
SELECT shop_id, strftime(d, '%Y-%m-%d') AS date, pay_events, {sql.expand_template("pay_events_{k}")}
FROM lagged WHERE pay_days_before = 14
"""

CROSS_LAG_FEATURES_SQL = f"""
WITH {sql.ANCHORS}
SELECT shop_id, strftime(d, '%Y-%m-%d') AS date, pay_events, {sql.expand_template("view_events_{k}")}
FROM lagged WHERE view_days_before = 14
"""
