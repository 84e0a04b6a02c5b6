"""Alternatives to the 14-day lag table: same-weekday lags, multi-horizon targets and hourly lags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import hour_number, hour_start
from tillcast.operators.counts import (
    aggregate_activity,
    aggregate_daily_activity,
    filter_countable_events,
    count_daily_events,
    union_logs,
)
from tillcast.operators.eligibility import with_payment_span
from tillcast.operators.lags import lag_names, with_lags
from tillcast.operators.timeline import SHOP_DAYS, Timeline
from tillcast.plans import shared_sql as sql
from tillcast.plans.feature_tables import COUNT_COLUMNS, build_anchors
from tillcast.sources.readers import read_logs, read_payments

HOUR_LAGS = (1, 2, 3, 24, 168)


def build_same_weekday_lags(daily_pay: DataFrame, weeks: int = 8) -> DataFrame:
    """Build same-weekday lags per payment day: 0 for days without payments, null before the shop's first payment."""
    offsets = range(7, 7 * weeks + 1, 7)
    lag_cols = lag_names(["pay_events"], offsets)
    lagged = with_lags(with_payment_span(daily_pay), ["pay_events"], offsets, "zero")
    return lagged.withColumn("age", F.datediff("event_date", "first_date")).selectExpr(
        "shop_id",
        "event_date AS anchor_date",
        "pay_events",
        *(
            f"IF(age >= {offset}, {name}, NULL) AS {name}"
            for name, offset in zip(lag_cols, offsets)
        ),
        f"int(least(age DIV 7, {weeks})) AS weeks_known",
        f"try_divide({' + '.join(lag_cols)}, weeks_known) AS weekday_mean",
    )


def build_multi_horizon_targets(
    payments: DataFrame, views: DataFrame, horizon: int = 14
) -> DataFrame:
    """Build strict anchors with payment counts for the next ``horizon`` days, null past the end of the log."""
    log_end = (
        filter_countable_events(payments).agg(F.max("timestamp").cast("date")).scalar()
    )
    lead_cols = {
        f"pay_ahead_{k}": SHOP_DAYS.at("pay_events", k) for k in range(1, horizon + 1)
    }
    anchors = build_anchors(
        aggregate_daily_activity(payments, views).withColumns(lead_cols)
    )
    return anchors.withColumn(
        "days_logged", F.datediff(log_end, "event_date")
    ).selectExpr(
        "shop_id",
        "event_date AS anchor_date",
        *COUNT_COLUMNS,
        *(
            f"IF(days_logged >= {k}, coalesce({name}, 0), NULL) AS {name}"
            for k, name in enumerate(lead_cols, 1)
        ),
    )


def build_hourly_lags(
    payments: DataFrame, views: DataFrame, lag_hours: Sequence[int] = HOUR_LAGS
) -> DataFrame:
    """Build zero-filled payment and view lags at ``lag_hours`` for each shop and clock hour with a payment."""
    hourly = aggregate_activity(
        union_logs(payments, views), hour_number().alias("hour")
    )
    rename_map = {"pay_events": "pay_hour", "view_events": "view_hour"}
    timeline = Timeline(("shop_id",), "hour")
    lagged = with_lags(
        hourly.withColumnsRenamed(rename_map),
        list(rename_map.values()),
        lag_hours,
        "zero",
        timeline,
    )
    return lagged.filter("pay_hour IS NOT NULL").select(
        "shop_id",
        hour_start("hour").alias("hour_start"),
        F.col("pay_hour").alias("pay_events"),
        *lag_names(rename_map.values(), lag_hours),
    )


def same_weekday_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment days with the same weekday's payment count for each of the previous eight weeks."""
    return build_same_weekday_lags(count_daily_events(read_payments(spark, data_dir)))


def multi_horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag table with daily payment targets for a 14-day forecast horizon."""
    return build_multi_horizon_targets(*read_logs(spark, data_dir))


def hourly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag features per shop and hour for intraday demand forecasting."""
    return build_hourly_lags(*read_logs(spark, data_dir))


SAME_WEEKDAY_LAG_FEATURES_SQL = f"""
WITH {sql.PAY_DAYS}, history AS (
    SELECT a.shop_id, a.d, a.n, k, CASE WHEN a.d - k >= first_d THEN coalesce(p.n, 0) END AS earlier
    FROM (SELECT *, unnest(range(7, 57, 7))::INTEGER AS k FROM pay JOIN spans USING (shop_id)) a
    LEFT JOIN pay p ON p.shop_id = a.shop_id AND p.d = a.d - k
)
SELECT shop_id, d AS anchor_date, n AS pay_events,
    {sql.expand_template("max(earlier) FILTER (k = {k}) AS pay_events_{k}", range(7, 57, 7))},
    count(earlier)::INTEGER AS weeks_known, avg(earlier) AS weekday_mean
FROM history GROUP BY shop_id, d, n
"""

MULTI_HORIZON_TARGETS_SQL = f"""
WITH {sql.ANCHORS}, future AS (
    SELECT a.shop_id, a.d, k, CASE WHEN a.d + k <= (SELECT max(d) FROM pay) THEN coalesce(p.n, 0) END AS later
    FROM (SELECT shop_id, d, unnest(range(1, 15))::INTEGER AS k FROM anchors) a
    LEFT JOIN pay p ON p.shop_id = a.shop_id AND p.d = a.d + k
)
SELECT shop_id, d AS anchor_date, pay_events, {sql.LAGS},
    {sql.expand_template("max(later) FILTER (k = {k}) AS pay_ahead_{k}")}
FROM anchors JOIN future USING (shop_id, d) GROUP BY ALL
"""

HOURLY_LAG_FEATURES_SQL = f"""
WITH {sql.LOGS}, hourly AS (
    SELECT log_name, shop_id, date_trunc('hour', "timestamp") AS h, count(*) AS n FROM dated GROUP BY ALL
)
SELECT a.shop_id, a.h AS hour_start, a.n AS pay_events,
    {sql.expand_template("coalesce(max(e.n) FILTER (e.log_name = 'pay' AND k = {k}), 0) AS pay_hour_{k}", HOUR_LAGS)},
    {sql.expand_template("coalesce(max(e.n) FILTER (e.log_name = 'view' AND k = {k}), 0) AS view_hour_{k}", HOUR_LAGS)}
FROM (SELECT *, unnest([1, 2, 3, 24, 168]) AS k FROM hourly WHERE log_name = 'pay') a
LEFT JOIN hourly e ON e.shop_id = a.shop_id AND e.h = a.h - to_hours(k)
GROUP BY a.shop_id, a.h, a.n
"""
