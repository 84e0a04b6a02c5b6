"""Daily payment and view counts: per log, combined, and enriched with shop attributes."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import calendar_parts, format_iso_date
from tillcast.operators.counts import (
    SERIES,
    aggregate_daily_activity,
    count_daily_events,
    daily_series,
)
from tillcast.operators.dimension import join_shop_attributes
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_logs, read_payments, read_shops, read_table
from tillcast.sources.schemas import SHOP_ATTRIBUTES


def daily_pay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per shop and day, including groups with a null shop or timestamp."""
    return daily_series(read_payments(spark, data_dir))


def daily_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per shop and day, including groups with a null shop or timestamp."""
    return daily_series(read_table(spark, data_dir, "user_view"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and view counts per shop and day, with null where a log has no events."""
    activity = aggregate_daily_activity(*read_logs(spark, data_dir))
    return activity.select(
        "shop_id", format_iso_date("event_date").alias("date"), *SERIES
    )


def dimension_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily payment counts to shop attributes, producing one row per matching dimension row."""
    daily = count_daily_events(read_payments(spark, data_dir), "nevents")
    enriched = join_shop_attributes(daily, read_shops(spark, data_dir))
    return enriched.select("shop_id", *calendar_parts(), "nevents", *SHOP_ATTRIBUTES)


DAILY_PAY_COUNTS_SQL = f"""
SELECT shop_id, {sql.CALENDAR}, count(*) AS nevents
FROM (SELECT shop_id, "timestamp"::DATE AS d FROM user_pay) GROUP BY ALL
"""

DAILY_VIEW_COUNTS_SQL = f"""
SELECT shop_id, {sql.CALENDAR}, count(*) AS nevents
FROM (SELECT shop_id, "timestamp"::DATE AS d FROM user_view) GROUP BY ALL
"""

DAILY_ACTIVITY_SQL = f"""
WITH {sql.LOGS}
SELECT shop_id, strftime(d, '%Y-%m-%d') AS date, p.n AS pay_events, v.n AS view_events
FROM (FROM daily WHERE log_name = 'pay') p FULL JOIN (FROM daily WHERE log_name = 'view') v USING (shop_id, d)
"""

DIMENSION_ENRICH_SQL = f"""
WITH {sql.PAY_DAYS}
SELECT shop_id, {sql.CALENDAR}, n AS nevents, {sql.ATTRIBUTES} FROM pay JOIN shop_info USING (shop_id)
"""
