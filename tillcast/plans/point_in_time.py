"""Point-in-time shop attributes, so that later ratings do not leak into training rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import interval
from tillcast.operators.counts import count_daily_events
from tillcast.operators.dimension import get_latest_revisions
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_payments, read_shops, read_table
from tillcast.sources.schemas import SHOP_ATTRIBUTES


def join_attributes_as_of(
    daily_pay: DataFrame, shops: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Join each payment day to the revision effective at its start, dropping days when the shop is marked deleted.

    Days before a shop's first revision join to each of its distinct rows in ``shops``. Revisions are
    deduplicated to one per shop and day, and only their dates pass through the window, not their attributes.
    """
    adjusted_ts = F.col("revised_at") - interval(timedelta(microseconds=1))
    dated_revisions = revisions.withColumn(
        "in_force_from", F.date_add(adjusted_ts.cast("date"), 1)
    )
    daily_revisions = get_latest_revisions(dated_revisions, "in_force_from")

    effective_dates = daily_revisions.selectExpr(
        "shop_id", "in_force_from AS event_date", "in_force_from"
    )
    payment_days = (
        daily_pay.unionByName(effective_dates, allowMissingColumns=True)
        .withColumn("in_force_from", F.max("in_force_from").over(SHOP_DAYS.in_order))
        .filter("pay_events IS NOT NULL")
    )
    versions = daily_revisions.filter("NOT is_deleted").unionByName(
        shops.distinct(), allowMissingColumns=True
    )
    join_condition = F.expr(
        "day.shop_id = version.shop_id AND day.in_force_from <=> version.in_force_from"
    )
    return (
        payment_days.alias("day")
        .join(versions.alias("version"), join_condition)
        .selectExpr(
            "day.shop_id",
            "event_date AS anchor_date",
            "pay_events",
            "revision_id",
            *SHOP_ATTRIBUTES,
        )
    )


def point_in_time_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment counts with the shop attributes effective on each day."""
    daily_pay = count_daily_events(read_payments(spark, data_dir))
    revisions = read_table(spark, data_dir, "shop_revisions")
    return join_attributes_as_of(daily_pay, read_shops(spark, data_dir), revisions)


POINT_IN_TIME_ATTRIBUTES_SQL = f"""
WITH {sql.PAY_DAYS}, revised AS (
    FROM pay JOIN shop_revisions USING (shop_id) WHERE revised_at <= d::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY shop_id, d ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT shop_id, d AS anchor_date, n AS pay_events, revision_id, {sql.ATTRIBUTES}
FROM revised WHERE NOT is_deleted
UNION ALL
SELECT shop_id, d, n, NULL, {sql.ATTRIBUTES}
FROM pay ANTI JOIN revised USING (shop_id, d) JOIN (SELECT DISTINCT * FROM shop_info) USING (shop_id)
"""
