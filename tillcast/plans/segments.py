"""Cross-shop features: weekly lags per market segment and demand at neighbouring shops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import week_number, week_start
from tillcast.operators.counts import aggregate_activity, count_daily_events, union_logs
from tillcast.operators.dimension import get_group_memberships
from tillcast.operators.lags import lag_names, with_lags
from tillcast.operators.timeline import SHOP_DAYS, Timeline
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_inputs, read_payments, read_shops

_LOCATION_DAYS = Timeline(("location_id",), "event_date")


def build_segment_weekly_lags(
    payments: DataFrame,
    views: DataFrame,
    shops: DataFrame,
    segment_cols: Sequence[str] = ("city_name", "category1"),
    lag_weeks: int = 4,
) -> DataFrame:
    """Return one row per segment and week with payments, with ``lag_weeks`` zero-filled lags of each count."""
    shop_weeks = aggregate_activity(
        union_logs(payments, views), week_number().alias("week")
    )
    segment_weeks = (
        shop_weeks.join(get_group_memberships(shops, *segment_cols), "shop_id")
        .groupBy(*segment_cols, "week")
        .agg(
            F.sum("pay_events").alias("pay_week"),
            F.sum("view_events").alias("view_week"),
            F.count("pay_events").alias("active_shops"),
        )
    )
    value_cols = ("pay_week", "view_week")
    offsets = range(1, lag_weeks + 1)
    lagged = with_lags(
        segment_weeks,
        value_cols,
        offsets,
        "zero",
        Timeline(tuple(segment_cols), "week"),
    )
    return lagged.filter("pay_week IS NOT NULL").select(
        *segment_cols,
        week_start("week").alias("week_start"),
        F.col("pay_week").alias("pay_events"),
        "active_shops",
        *lag_names(value_cols, offsets),
    )


def compute_neighbour_demand(daily_pay: DataFrame, shops: DataFrame) -> DataFrame:
    """For each shop and payment day, compute trailing payment counts of the other shops at the same location.

    Neighbour counts are the location total minus the shop's own count, which avoids a pairwise self-join.
    """
    locations = (
        shops.filter("location_id IS NOT NULL")
        .groupBy("shop_id")
        .agg(F.min("location_id").alias("location_id"))
    )
    daily_with_location = daily_pay.join(locations, "shop_id")
    location_days = daily_with_location.groupBy("location_id", "event_date").agg(
        F.sum("pay_events").alias("pay_events"), F.count("*").alias("open_shops")
    )
    location_totals = location_days.select(
        "location_id",
        "event_date",
        _trailing_sum(_LOCATION_DAYS, "pay_events", 1).alias("all_1"),
        _trailing_sum(_LOCATION_DAYS, "pay_events", 7).alias("all_7d"),
        _trailing_sum(_LOCATION_DAYS, "open_shops", 1).alias("all_open_1"),
    )
    shop_totals = daily_with_location.withColumns(
        {
            "own_1": _trailing_sum(SHOP_DAYS, "pay_events", 1),
            "own_7d": _trailing_sum(SHOP_DAYS, "pay_events", 7),
        }
    )
    return shop_totals.join(location_totals, ["location_id", "event_date"]).selectExpr(
        "shop_id",
        "event_date AS anchor_date",
        "pay_events",
        "location_id",
        "all_1 - own_1 AS neighbour_pay_1",
        "all_open_1 - IF(own_1 > 0, 1, 0) AS neighbours_open_1",
        "all_7d - own_7d AS neighbour_pay_7d",
        "try_divide(own_7d, all_7d) AS own_share_7d",
    )


def _trailing_sum(timeline: Timeline, value_col: str, window_days: int) -> Column:
    return F.coalesce(timeline.between(f"sum({value_col})", -window_days, -1), F.lit(0))


def segment_weekly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly lag features per city and category, for planning when shop-level data is too sparse."""
    return build_segment_weekly_lags(*read_inputs(spark, data_dir))


def neighbour_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 1-day and 7-day payment counts of neighbouring shops for each payment day."""
    return compute_neighbour_demand(
        count_daily_events(read_payments(spark, data_dir)), read_shops(spark, data_dir)
    )


SEGMENT_WEEKLY_LAG_FEATURES_SQL = f"""
WITH {sql.LOGS}, weekly AS (
    SELECT city_name, category1, date_trunc('week', d)::DATE AS w,
        count(*) FILTER (log_name = 'pay') AS paid, count(*) FILTER (log_name = 'view') AS seen,
        count(DISTINCT shop_id) FILTER (log_name = 'pay') AS shops
    FROM dated JOIN (SELECT DISTINCT shop_id, city_name, category1 FROM shop_info) USING (shop_id)
    GROUP BY ALL
)
SELECT a.city_name, a.category1, a.w AS week_start, a.paid AS pay_events, a.shops AS active_shops,
    {sql.expand_template("coalesce(max(b.paid) FILTER (a.w - b.w = 7 * {k}), 0) AS pay_week_{k}", range(1, 5))},
    {sql.expand_template("coalesce(max(b.seen) FILTER (a.w - b.w = 7 * {k}), 0) AS view_week_{k}", range(1, 5))}
FROM weekly a JOIN weekly b ON a.city_name IS NOT DISTINCT FROM b.city_name
    AND a.category1 IS NOT DISTINCT FROM b.category1 AND b.w BETWEEN a.w - 28 AND a.w
WHERE a.paid > 0 GROUP BY ALL
"""

NEIGHBOUR_DEMAND_FEATURES_SQL = f"""
WITH {sql.PAY_DAYS}, located AS (
    FROM pay JOIN (SELECT shop_id, min(location_id) AS location_id FROM shop_info GROUP BY ALL) USING (shop_id)
    WHERE location_id IS NOT NULL
)
SELECT a.shop_id, a.d AS anchor_date, a.n AS pay_events, a.location_id,
    coalesce(sum(b.n) FILTER (b.shop_id <> a.shop_id AND b.d = a.d - 1), 0)::BIGINT AS neighbour_pay_1,
    count(*) FILTER (b.shop_id <> a.shop_id AND b.d = a.d - 1) AS neighbours_open_1,
    coalesce(sum(b.n) FILTER (b.shop_id <> a.shop_id), 0)::BIGINT AS neighbour_pay_7d,
    coalesce(sum(b.n) FILTER (b.shop_id = a.shop_id), 0) / sum(b.n) AS own_share_7d
FROM located a LEFT JOIN located b ON b.location_id = a.location_id AND b.d BETWEEN a.d - 7 AND a.d - 1
GROUP BY a.shop_id, a.d, a.n, a.location_id
"""
