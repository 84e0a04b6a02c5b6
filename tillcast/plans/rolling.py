"""Rolling-window features for demand level and volatility. Unlike strict lags, they tolerate gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.stats import zero_padded_median, population_std
from tillcast.operators.counts import aggregate_daily_activity
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_logs

_AGGREGATES = {
    "pay_total": "sum(pay_events)",
    "pay_squares": "sum(double(pay_events) * pay_events)",
    "pay_max": "max(pay_events)",
    "view_total": "sum(view_events)",
}


def compute_rolling_demand(
    activity: DataFrame, short_days: int = 7, long_days: int = 28
) -> DataFrame:
    """Compute rolling statistics over the ``short_days`` and ``long_days`` before each payment day.

    Missing days count as 0. Zeros do not affect sums and sort last, so the sparse series needs no gap filling.
    """
    window_aggs = {
        f"{name}_{days}d": F.coalesce(SHOP_DAYS.between(aggregate, -days, -1), F.lit(0))
        for days in (short_days, long_days)
        for name, aggregate in _AGGREGATES.items()
    }
    sorted_counts = F.sort_array(
        SHOP_DAYS.between("collect_list(pay_events)", -long_days, -1), asc=False
    )
    payment_days = activity.withColumns(
        {**window_aggs, "active_days": sorted_counts}
    ).filter("pay_events IS NOT NULL")
    return payment_days.select(
        "shop_id",
        F.col("event_date").alias("anchor_date"),
        "pay_events",
        *_pay_stat_columns(short_days),
        *_pay_stat_columns(long_days),
        zero_padded_median(F.col("active_days"), long_days).alias(
            f"pay_median_{long_days}d"
        ),
        F.size("active_days").alias(f"pay_active_days_{long_days}d"),
        *(
            (F.col(f"view_total_{n}d") / n).alias(f"view_mean_{n}d")
            for n in (short_days, long_days)
        ),
    )


def _pay_stat_columns(days: int) -> list[Column]:
    total, sum_of_squares, max_count = (
        F.col(f"pay_{name}_{days}d") for name in ("total", "squares", "max")
    )
    return [
        (total / days).alias(f"pay_mean_{days}d"),
        population_std(total, sum_of_squares, max_count, days).alias(
            f"pay_std_{days}d"
        ),
        max_count,
    ]


def rolling_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 7- and 28-day mean, standard deviation and max, and 28-day median, per payment day."""
    return compute_rolling_demand(aggregate_daily_activity(*read_logs(spark, data_dir)))


ROLLING_DEMAND_FEATURES_SQL = f"""
WITH {sql.LOGS}, {sql.PAY_DAYS}, history AS (
    SELECT a.shop_id, a.d, a.n, k, coalesce(p.n, 0) AS paid, coalesce(v.n, 0) AS seen
    FROM (SELECT *, unnest(range(1, 29))::INTEGER AS k FROM pay) a
    LEFT JOIN pay p ON p.shop_id = a.shop_id AND p.d = a.d - k
    LEFT JOIN daily v ON v.log_name = 'view' AND v.shop_id = a.shop_id AND v.d = a.d - k
)
SELECT shop_id, d AS anchor_date, n AS pay_events,
    avg(paid) FILTER (k <= 7) AS pay_mean_7d, stddev_pop(paid) FILTER (k <= 7) AS pay_std_7d,
    max(paid) FILTER (k <= 7) AS pay_max_7d,
    avg(paid) AS pay_mean_28d, stddev_pop(paid) AS pay_std_28d, max(paid) AS pay_max_28d,
    median(paid) AS pay_median_28d, count_if(paid > 0)::INTEGER AS pay_active_days_28d,
    avg(seen) FILTER (k <= 7) AS view_mean_7d, avg(seen) AS view_mean_28d
FROM history GROUP BY shop_id, d, n
"""
