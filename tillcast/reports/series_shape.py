"""Time series reports on each shop's payments: weekly seasonality, anomalies and level shifts.

Each series covers every day from the shop's first payment day through its last, zero-filled on days
without payments. After the daily aggregation, each report needs one shuffle by shop.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.stats import zero_padded_median
from tillcast.operators.counts import count_daily_events
from tillcast.operators.eligibility import STRICT_RULE, with_payment_span
from tillcast.operators.timeline import SHOP_DAYS, fill_gaps
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_payments


def decompose(daily_pay: DataFrame) -> DataFrame:
    """Decompose each series with enough history into a centred 7-day moving average, weekday effect and remainder."""
    series = fill_gaps(
        with_payment_span(daily_pay).filter(STRICT_RULE.long_enough()), ["pay_events"]
    )
    has_full_week = F.expr("event_date BETWEEN first_date + 3 AND last_date - 3")
    week_sum = F.sum("pay_events").over(SHOP_DAYS.in_order.rowsBetween(-3, 3))
    with_trend = series.withColumns(
        {
            "trend": F.when(has_full_week, week_sum / 7),
            "weekday": F.weekday("event_date"),
        }
    )

    detrended_means = [
        F.avg(F.expr(f"IF(weekday = {day}, pay_events - trend, NULL)"))
        for day in range(7)
    ]
    with_means = with_trend.withColumn(
        "excess", F.array(*(mean.over(SHOP_DAYS.whole) for mean in detrended_means))
    )
    return with_means.selectExpr(
        "shop_id",
        "event_date",
        "pay_events",
        "trend",
        f"excess[weekday] - ({' + '.join(f'excess[{day}]' for day in range(7))}) / 7 AS weekday_effect",
        "pay_events - trend - weekday_effect AS remainder",
    )


def detect_anomalies(
    daily_pay: DataFrame, window_days: int = 28, mad_threshold: float = 3.0
) -> DataFrame:
    """Return the days whose payment count is more than ``mad_threshold`` MADs from the trailing median.

    The MAD (median absolute deviation) is floored at 1 for this check, so that low-volume shops are not
    flagged for every payment.
    """
    history = F.collect_list("pay_events").over(
        SHOP_DAYS.in_order.rowsBetween(-window_days, -1)
    )
    with_median = (
        fill_gaps(daily_pay, ["pay_events"])
        .withColumn("history", history)
        .filter(F.size("history") == window_days)
        # Exploding a one-element array stops the optimizer from inlining and repeating the sort at each use.
        .withColumn("ordered", F.explode(F.array(F.sort_array("history", asc=False))))
        .withColumn("usual", zero_padded_median(F.col("ordered"), window_days))
    )
    abs_deviation = F.abs(F.col("pay_events") - F.col("usual"))
    history_deviations = F.array(
        *(F.expr(f"abs(ordered[{i}] - usual)") for i in range(window_days))
    )
    return (
        with_median.filter(abs_deviation > mad_threshold)
        .withColumn(
            "deviations",
            F.explode(F.array(F.sort_array(history_deviations, asc=False))),
        )
        .withColumn("spread", zero_padded_median(F.col("deviations"), window_days))
        .filter(abs_deviation > mad_threshold * F.col("spread"))
        .withColumn("direction", F.expr("IF(pay_events > usual, 'spike', 'drop')"))
        .select("shop_id", "event_date", "pay_events", "usual", "spread", "direction")
    )


def detect_level_shifts(daily_pay: DataFrame, min_segment_days: int = 14) -> DataFrame:
    """Find each series' least-squares change point with at least ``min_segment_days`` on each side.

    The reduction in squared error for every split is computed in one pass from running totals. Ties go to the earliest.
    """
    candidates = fill_gaps(daily_pay, ["pay_events"]).withColumns(
        {
            "days": F.count("*").over(SHOP_DAYS.whole),
            "total": F.sum("pay_events").over(SHOP_DAYS.whole),
            "variance": F.var_pop("pay_events").over(SHOP_DAYS.whole),
            "days_before": F.row_number().over(SHOP_DAYS.in_order) - 1,
            "total_before": F.sum("pay_events").over(SHOP_DAYS.in_order)
            - F.col("pay_events"),
        }
    )
    # Keep the score's terms integer-valued until a single final division, so equally good splits tie exactly.
    scored = candidates.filter(
        f"days_before BETWEEN {min_segment_days} AND days - {min_segment_days}"
    ).selectExpr(
        "shop_id",
        "event_date AS shift_date",
        "total_before / days_before AS mean_before",
        "(total - total_before) / (days - days_before) AS mean_after",
        "double(days * total_before - days_before * total) AS contrast",
        "contrast * contrast / (double(days) * days_before * (days - days_before)) AS saving",
        "coalesce(try_divide(saving, days * variance), 0) AS explained_share",
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY shop_id ORDER BY saving DESC, shift_date)"
    )
    return (
        scored.withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank", "contrast", "saving")
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each shop's daily payment counts into trend, weekday effect and remainder."""
    return decompose(count_daily_events(read_payments(spark, data_dir)))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier days against each shop's recent history, such as promotions and outages that distort lags."""
    return detect_anomalies(count_daily_events(read_payments(spark, data_dir)))


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's strongest level shift in demand, before which history has little predictive value."""
    return detect_level_shifts(count_daily_events(read_payments(spark, data_dir)))


SEASONAL_DECOMPOSITION_SQL = f"""
WITH {sql.FILLED_DAYS}, trended AS (
    SELECT a.shop_id, a.d, isodow(a.d) AS weekday, a.n, CASE WHEN count(*) = 7 THEN avg(b.n) END AS trend
    FROM filled a JOIN filled b ON b.shop_id = a.shop_id AND b.d BETWEEN a.d - 3 AND a.d + 3
    WHERE a.last_d - a.first_d > 15 GROUP BY a.shop_id, a.d, a.n
), effects AS (
    SELECT shop_id, weekday, avg(n - trend) - avg(avg(n - trend)) OVER (PARTITION BY shop_id) AS effect
    FROM trended GROUP BY shop_id, weekday
)
SELECT shop_id, d AS event_date, n AS pay_events, trend, effect AS weekday_effect,
    n - trend - effect AS remainder
FROM trended JOIN effects USING (shop_id, weekday)
"""

DAILY_ANOMALIES_SQL = f"""
WITH {sql.FILLED_DAYS}, history AS (
    SELECT a.shop_id, a.d, a.n, b.n AS earlier, median(b.n) OVER (PARTITION BY a.shop_id, a.d) AS usual
    FROM filled a JOIN filled b ON b.shop_id = a.shop_id AND b.d BETWEEN a.d - 28 AND a.d - 1
    WHERE a.d - a.first_d >= 28
)
SELECT shop_id, d AS event_date, n AS pay_events, usual, median(abs(earlier - usual)) AS spread,
    CASE WHEN n > usual THEN 'spike' ELSE 'drop' END AS direction
FROM history GROUP BY shop_id, d, n, usual HAVING abs(n - usual) > 3 * greatest(spread, 1)
"""

LEVEL_SHIFT_DETECTION_SQL = f"""
WITH {sql.FILLED_DAYS}, cuts AS (
    SELECT shop_id, d, avg(n) OVER earlier AS mean_before, avg(n) OVER later AS mean_after,
        regr_sxx(n, n) OVER earlier + regr_sxx(n, n) OVER later AS cut_error,
        regr_sxx(n, n) OVER (PARTITION BY shop_id) AS uncut_error
    FROM filled
    WINDOW earlier AS (PARTITION BY shop_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY shop_id ORDER BY d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY d - first_d >= 14 AND last_d - d >= 13
)
SELECT shop_id, d AS shift_date, mean_before, mean_after,
    CASE WHEN uncut_error = 0 THEN 0 ELSE 1 - cut_error / uncut_error END AS explained_share
FROM cuts QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY round(explained_share, 11) DESC, d) = 1
"""
