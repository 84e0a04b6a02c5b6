"""Intermittent demand models for shops whose sparse payments yield few or no strict lag rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.smoothing import LAST_DAY
from tillcast.operators.counts import count_daily_events
from tillcast.operators.eligibility import STRICT_RULE
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_payments

# Thresholds from Syntetos, Boylan and Croston, "On the categorization of demand patterns" (2005).
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49


def classify_demand_patterns(daily_pay: DataFrame) -> DataFrame:
    """Classify each series with enough history as smooth, erratic, intermittent or lumpy.

    Uses the average demand interval (ADI, the mean number of days between payment days) and the squared
    coefficient of variation of the counts on those days.
    """
    demand_size = F.col("pay_events").cast("double")
    shop_stats = daily_pay.groupBy("shop_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count("*").alias("pay_days"),
        F.sum(demand_size).alias("total"),
        F.sum(demand_size * demand_size).alias("squares"),
    )
    return shop_stats.filter(STRICT_RULE.long_enough()).selectExpr(
        "shop_id",
        "pay_days",
        "datediff(last_date, first_date) / (pay_days - 1) AS mean_interval",
        "(pay_days * squares - total * total) / (total * total) AS squared_variation",
        f"""IF(mean_interval < {ADI_THRESHOLD}D,
               IF(squared_variation < {CV_SQUARED_THRESHOLD}D, 'smooth', 'erratic'),
               IF(squared_variation < {CV_SQUARED_THRESHOLD}D, 'intermittent', 'lumpy')) AS pattern""",
    )


def forecast_intermittent_demand(
    daily_pay: DataFrame, last_day: date, smoothing: float = 0.1
) -> DataFrame:
    """Forecast each shop's daily payments after ``last_day`` with the Teunter-Syntetos-Babai (TSB, 2011) method.

    Demand probability is smoothed over every day, so it decays while a shop is inactive. Demand size is
    smoothed over payment days only. Both are initialised from the shop's first payment day. Exponential
    smoothing is a weighted sum in which days without payments contribute zero, so no gap filling is needed.
    """
    history = daily_pay.filter(F.col("event_date") <= last_day).withColumns(
        {
            "position": F.row_number().over(SHOP_DAYS.in_order),
            "pay_days": F.count("*").over(SHOP_DAYS.whole),
        }
    )
    weight = F.when(F.col("position") == 1, 1.0).otherwise(smoothing)
    age_days = F.datediff(F.lit(last_day), "event_date")
    age_pay_days = F.col("pay_days") - F.col("position")
    smoothed = history.groupBy("shop_id").agg(
        F.sum(weight * F.pow(1 - smoothing, age_days)).alias("pay_day_chance"),
        F.sum(weight * F.pow(1 - smoothing, age_pay_days) * F.col("pay_events")).alias(
            "pay_day_size"
        ),
    )
    return smoothed.withColumn(
        "forecast", F.col("pay_day_chance") * F.col("pay_day_size")
    )


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shop's demand as smooth, erratic, intermittent or lumpy to guide model selection."""
    return classify_demand_patterns(count_daily_events(read_payments(spark, data_dir)))


def intermittent_pay_forecast(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Forecast daily payments for every shop, including those with data too sparse for a lag model."""
    return forecast_intermittent_demand(
        count_daily_events(read_payments(spark, data_dir)), last_day
    )


DEMAND_PATTERN_CLASSES_SQL = f"""
WITH {sql.PAY_DAYS}, gaps AS (SELECT *, d - lag(d) OVER (PARTITION BY shop_id ORDER BY d) AS gap FROM pay)
SELECT shop_id, count(*) AS pay_days, sum(gap) / count(gap) AS mean_interval,
    var_pop(n) / avg(n) ** 2 AS squared_variation,
    ['smooth', 'erratic', 'intermittent', 'lumpy'][
        1 + (round(squared_variation, 12) >= 0.49)::INTEGER + 2 * (mean_interval >= 1.32)::INTEGER
    ] AS pattern
FROM gaps GROUP BY shop_id HAVING sum(gap) > 15
"""

INTERMITTENT_PAY_FORECAST_SQL = f"""
WITH RECURSIVE {sql.PAY_DAYS}, states(shop_id, d, chance, size) AS (
    SELECT shop_id, d, 1::DOUBLE, n::DOUBLE FROM pay JOIN spans USING (shop_id) WHERE d = first_d
    UNION ALL
    SELECT s.shop_id, s.d + 1, chance + 0.1 * ((n IS NOT NULL)::INTEGER - chance),
        coalesce(size + 0.1 * (n - size), size)
    FROM states s LEFT JOIN pay p ON p.shop_id = s.shop_id AND p.d = s.d + 1 WHERE s.d < DATE '2024-04-30'
)
SELECT shop_id, chance AS pay_day_chance, size AS pay_day_size, chance * size AS forecast
FROM states WHERE d = DATE '2024-04-30'
"""
