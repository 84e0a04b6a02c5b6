"""Backtest of three baseline forecasts that serve as benchmarks for trained models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import filter_countable_events
from tillcast.operators.origins import trailing_sum_sql, build_weekly_origins
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_payments

_REFERENCE_SUNDAY = date(1970, 1, 4)


def backtest_baselines(payments: DataFrame, weeks_ahead: int = 2) -> DataFrame:
    """Compute error metrics per horizon for the naive, weekly seasonal naive and 14-day mean forecasts.

    The forecast origins are all Sundays after a shop's warm-up period whose horizons fall entirely
    within the shop's date range.
    """
    events = filter_countable_events(payments).withColumn("log_name", F.lit("pay"))
    origins = build_weekly_origins(events, ["pay"], _REFERENCE_SUNDAY, 2, weeks_ahead)
    forecasts = (
        origins.filter(F.datediff("last_date", "origin") >= 7 * weeks_ahead)
        .withColumn("mean_14", F.expr(trailing_sum_sql("pay", 14)) / 14)
        .selectExpr("*", "posexplode(pay_next) AS (ahead, actual)")
        .selectExpr(
            "ahead + 1 AS horizon",
            "actual",
            "double(pay_past[0]) AS last_day",
            "double(pay_past[6 - ahead % 7]) AS last_week",
            "mean_14",
        )
        .unpivot(["horizon", "actual"], None, "baseline", "forecast")
    )
    abs_error = F.abs(F.col("forecast") - F.col("actual"))
    return forecasts.groupBy("baseline", "horizon").agg(
        F.count("*").alias("n_forecasts"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(
            F.zeroifnull(F.try_divide(abs_error, F.col("forecast") + F.col("actual")))
        ).alias("relative_error"),
    )


def baseline_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baseline forecasts from weekly origins and return their errors for each of 14 horizons."""
    return backtest_baselines(read_payments(spark, data_dir))


BASELINE_FORECAST_BACKTEST_SQL = f"""
WITH {sql.FILLED_DAYS}, origins AS (
    SELECT shop_id, d, n, avg(n) OVER (PARTITION BY shop_id ORDER BY d ROWS 13 PRECEDING) AS mean_14
    FROM filled QUALIFY isodow(d) = 7 AND d - first_d > 15 AND last_d - d >= 14
), forecasts AS (
    SELECT horizon, t.n AS actual, unnest(['last_day', 'last_week', 'mean_14']) AS baseline,
        unnest([o.n, w.n, o.mean_14]) AS forecast
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS horizon FROM origins) o
    JOIN filled t ON t.shop_id = o.shop_id AND t.d = o.d + horizon
    JOIN filled w ON w.shop_id = o.shop_id AND w.d = o.d + horizon - CASE WHEN horizon <= 7 THEN 7 ELSE 14 END
)
SELECT baseline, horizon, count(*) AS n_forecasts, avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse,
    avg(CASE WHEN forecast + actual = 0 THEN 0 ELSE abs(forecast - actual) / (forecast + actual) END)
        AS relative_error
FROM forecasts GROUP BY ALL
"""
