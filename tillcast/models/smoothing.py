"""Per-shop Holt-Winters exponential smoothing with a damped trend and additive weekly seasonality."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import count_daily_events
from tillcast.operators.eligibility import STRICT_RULE
from tillcast.operators.timeline import fill_gaps
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_payments

LAST_DAY = date(2024, 4, 30)


@dataclass(frozen=True)
class SmoothingParams:
    """Error-correction coefficients for the level, trend and weekday effect, plus the trend damping factor."""

    level: float = 0.2
    trend: float = 0.02
    weekday: float = 0.1
    damping: float = 0.9

    def step(self, state: Column, count: Column) -> Column:
        """Return the state updated with one day's observed count."""
        trend = state["trend"] * self.damping
        current_effect, *other_effects = (state[f"effect_{day}"] for day in range(7))
        error = count - (state["level"] + trend + current_effect)
        level = state["level"] + trend + error * self.level
        return _state_struct(
            level,
            trend + error * self.trend,
            [*other_effects, current_effect + error * self.weekday],
        )


def _state_struct(level: Column, trend: Column, effects: list[Column]) -> Column:
    """Build the state struct. The weekday effects rotate, so the first always applies to the next day."""
    named_effects = (
        effect.alias(f"effect_{day}") for day, effect in enumerate(effects)
    )
    return F.struct(level.alias("level"), trend.alias("trend"), *named_effects)


def forecast_holt_winters(
    daily_payments: DataFrame,
    last_day: date,
    horizon: int = 14,
    params: SmoothingParams = SmoothingParams(),
) -> DataFrame:
    """Forecast the ``horizon`` days after ``last_day`` for each shop that is past its warm-up by then.

    Each series starts on the shop's first payment date, with missing days zero-filled. Its first week
    initialises the state. The recurrence is computed as a fold over an array of daily counts.
    """
    filled = fill_gaps(
        daily_payments.filter(F.col("event_date") <= last_day),
        ["pay_events"],
        until=F.lit(last_day),
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("event_date", "pay_events")))[
        "pay_events"
    ]
    series = (
        filled.groupBy("shop_id")
        .agg(ordered_counts.alias("counts"))
        .filter(F.size("counts") > STRICT_RULE.warmup + 1)
    )

    first_week = [F.col("counts")[day] for day in range(7)]
    level = sum(first_week) / 7
    initial_state = _state_struct(
        level, F.lit(0.0), [count - level for count in first_week]
    )
    final_state = F.aggregate(
        F.slice("counts", 8, F.size("counts")), initial_state, params.step
    )

    forecast_exprs = [
        f"state.level + {sum(params.damping**day for day in range(1, offset + 2))}D * state.trend"
        f" + state.effect_{offset % 7}"
        for offset in range(horizon)
    ]
    return (
        series.select("shop_id", final_state.alias("state"))
        .selectExpr(
            "shop_id",
            f"posexplode(array({', '.join(forecast_exprs)})) AS (ahead, forecast)",
        )
        .select(
            "shop_id",
            (F.col("ahead") + 1).alias("horizon"),
            F.date_add(F.lit(last_day), F.col("ahead") + 1).alias("forecast_date"),
            F.greatest("forecast", F.lit(0.0)).alias("forecast"),
        )
    )


def seasonal_smoothing_forecast(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Forecast each eligible shop's payment counts for the next 14 days with exponential smoothing."""
    return forecast_holt_winters(
        count_daily_events(read_payments(spark, data_dir)), last_day
    )


SEASONAL_SMOOTHING_FORECAST_SQL = f"""
WITH RECURSIVE {sql.PAY_DAYS}, first_weeks AS (
    SELECT shop_id, max(d) AS d, avg(coalesce(n, 0)) AS mean, list(coalesce(n, 0) ORDER BY isodow(d)) AS counts
    FROM (SELECT shop_id, first_d + unnest(range(7))::INTEGER AS d FROM spans WHERE first_d < DATE '2024-04-15')
    LEFT JOIN pay USING (shop_id, d) GROUP BY shop_id
), states(shop_id, d, l, t, s) AS (
    SELECT shop_id, d, mean, 0::DOUBLE, [n - mean FOR n IN counts] FROM first_weeks
    UNION ALL
    SELECT shop_id, d, l + 0.9 * t + 0.2 * e, 0.9 * t + 0.02 * e,
        [s[w] + CASE WHEN w = isodow(d) THEN 0.1 * e ELSE 0 END FOR w IN range(1, 8)]
    FROM (
        SELECT *, coalesce(n, 0) - (l + 0.9 * t + s[isodow(d)]) AS e
        FROM (SELECT * REPLACE (d + 1 AS d) FROM states WHERE d < DATE '2024-04-30')
        LEFT JOIN pay USING (shop_id, d)
    )
)
SELECT shop_id, horizon, d + horizon AS forecast_date,
    greatest(l + 9 * (1 - 0.9 ** horizon) * t + s[isodow(d + horizon)], 0) AS forecast
FROM (SELECT *, unnest(range(1, 15))::INTEGER AS horizon FROM states WHERE d = DATE '2024-04-30')
"""
