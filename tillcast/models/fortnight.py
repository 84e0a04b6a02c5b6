"""Direct multi-horizon forecast of the next 14 days, including for shops with gaps in their history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.fitting import moments_by
from tillcast.models.linear_model import predict_with_selected_model
from tillcast.operators.counts import LOG_NAMES, filter_countable_events, union_logs
from tillcast.operators.origins import (
    trailing_mean_sql,
    trailing_sum_sql,
    build_weekly_origins,
)
from tillcast.sources.readers import read_logs
from tillcast.sources.writers import materialize

ORIGIN = date(2024, 4, 16)
HORIZON = 14

_LEVEL_FEATURES = {
    **{
        f"pay_{days}d": f"log1p({trailing_mean_sql('pay', days)})"
        for days in (1, 3, 7, 14, 28)
    },
    **{
        f"view_{days}d": f"log1p({trailing_mean_sql('view', days)})"
        for days in (1, 7, 28)
    },
}
# The most recent occurrence of the target's weekday is ``back`` days before the origin.
_SAME_WEEKDAY_LAGS = [f"log1p(pay_past[back + {7 * week}])" for week in range(4)]
_WEEKDAY_FEATURES = {
    "weekday_last": _SAME_WEEKDAY_LAGS[0],
    "weekday_mean": f"({' + '.join(_SAME_WEEKDAY_LAGS)}) / least(4, (age - back) DIV 7 + 1)",
    # Treat a weekday with no payments in four weeks as a closed day, so the model can cancel out the baseline.
    "rest_day": "IF(weekday_mean = 0, pay_28d, 0)",
}
_FEATURES = (*_LEVEL_FEATURES, *_WEEKDAY_FEATURES)
_RESIDUAL_LABEL = "log1p(pay_events) - pay_28d"


def forecast_fortnight(
    payments: DataFrame, views: DataFrame, origin: date
) -> DataFrame:
    """Forecast daily payments for the 14 days after ``origin``.

    Covers shops past their warm-up period with a payment in the 14 days up to ``origin``. One ridge model
    per horizon predicts the residual from the shop's four-week mean. The models are trained in a single
    pass on all earlier origins on the same weekday whose 14-day horizon ends by ``origin``. If there are
    none, the forecast falls back to the four-week mean.
    """
    origins = build_weekly_origins(
        filter_countable_events(union_logs(payments, views)),
        LOG_NAMES,
        origin,
        4,
        HORIZON // 7,
    )
    active_origins = origins.filter(F.col("origin") <= origin).filter(
        f"{trailing_sum_sql('pay', 14)} > 0"
    )
    level_features = active_origins.selectExpr(
        "shop_id",
        "origin",
        "datediff(origin, first_date) AS age",
        "pay_past",
        "pay_next",
        *_alias_expressions(_LEVEL_FEATURES),
    )
    examples = (
        materialize(level_features, "origins")
        .selectExpr("*", "posexplode(pay_next) AS (ahead, pay_events)")
        .selectExpr(
            "*",
            "ahead + 1 AS horizon",
            "6 - ahead % 7 AS back",
            *_alias_expressions(_WEEKDAY_FEATURES),
        )
    )
    training = examples.filter(F.col("origin") <= origin - timedelta(HORIZON))
    moments = moments_by(training, F.col("ahead"), [*_FEATURES, _RESIDUAL_LABEL])
    models = [
        moments[horizon_index].fit(_RESIDUAL_LABEL, _FEATURES)
        for horizon_index in sorted(moments)
    ]
    log_forecast = F.col("pay_28d") + (
        predict_with_selected_model(models, "ahead") if models else 0
    )
    return examples.filter(F.col("origin") == origin).select(
        "shop_id",
        "horizon",
        F.date_add("origin", "horizon").alias("forecast_date"),
        "pay_events",
        F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("predicted"),
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def fortnight_pay_forecast(
    spark: SparkSession, data_dir: str, origin: date = ORIGIN
) -> DataFrame:
    """Return each active shop's predicted and actual payments for the 14 days after the origin."""
    return forecast_fortnight(*read_logs(spark, data_dir), origin)
