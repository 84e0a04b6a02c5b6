"""Dormancy (churn) risk model for active shops, based on declining payments and views."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.fitting import fit_logistic_regression
from tillcast.models.linear_model import LinearModel
from tillcast.operators.counts import LOG_NAMES, filter_countable_events, union_logs
from tillcast.operators.origins import (
    trailing_mean_sql,
    trailing_sum_sql,
    build_weekly_origins,
)
from tillcast.sources.readers import read_logs
from tillcast.sources.writers import materialize

ORIGIN = date(2024, 4, 9)
# A shop is dormant if it has no payments in the second and third weeks after the origin.
OUTCOME_WEEKS = 3
_DORMANCY_LABEL = "array_max(slice(pay_next, 8, 14)) = 0"

# Log weekly rates over trailing windows; differences between them capture declining activity.
_FEATURES = {
    **{
        f"{log_name}_{days}d_{offset}": f"log1p(7 * {trailing_mean_sql(log_name, days, offset)})"
        for log_name in LOG_NAMES
        for days, offset in [(3, 0), (7, 0), (7, 7), (28, 0), (56, 0)]
    },
    "idle_days": f"CASE {' '.join(f'WHEN pay_past[{days}] > 0 THEN {days}' for days in range(7))} END",
}


def predict_dormancy_risk(
    payments: DataFrame, views: DataFrame, origin: date
) -> DataFrame:
    """Predict dormancy ``risk`` for shops past their warm-up period with a payment in the week up to ``origin``.

    Trains a logistic regression on all earlier weekly origins whose label is known by ``origin``.
    If there are none, every risk defaults to 0.5.
    """
    origins = build_weekly_origins(
        filter_countable_events(union_logs(payments, views)),
        LOG_NAMES,
        origin,
        8,
        OUTCOME_WEEKS,
    )
    active_origins = origins.filter(F.col("origin") <= origin).filter(
        f"{trailing_sum_sql('pay', 7)} > 0"
    )
    features = active_origins.selectExpr(
        "shop_id",
        "origin",
        f"{_DORMANCY_LABEL} AS went_dormant",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )
    examples = materialize(features, "origins")
    training = examples.filter(
        F.col("origin") <= origin - timedelta(weeks=OUTCOME_WEEKS)
    )
    log_odds = (
        fit_logistic_regression(training, "went_dormant", list(_FEATURES))
        or LinearModel()
    ).predict()
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    return examples.filter(F.col("origin") == origin).select(
        "shop_id", "went_dormant", risk
    )


def shop_dormancy_risk(
    spark: SparkSession, data_dir: str, origin: date = ORIGIN
) -> DataFrame:
    """Return each active shop's probability of going dormant after the origin, with the actual outcome."""
    return predict_dormancy_risk(*read_logs(spark, data_dir), origin)
