"""Repeat purchase model: the probability that a customer pays at the same shop again within 14 days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.fitting import fit_logistic_regression
from tillcast.models.linear_model import LinearModel
from tillcast.operators.counts import union_logs, with_log_indicators
from tillcast.sources.readers import read_logs
from tillcast.sources.writers import materialize

ORIGIN = date(2024, 4, 16)
HORIZON_DAYS = 14

_RECENT_DAYS = (3, 14, 56)
_FEATURES = (
    "ln(pay_events)",
    "int(pay_events = 1)",
    "log1p(datediff(origin, last_pay_date))",
    "sqrt(datediff(origin, last_pay_date))",
    "log1p(datediff(origin, first_pay_date))",
    *(
        f"log1p({prefix}_{days})"
        for prefix in ("pays", "views")
        for days in _RECENT_DAYS
    ),
)


def build_customer_histories(
    payments: DataFrame, views: DataFrame, origins: list[date]
) -> DataFrame:
    """Build point-in-time features and the ``paid_again`` label for each shop, paying user and ``origin``.

    All origins share one aggregation by shop and user, so partial aggregation reduces even a high-volume
    user to one row per shop in each task.
    """
    events = with_log_indicators(
        union_logs(payments, views).filter("user_id IS NOT NULL")
    )
    histories = events.groupBy("shop_id", "user_id").agg(
        F.expr(f"array({', '.join(map(_history, origins))}) AS each")
    )
    return histories.selectExpr("shop_id", "user_id", "inline_outer(each)").filter(
        "pay_events > 0"
    )


def _history(origin: date) -> str:
    age = f"datediff(DATE '{origin}', event_date)"
    pay_date = f"IF(pay_events = 1 AND {age} >= 0, event_date, NULL)"
    recent_counts = (
        f"count_if({indicator} = 1 AND {age} >= 0 AND {age} < {days}) AS {prefix}_{days}"
        for indicator, prefix in (("pay_events", "pays"), ("view_events", "views"))
        for days in _RECENT_DAYS
    )
    return f"""struct(
        DATE '{origin}' AS origin, count({pay_date}) AS pay_events, {", ".join(recent_counts)},
        min({pay_date}) AS first_pay_date, max({pay_date}) AS last_pay_date,
        count_if(pay_events = 1 AND {age} < 0 AND {age} >= -{HORIZON_DAYS}) > 0 AS paid_again
    )"""


def predict_repeat_probability(
    payments: DataFrame, views: DataFrame, origin: date
) -> DataFrame:
    """Predict each customer's probability (``chance``) of paying again after ``origin``.

    Training labels come from the 14 days ending on ``origin``. If there are no customers before that
    window, the training set is empty and every probability defaults to 0.5.
    """
    training_origin = origin - timedelta(HORIZON_DAYS)
    histories = build_customer_histories(payments, views, [training_origin, origin])
    histories = materialize(histories, "customer-histories", partition_by=["origin"])
    model = (
        fit_logistic_regression(
            histories.filter(F.col("origin") == training_origin),
            "paid_again",
            _FEATURES,
        )
        or LinearModel()
    )
    probability = (1 / (1 + F.exp(-model.predict()))).alias("chance")
    customers = histories.filter(F.col("origin") == origin)
    return customers.select(
        "shop_id", "user_id", "pay_events", "last_pay_date", "paid_again", probability
    )


def repeat_payer_forecast(
    spark: SparkSession, data_dir: str, origin: date = ORIGIN
) -> DataFrame:
    """Return each customer's probability of paying at a shop again within 14 days, with the actual outcome."""
    return predict_repeat_probability(*read_logs(spark, data_dir), origin)
