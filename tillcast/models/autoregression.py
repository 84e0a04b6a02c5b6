"""Per-shop autoregressive models of log payments, for shops with enough history."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.least_squares import fit_and_score
from tillcast.operators.counts import count_daily_events
from tillcast.operators.lags import lag_names, with_lags
from tillcast.plans.feature_tables import LAG_DEPTH
from tillcast.sources.readers import read_payments


def fit_shop_autoregressions(
    daily_pay: DataFrame,
    lag_depth: int = LAG_DEPTH,
    min_examples: int = 30,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per shop of log payments on the previous ``lag_depth`` daily log counts.

    A training example is a day with payments whose lag days all have payments too. A shop has at most one
    example per day, so its examples fit in a single task regardless of payment volume. The lag window
    already partitions them by shop.
    """
    lag_days = range(1, lag_depth + 1)
    columns = ["1D", *lag_names(["y"], lag_days), "y"]
    output_columns = ["intercept", *(f"weight_{k}" for k in lag_days), "rmse"]

    @F.pandas_udf("array<double>")
    def fit_shops(examples: pd.Series) -> pd.Series:
        return examples.map(
            lambda values: fit_and_score(values.reshape(-1, len(columns)), penalty)
        )

    lagged = with_lags(
        daily_pay.withColumn("y", F.log("pay_events")), ["y"], lag_days, "drop"
    )
    shop_examples = lagged.groupBy("shop_id").agg(
        F.count("*").alias("n_examples"),
        F.expr(f"flatten(collect_list(array({', '.join(columns)}))) AS examples"),
    )
    fitted = shop_examples.where(F.col("n_examples") >= min_examples).withColumn(
        "fit", fit_shops("examples")
    )
    return fitted.selectExpr(
        "shop_id",
        "n_examples",
        *(f"fit[{i}] AS {name}" for i, name in enumerate(output_columns)),
    )


def per_shop_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and RMSE of a 14-lag model for each shop with at least 30 examples."""
    return fit_shop_autoregressions(count_daily_events(read_payments(spark, data_dir)))
