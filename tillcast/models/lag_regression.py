"""Global linear model of log payments on log lags across all shops, with lag depth selection."""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.models.fitting import fit_ridge, moments_by
from tillcast.models.linear_model import LinearModel
from tillcast.plans.feature_tables import (
    LAG_COLUMNS,
    LAG_DEPTH,
    PAY_LAGS,
    VIEW_LAGS,
    build_strict_anchors,
)
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import read_logs
from tillcast.sources.writers import materialize

# Train/test cutoff: models are trained on anchors before this date and applied to the rest.
TEST_FROM = date(2024, 4, 1)
LOG_PAYMENTS = "ln(pay_events)"
CANDIDATE_DEPTHS = (1, 3, 7, 14)

_DEPTH_REPORT_SCHEMA = pa.schema(
    {
        "test_month": pa.date32(),
        "lag_depth": pa.int32(),
        "uses_views": pa.bool_(),
        "train_rows": pa.int64(),
        "test_rows": pa.int64(),
        "rmse": pa.float64(),
    }
)


def log_lag_terms(depth: int = LAG_DEPTH, with_views: bool = True) -> list[str]:
    """Return SQL terms for the logarithms of the first ``depth`` payment lags and, optionally, view lags."""
    return [
        f"ln({lag})"
        for lag in PAY_LAGS[:depth] + (VIEW_LAGS[:depth] if with_views else ())
    ]


def split_anchors(
    anchors: DataFrame, test_from: date, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split anchors and their ``features`` into training and test sets at ``test_from``.

    The result is materialized so that the logs are read only once.
    """
    is_test = (F.col("event_date") >= test_from).alias("is_test")
    examples = anchors.select("shop_id", "event_date", "pay_events", *features, is_test)
    materialized = materialize(examples, "anchors", partition_by=["is_test"])
    return materialized.filter("NOT is_test"), materialized.filter("is_test")


def save_and_forecast(
    model: LinearModel | None, anchors: DataFrame, model_dir: str
) -> DataFrame:
    """Save a log payments model, reload it and forecast. Return an empty DataFrame if ``model`` is None."""
    spark = anchors.sparkSession
    if model is None:
        return forecast_payments(LinearModel(), anchors.limit(0))
    model.save(spark, model_dir)
    return forecast_payments(LinearModel.load(spark, model_dir), anchors)


def forecast_payments(model: LinearModel, anchors: DataFrame) -> DataFrame:
    """Apply a log payments model and return each anchor's actual and ``predicted`` payments."""
    predicted = F.exp(model.predict()).alias("predicted")
    return anchors.select(
        "shop_id", F.col("event_date").alias("anchor_date"), "pay_events", predicted
    )


def train_and_forecast_linear(
    anchors: DataFrame, test_from: date, model_dir: str
) -> DataFrame:
    """Fit the 28-lag ridge model on anchors before ``test_from``, save it and forecast the test set."""
    training, test = split_anchors(anchors, test_from, LAG_COLUMNS)
    return save_and_forecast(
        fit_ridge(training, LOG_PAYMENTS, log_lag_terms()), test, model_dir
    )


def compare_lag_depths(
    anchors: DataFrame, depths: tuple[int, ...] = CANDIDATE_DEPTHS
) -> DataFrame:
    """Compute monthly RMSE for each lag depth, with and without views, using an expanding training window.

    A single pass collects one small Gram matrix per month, from which all fits and errors are derived.
    """
    moments_by_month = moments_by(
        anchors, month_start(), [*log_lag_terms(), LOG_PAYMENTS]
    )
    months = sorted(moments_by_month)
    report = []
    for test_month, training in zip(
        months[1:], accumulate(moments_by_month[month] for month in months)
    ):
        test = moments_by_month[test_month]
        for depth, with_views in product(depths, (False, True)):
            rmse = test.rmse(
                training.fit(LOG_PAYMENTS, log_lag_terms(depth, with_views)),
                LOG_PAYMENTS,
            )
            report.append(
                dict(
                    zip(
                        _DEPTH_REPORT_SCHEMA.names,
                        (test_month, depth, with_views, training.rows, test.rows, rmse),
                    )
                )
            )
    return anchors.sparkSession.createDataFrame(
        pa.Table.from_pylist(report, _DEPTH_REPORT_SCHEMA)
    )


def linear_pay_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save a global 28-lag ridge model, then forecast payments for the test period."""
    anchors = build_strict_anchors(*read_logs(spark, data_dir))
    return train_and_forecast_linear(
        anchors, test_from, scratch_folder(spark, "linear-model")
    )


def lag_depth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly forecast error across lag depths, with and without view features."""
    return compare_lag_depths(build_strict_anchors(*read_logs(spark, data_dir)))
