"""Prediction intervals for daily payments, for staffing and inventory planning."""

from datetime import date
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.wide import double_array_literal
from tillcast.models.fitting import Moments, moments_by
from tillcast.models.lag_regression import TEST_FROM, split_anchors
from tillcast.models.linear_model import predict_with_selected_model
from tillcast.plans.feature_tables import PAY_LAGS, VIEW_LAGS, build_strict_anchors
from tillcast.sources.readers import read_logs


def _mean_sql(terms: tuple[str, ...] | list[str]) -> str:
    return f"(({' + '.join(terms)}) / {len(terms)})"


# Count features are normalised by the trailing 14-day mean (``usual``) or tend to zero for large shops.
_FEATURES = {
    **{f"pay_{k}": f"ln(pay_events_{k} / usual)" for k in (1, 2, 7, 14)},
    **{f"view_{k}": f"ln(view_events_{k} / usual_views)" for k in (1, 2)},
    **{f"weekday_{day}": f"int(weekday(event_date) = {day})" for day in range(7)},
    "last_week": f"ln({_mean_sql(PAY_LAGS[:7])} / usual)",
    "unevenness": f"sqrt(abs(ln(usual) - {_mean_sql([f'ln({lag})' for lag in PAY_LAGS])}))",
    "count_noise": "1 / sqrt(usual)",
    "count_variance": "1 / usual",
}
_LOG_RATIO = "ln(pay_events / usual)"
# Size bands grow by a factor of 4, so 32 bands cover every possible count.
_BANDS = range(32)
# Each band is shrunk towards the pooled fit, with a prior weight equivalent to this many rows.
_PRIOR_ROWS = 20


def predict_payment_intervals(
    anchors: DataFrame, test_from: date, coverage: float = 0.8
) -> DataFrame:
    """Predict ``low`` and ``high`` payment bounds at the given ``coverage`` for anchors on or after ``test_from``.

    Counts are mostly noise for small shops and mostly signal for large ones, so each size band has its own
    ridge model of log payments. The bounds are quantiles of the band's training residuals, widened for
    shops with high recent volatility. No distribution is assumed.
    """
    trailing_means = {
        "usual": F.expr(_mean_sql(PAY_LAGS)),
        "usual_views": F.expr(_mean_sql(VIEW_LAGS)),
    }
    features = anchors.withColumns(trailing_means).withColumns(
        {name: F.expr(sql) for name, sql in _FEATURES.items()}
    )
    banded = features.withColumn("band", F.expr("int(log2(usual) / 2)"))
    training, test = split_anchors(banded, test_from, ["usual", "band", *_FEATURES])
    base_columns = ["shop_id", "event_date AS anchor_date", "pay_events"]
    moments_by_band = moments_by(training, F.col("band"), [*_FEATURES, _LOG_RATIO])
    if not moments_by_band:
        return test.limit(0).selectExpr(*base_columns, "0D AS low", "0D AS high")

    pooled = reduce(add, moments_by_band.values())
    prior = Moments(pooled.columns, pooled.products * _PRIOR_ROWS / pooled.rows)
    all_band_moments = [
        moments_by_band.get(band, Moments.empty(pooled.columns)) for band in _BANDS
    ]
    models = [
        (moments + prior).fit(_LOG_RATIO, list(_FEATURES))
        for moments in all_band_moments
    ]
    min_scales = double_array_literal(
        [model.means["unevenness"] + 0.001 for model in models]
    )
    fitted_columns = {
        "centre": predict_with_selected_model(models, "band"),
        "scatter": F.expr(f"unevenness + {min_scales}[band]"),
    }
    quantiles = _error_quantiles(
        training.withColumns(fitted_columns), tail=(1 - coverage) / 2
    )
    # Anchors have at least one payment. Rounding keeps a constant series inside its own interval.
    low, high = (
        f"round(greatest(usual * exp(centre + scatter * {double_array_literal(bounds)}[band]), 1), 6)"
        for bounds in quantiles.T
    )
    return test.withColumns(fitted_columns).selectExpr(
        *base_columns, f"{low} AS low", f"{high} AS high"
    )


def _error_quantiles(training: DataFrame, tail: float) -> np.ndarray:
    """Compute each band's lower and upper quantiles of scaled residuals, shrunk towards the pooled quantiles.

    Residuals are divided by ``scatter`` and quantised to about three digits at any magnitude. This bounds
    memory usage and keeps the quantiles independent of row order.
    """
    quantised_residual = F.expr(
        f"sinh(rint(1000 * asinh(({_LOG_RATIO} - centre) / scatter)) / 1000)"
    ).alias("error")
    grouped_residuals = training.select("band", quantised_residual).rollup("band")
    stats = grouped_residuals.agg(
        F.count("*"), F.percentile("error", [tail, 1 - tail])
    ).collect()
    stats_by_band = {
        band: (count, np.array(quantiles)) for band, count, quantiles in stats
    }
    pooled = stats_by_band[None][1]
    all_band_stats = (stats_by_band.get(band, (0, pooled)) for band in _BANDS)
    return np.array(
        [
            (count * quantiles + _PRIOR_ROWS * pooled) / (count + _PRIOR_ROWS)
            for count, quantiles in all_band_stats
        ]
    )


def pay_forecast_intervals(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return 80% prediction intervals for daily payments in the test period, fitted on earlier days."""
    return predict_payment_intervals(
        build_strict_anchors(*read_logs(spark, data_dir)), test_from
    )
