"""Python reference implementations of daily counts, anchors and ridge regression, used to validate the models."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np


def daily_counts(events: Iterable[tuple]) -> Counter:
    return Counter(
        (shop_id, ts.date())
        for shop_id, _, ts in events
        if shop_id is not None and ts is not None
    )


def get_lag_counts(counts: Counter, shop_id: int, day: date) -> list[int]:
    return [counts[shop_id, day - timedelta(lag)] for lag in range(1, 15)]


def compute_anchor_lags(
    pay_counts: Counter, view_counts: Counter, candidates: Iterable[tuple]
) -> dict[tuple, list[int]]:
    """Return the 28 lag features for each candidate (shop, day) past the warm-up period with no zero lags."""
    first_days = {shop_id: day for shop_id, day in sorted(pay_counts, reverse=True)}
    lags_by_key = {
        key: get_lag_counts(pay_counts, *key) + get_lag_counts(view_counts, *key)
        for key in sorted(candidates)
    }
    return {
        (shop_id, day): lags
        for (shop_id, day), lags in lags_by_key.items()
        if all(lags) and (day - first_days[shop_id]).days > 15
    }


def fit_ridge(features: list, counts: list) -> np.ndarray:
    """Return the log-scale ridge intercept and weights, using least squares with one penalty row per weight."""
    design_matrix = np.column_stack([np.ones(len(counts)), np.log(features)])
    penalty_rows = np.eye(design_matrix.shape[1])[1:]
    targets = np.append(np.log(counts), np.zeros(len(penalty_rows)))
    return np.linalg.lstsq(
        np.vstack([design_matrix, penalty_rows]), targets, rcond=None
    )[0]


def predict_log_scale(coefficients: np.ndarray, features: list) -> np.ndarray:
    return coefficients[0] + np.log(features) @ coefficients[1:]


def rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
