"""NumPy routines for ridge regression.

``A`` is the augmented design matrix: a column of ones, the features and then the label.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_ridge(gram_matrix: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the intercept and weights that minimise squared error plus ``penalty`` times the squared weights.

    ``gram_matrix`` is ``A.T @ A``. The intercept is not penalised and the features are not scaled.
    """
    penalty_matrix = np.diag([0.0] + [penalty] * (len(gram_matrix) - 2))
    return np.linalg.solve(gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1])


def fit_and_score(matrix: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a ridge regression on a small matrix ``A`` and return the coefficients followed by the training RMSE."""
    coefficients = solve_ridge(matrix.T @ matrix, penalty)
    residuals = matrix[:, :-1] @ coefficients - matrix[:, -1]
    return np.append(coefficients, np.sqrt(np.mean(residuals**2)))
