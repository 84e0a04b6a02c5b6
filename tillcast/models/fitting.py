"""Distributed fitting routines for ``LinearModel``. Labels and terms are SQL expressions."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.wide import double_array_sql
from tillcast.models.least_squares import solve_ridge
from tillcast.models.linear_model import LinearModel

MOMENTS_SCHEMA = "position int, sums array<double>"


@dataclass(frozen=True)
class Moments:
    """Gram matrix (sums of pairwise products) of a constant term and ``columns`` over a set of rows.

    These are sufficient statistics for ridge regression and are additive across datasets, so a single
    pass over the data supports any feature subset and train/test split.
    """

    columns: tuple[str, ...]
    products: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        """Return the all-zero moments of an empty dataset."""
        return cls(tuple(columns), np.zeros((len(columns) + 1, len(columns) + 1)))

    @classmethod
    def from_table(cls, columns: Sequence[str], df: DataFrame) -> "Moments":
        """Deserialize moments from a DataFrame produced by ``to_table``."""
        return cls(
            tuple(columns),
            np.array(
                [sums for _, sums in sorted(df.select("position", "sums").collect())]
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a ``MOMENTS_SCHEMA`` DataFrame with one row per matrix row."""
        table = pa.table(
            {"position": range(len(self.products)), "sums": self.products.tolist()}
        )
        return spark.createDataFrame(table, MOMENTS_SCHEMA).coalesce(1)

    @property
    def rows(self) -> int:
        """The number of rows aggregated."""
        return int(self.products[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.columns, self.products + other.products)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.columns, self.products - other.products)

    def fit(
        self, label: str, features: Sequence[str], penalty: float = 1.0
    ) -> LinearModel:
        """Fit a ridge regression of ``label`` on ``features``."""
        gram_matrix = self._select(*features, label)
        intercept, *weights = solve_ridge(gram_matrix, penalty).tolist()
        means = (gram_matrix[0, 1:] / self.rows).tolist()
        return LinearModel(
            intercept, dict(zip(features, weights)), dict(zip(features, means))
        )

    def rmse(self, model: LinearModel, label: str) -> float:
        """Compute the root mean squared error of ``model`` on the aggregated rows."""
        residual_weights = np.array([model.intercept, *model.weights.values(), -1.0])
        sum_squared_errors = (
            residual_weights @ self._select(*model.weights, label) @ residual_weights
        )
        return float(np.sqrt(max(sum_squared_errors, 0.0) / self.rows))

    def _select(self, *columns: str) -> np.ndarray:
        indices = [0, *(1 + self.columns.index(column) for column in columns)]
        return self.products[np.ix_(indices, indices)]


def moments_by(
    rows: DataFrame, group: Column, terms: Sequence[str]
) -> dict[Hashable, Moments]:
    """Compute the ``Moments`` of numeric terms for each value of ``group``.

    ``group`` must have low cardinality, e.g. a month. Each matrix row is aggregated as a separate group
    to keep the generated code small.
    """
    columns = [f"x{position}" for position in range(len(terms) + 1)]
    values = rows.withColumn("_group", group).selectExpr(
        "_group",
        *(f"double({term}) AS {name}" for term, name in zip(["1", *terms], columns)),
    )
    matrix_rows = (
        values.selectExpr(
            "*", f"posexplode(array({', '.join(columns)})) AS (position, factor)"
        )
        .groupBy("_group", "position")
        .agg(F.expr(f"array({', '.join(f'sum(factor * {name})' for name in columns)})"))
    )
    gram_matrices = defaultdict(lambda: np.zeros((len(columns), len(columns))))
    for key, position, sums in matrix_rows.collect():
        gram_matrices[key][position] = sums
    return {key: Moments(tuple(terms), matrix) for key, matrix in gram_matrices.items()}


def fit_ridge(
    rows: DataFrame, label: str, features: Sequence[str], penalty: float = 1.0
) -> LinearModel | None:
    """Fit an exact ridge regression of ``label`` on numeric ``features`` in one pass. Return None for empty input."""
    moments = moments_by(rows, F.lit("all"), [*features, label])
    return moments["all"].fit(label, features, penalty) if moments else None


def fit_logistic_regression(
    rows: DataFrame, label: str, features: Sequence[str]
) -> LinearModel | None:
    """Fit a lightly regularised logistic regression of a boolean ``label``. Return None for empty input."""
    if rows.isEmpty():
        return None
    feature_vector = array_to_vector(F.expr(double_array_sql(features)))
    examples = rows.select(
        F.expr(f"double({label}) AS label"), feature_vector.alias("features")
    )
    model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(
        examples
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
