"""A fitted linear model that is stored as a small table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.wide import double_literal, double_array_literal, sum_sql
from tillcast.sources.writers import write_table

MODEL_SCHEMA = "term string, weight double, mean double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, per-term weights and, where available, per-term training means.

    Terms are SQL expressions over the input rows, such as ``ln(pay_events_1)``, so a saved model includes
    its feature transformations.
    """

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    means: Mapping[str, float] = field(default_factory=dict)

    def predict(self) -> Column:
        """Return the prediction as a column expression."""
        weighted_terms = (
            f"({term}) * {double_literal(weight)}"
            for term, weight in self.weights.items()
        )
        return F.expr(sum_sql([*weighted_terms, double_literal(self.intercept)]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per coefficient. The intercept row has a null ``term``."""
        rows = [
            (term, weight, self.means.get(term))
            for term, weight in self.weights.items()
        ]
        columns = map(list, zip((None, self.intercept, 1.0), *rows))
        table = pa.table(list(columns), names=["term", "weight", "mean"])
        return spark.createDataFrame(table, MODEL_SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Deserialize a model from a DataFrame produced by ``to_table``."""
        rows = {row.term: row for row in df.collect()}
        intercept = rows.pop(None).weight
        return cls(
            intercept,
            {term: r.weight for term, r in rows.items()},
            {term: r.mean for term, r in rows.items()},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet folder."""
        write_table(self.to_table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model. Its terms are executed as SQL, so only load trusted models."""
        return cls.from_table(spark.read.schema(MODEL_SCHEMA).parquet(path))


def predict_with_selected_model(
    models: Sequence[LinearModel], index_col: str
) -> Column:
    """Score each row with the model indexed by ``index_col``. All models must have the same terms."""
    coefficients = {
        term: [model.weights[term] for model in models] for term in models[0].weights
    }
    coefficients["1"] = [model.intercept for model in models]
    return F.expr(
        sum_sql(
            f"{double_array_literal(weights)}[{index_col}] * ({term})"
            for term, weights in coefficients.items()
        )
    )
