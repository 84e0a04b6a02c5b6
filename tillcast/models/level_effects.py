"""Additive models with one effect per level of each categorical term, at any cardinality.

Effects are stored in a DataFrame, fitted with aggregations and applied with joins, so they stay distributed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.wide import double_literal
from tillcast.models.fitting import fit_ridge
from tillcast.models.linear_model import LinearModel
from tillcast.sources.writers import materialize, write_table

_LEVELS_SCHEMA = "term string, level string, weight double, rows bigint, position int"


def level_sql(term: str) -> str:
    """Return SQL that encodes a categorical term as a string, treating null as a separate level."""
    return f"coalesce('=' || string({term}), 'null')"


@dataclass(frozen=True)
class LevelModel:
    """A ``linear`` model of the numeric terms plus a lookup table of ``weight`` by ``term`` and ``level``.

    ``mean_effects`` maps each categorical term, in order, to its mean effect over the training rows.
    """

    linear: LinearModel
    levels: DataFrame
    mean_effects: dict[str, float]

    @classmethod
    def of(cls, linear: LinearModel, levels: DataFrame) -> "LevelModel":
        """Build a model, computing each term's mean effect from the ``levels`` table."""
        term_means = levels.groupBy("position", "term").agg(
            F.expr("sum(weight * rows) / sum(rows)")
        )
        return cls(
            linear,
            levels,
            {term: mean for _, term, mean in sorted(term_means.collect())},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LevelModel":
        """Load a saved model. Its terms are executed as SQL, so only load trusted models."""
        levels = spark.read.schema(_LEVELS_SCHEMA).parquet(f"{folder}/levels")
        return cls.of(LinearModel.load(spark, f"{folder}/linear"), levels)

    @property
    def mean_value(self) -> float:
        """The mean prediction over the training rows."""
        numeric_contribution = sum(
            weight * self.linear.means[term]
            for term, weight in self.linear.weights.items()
        )
        return (
            self.linear.intercept
            + numeric_contribution
            + sum(self.mean_effects.values())
        )

    def save(self, folder: str) -> None:
        """Write the linear model and levels table to a new folder.

        Levels are partitioned by term so Spark can tell which are small enough to broadcast.
        """
        self.linear.save(self.levels.sparkSession, f"{folder}/linear")
        write_table(self.levels, f"{folder}/levels", partition_by=["position"])

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``value`` and the effect columns used by ``deviation``. Unseen levels contribute zero."""
        for position, term in enumerate(self.mean_effects):
            weights = self.levels.filter(f"position = {position}").selectExpr(
                "level", f"weight AS effect_{position}"
            )
            df = (
                df.withColumn("level", F.expr(level_sql(term)))
                .join(weights, "level", "left")
                .drop("level")
            )
        return df.withColumn(
            "value",
            sum(
                map(F.expr, map(self._effect, self.mean_effects)), self.linear.predict()
            ),
        )

    def deviation(self, term: str) -> str:
        """Return SQL for a term's contribution minus its training mean, to evaluate on the output of ``apply``."""
        if term in self.mean_effects:
            return f"({self._effect(term)} - {double_literal(self.mean_effects[term])})"
        return f"((({term}) - {double_literal(self.linear.means[term])}) * {double_literal(self.linear.weights[term])})"

    def _effect(self, term: str) -> str:
        return f"coalesce(effect_{list(self.mean_effects).index(term)}, 0)"


def fit_with_levels(
    df: DataFrame,
    label: str,
    numeric_terms: Sequence[str],
    categorical_terms: Sequence[str],
    penalty: float = 5.0,
) -> LevelModel | None:
    """Fit the numeric terms by ridge regression, then each categorical term in turn. Return None for empty input.

    A level's effect is the sum of its residuals divided by (row count + ``penalty``), so rare levels are
    shrunk towards zero rather than dropped. Order terms from coarse to fine. Rows are pre-aggregated by
    level combination, so each iteration runs on a much smaller table.
    """
    linear = fit_ridge(df, label, numeric_terms, penalty)
    if linear is None:
        return None
    levels = [
        F.expr(level_sql(term)).alias(f"level_{position}")
        for position, term in enumerate(categorical_terms)
    ]
    residuals = df.select(*levels, (F.expr(label) - linear.predict()).alias("error"))
    cells = residuals.groupBy(residuals.columns[:-1]).agg(
        F.count("*").alias("rows"), F.sum("error").alias("error")
    )
    cells = materialize(cells, "level-cells")
    for position in range(len(categorical_terms)):
        level_col = f"level_{position}"
        effect_col = f"effect_{position}"
        term_effects = cells.groupBy(level_col).agg(
            (F.sum("error") / (F.sum("rows") + penalty)).alias(effect_col)
        )
        # Rebalance after the aggregation: Spark needs a separate shuffle to split skewed keys in this join.
        joined = cells.join(term_effects.hint("rebalance"), level_col)
        cells = materialize(
            joined.withColumn("error", F.expr(f"error - rows * {effect_col}")),
            "level-cells",
        )

    entries = ", ".join(
        f"struct(level_{i} AS level, effect_{i} AS weight)"
        for i in range(len(categorical_terms))
    )
    exploded = cells.selectExpr(
        "rows", f"posexplode(array({entries})) AS (position, entry)"
    )
    by_level = exploded.groupBy("position", "entry.level")
    effects = by_level.agg(
        F.max("entry.weight").alias("weight"), F.sum("rows").alias("rows")
    )
    effects = effects.withColumn(
        "term", F.lit(list(categorical_terms))[F.col("position")]
    )
    return LevelModel.of(
        linear, materialize(effects, "level-effects", partition_by=["position"])
    )
