"""Skew handling for data that cannot be pre-aggregated and may contain hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.writers import materialize

HOT_KEYS = 10_000
HOT_ROWS = 1000
_SAMPLE_SHARE, _MIN_SAMPLED_ROWS = 0.002, 4


def broadcast_hot_keys(key_counts: DataFrame, key: str, size: str) -> DataFrame:
    """Return the top ``HOT_KEYS`` rows by the ``size`` column, with a broadcast hint."""
    return F.broadcast(key_counts.orderBy(F.desc(size), key).limit(HOT_KEYS))


def busy_keys(df: DataFrame, key: str) -> DataFrame:
    """Return up to ``HOT_KEYS`` frequent keys from a small sample, with a broadcast hint. Use only to route rows."""
    key_counts = df.select(key).sample(_SAMPLE_SHARE, seed=0).groupBy(key).count()
    hot_keys = (
        key_counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"), key)
        .limit(HOT_KEYS)
    )
    return F.broadcast(materialize(hot_keys.select(key), "busy-keys"))


def skew_join(df: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join ``df`` to a ``lookup`` that has one row per key, with the key's row count in the ``size`` column.

    The ``HOT_KEYS`` largest keys use a broadcast join. Only the remaining keys are shuffled, and none of
    them can account for more than ``1 / HOT_KEYS`` of the rows. Adaptive query execution is no substitute
    when rows repeat: it detects skew by compressed size, and duplicates compress to almost nothing.
    """
    hot_lookup = broadcast_hot_keys(lookup, key, size)
    non_hot_rows = df.join(hot_lookup, key, "left_anti")
    return df.join(hot_lookup, key).unionByName(non_hot_rows.join(lookup, key))


class SkewJoiner:
    """Joins skewed data to a lookup with one row per key, distributing each hot key across tasks.

    ``key_counts`` has the join key columns followed by each key's row count. The ``HOT_KEYS`` largest keys with
    at least ``HOT_ROWS`` rows are hot, and their rows are distributed by a hash of ``salt_cols``. The counts only
    control partitioning, so they may be estimates and never affect the result.
    """

    def __init__(self, key_counts: DataFrame):
        *self._keys, count_col = key_counts.columns
        hot_keys = (
            key_counts.filter(F.col(count_col) >= HOT_ROWS)
            .orderBy(F.desc(count_col), *self._keys)
            .limit(HOT_KEYS)
        )
        self._hot = F.broadcast(hot_keys.withColumnRenamed(count_col, "hot_rows"))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to a narrow ``lookup``, scanning ``df`` once and broadcasting the lookup rows of hot keys."""
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup is an inner or left join, not {how!r}")
        keys = self._keys
        entry = F.struct(*lookup.columns)
        key_hash = F.xxhash64(*self._keys)
        hot_entries = lookup.join(self._hot, keys, "left_semi").select(
            *keys, entry.alias("hot_entry")
        )
        flagged = df.join(self._hot, keys, "left").join(
            F.broadcast(hot_entries), keys, "left"
        )
        routed = flagged.withColumn(
            "route",
            F.when(F.isnull("hot_rows"), key_hash).otherwise(F.xxhash64(*salt_cols)),
        )
        joined = routed.join(
            lookup.select(*keys, key_hash.alias("route"), entry.alias("entry")),
            [*keys, "route"],
            "left",
        )
        matched_entry = F.coalesce("hot_entry", "entry")
        lookup_cols = [
            matched_entry[name].alias(name)
            for name in lookup.columns
            if name not in keys
        ]
        return (
            joined if how == "left" else joined.filter(matched_entry.isNotNull())
        ).select(*df.columns, *lookup_cols)

    def salted(
        self, df: DataFrame, lookup: DataFrame, salt_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``salt`` to both sides as an extra join key, for a ``lookup`` that is too wide to broadcast.

        A hot key's lookup row is replicated once for every ``HOT_ROWS`` rows with that key.
        """
        num_salts = F.coalesce(F.ceil(F.col("hot_rows") / HOT_ROWS), F.lit(1))
        df, lookup = (side.join(self._hot, self._keys, "left") for side in (df, lookup))
        salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*salt_cols), num_salts))
        replicated_lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.drop("hot_rows"), replicated_lookup.drop("hot_rows")
