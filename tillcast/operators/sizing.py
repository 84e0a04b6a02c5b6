"""Keep partition and broadcast sizes bounded regardless of table size."""

from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
BROADCAST_ROWS = 10_000


def with_join_hint(
    table: DataFrame, max_rows: int, strategy: str = "merge"
) -> DataFrame:
    """Add a ``strategy`` join hint to prevent a broadcast, unless ``max_rows`` shows that the table is small.

    Spark would otherwise decide by file size, and millions of sorted keys can compress to a few megabytes.
    """
    return table if max_rows <= BROADCAST_ROWS else table.hint(strategy)


def spread(df: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for a stage that processes ``expected_rows`` in total.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed size.
    Narrow rows take about twenty times that size once they are hashed and sorted.
    """
    if expected_rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(expected_rows / ROWS_PER_TASK)), *keys)


def sum_by_key(
    df: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    expected_rows: int,
    together: Sequence[str] = (),
) -> DataFrame:
    """Sum ``count_cols`` by ``keys``, with at most about ``ROWS_PER_TASK`` rows per task.

    Large inputs are repartitioned by ``keys``, or by ``together`` if a downstream window needs that partitioning.
    """
    if expected_rows > ROWS_PER_TASK:
        df = spread(
            partial_sum_by_key(df, keys, count_cols), expected_rows, *(together or keys)
        )
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))


def partial_sum_by_key(
    df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols`` by ``keys`` within each Arrow batch, without a shuffle. An all-null group sums to null.

    A key may still have many rows, but hot keys are reduced as in Spark's own map-side partial aggregation.
    """
    keys, count_cols = list(keys), list(count_cols)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in count_cols])
            yield from sums.select(
                keys + [f"{name}_sum" for name in count_cols]
            ).rename_columns(keys + count_cols).to_batches()

    projected = df.select(*keys, *(F.col(name).cast("long") for name in count_cols))
    return projected.mapInArrow(sum_batches, projected.schema.toNullable())
