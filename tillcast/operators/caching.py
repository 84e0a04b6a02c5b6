"""Scoped caching for aggregated DataFrames that are reused by several actions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(
    frame: DataFrame,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    max_partitions: int | None = None,
) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block, coalesced to ``max_partitions`` if given.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    persisted = (
        frame if max_partitions is None else frame.coalesce(max_partitions)
    ).persist(level)
    try:
        yield persisted
    finally:
        persisted.unpersist()
