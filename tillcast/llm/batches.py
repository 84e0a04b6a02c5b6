"""Helpers for running NumPy and Arrow code on a Spark task's batches in size-bounded slices of text."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import sizes_to_offsets, find_run_starts

SLICE_BYTES = 1 << 19


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient on a single machine. On a cluster, install the package or ship it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``size`` bytes of text. A single text is never split."""
    starts = sizes_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(starts // size).tolist(), len(texts)])
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``size`` bytes."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], size)
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows sharing an integer ``key``. Cheaper than ``applyInArrow`` for tiny groups."""

    def split_runs(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        keys = batch[key].to_numpy()
        return (
            (keys[start], batch[start:end])
            for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)])
        )

    for _, parts in groupby(
        (run for batch in batches for run in split_runs(batch)), itemgetter(0)
    ):
        yield pa.concat_batches([part for _, part in parts])


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a text array and any additional arrays."""
    add_package_to_worker_path(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], slice_bytes)
        result = pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in slices]
        )
        _release_memory()
        return result

    # Mark the UDF nondeterministic, or Spark evaluates it twice when its result is both filtered on and returned.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this package importable on the workers."""
    add_package_to_worker_path(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark keeps idle Python workers alive, which would retain it."""
    pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null text is treated as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
