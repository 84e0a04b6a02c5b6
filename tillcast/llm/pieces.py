"""Shuffle that co-locates identical text windows in buckets, shared by both kinds of exact deduplication.

A piece is the text of a run of windows that share a minimiser. Each piece is shuffled once, so shuffle volume is
about three times the corpus size for any window width. Pieces for the same bucket are compressed together.

A span is a piece without text: a run of windows known to be duplicated. Duplicate pieces found on the map side
become spans immediately, and one copy is still shuffled to match against the rest of the corpus. A bucket
therefore receives a passage once per input block, no matter how many documents contain it.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    merge_intervals,
    sizes_to_offsets,
    sizes_to_run_ids,
    find_run_starts,
)
from tillcast.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    map_batches,
    split_batches_by_size,
)
from tillcast.llm.frames import ROW_KEY, get_shuffle_partitions
from tillcast.llm.minimisers import (
    NgramOrder,
    WindowConfig,
    build_ngram_order,
    iter_minimiser_runs,
)
from tillcast.sources.writers import materialize

SPAN_COLUMNS = "id_hash long, content_hash long, first int, windows int"
MAX_BUCKETS = 1 << 21

_RECORD = np.dtype(
    {
        "names": [*ROW_KEY, "first", "windows", "anchor", "minimiser", "size"],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<u2", "<u4", "<i4"],
    }
)
_BLOCK_BYTES = 16 << 20
_SAMPLE_SHARE = 1 / 128
_MIN_SAMPLE_BYTES = 1 << 18
_STRETCH_BYTES = 1 << 13
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class Pieces:
    """A batch of pieces and spans, with their position metadata (``records``) and ``texts``.

    ``first`` is a token offset from the start of the document, and ``anchor`` from the start of the piece.
    """

    records: np.ndarray
    texts: pa.Array

    def __len__(self) -> int:
        return len(self.records)

    def __getitem__(self, field: str) -> np.ndarray:
        return self.records[field].astype(np.int64)

    @property
    def nbytes(self) -> int:
        """Memory usage of the pieces in bytes."""
        return self.records.nbytes + self.texts.nbytes

    @staticmethod
    def concat(parts: Sequence["Pieces"]) -> "Pieces":
        """Concatenate ``parts`` into a single batch."""
        records = np.concatenate([part.records.view(np.uint8) for part in parts]).view(
            _RECORD
        )
        return Pieces(records, pa.concat_arrays([part.texts for part in parts]))

    def take(self, indices: np.ndarray) -> "Pieces":
        """Return the pieces at the given indices."""
        return Pieces(self.records.take(indices), self.texts.take(indices))

    def spans(
        self,
        indices: np.ndarray,
        offset: np.ndarray | int,
        num_windows: np.ndarray | int,
    ) -> "Pieces":
        """Return merged spans covering ``num_windows`` windows from ``offset`` in each piece at ``indices``."""
        doc_order = np.lexsort([self[column] for column in ROW_KEY])
        doc_starts = find_run_starts(*(self[column][doc_order] for column in ROW_KEY))
        doc_idx = np.empty(len(self), np.int64)
        doc_idx[doc_order] = sizes_to_run_ids(np.diff(doc_starts, append=len(self)))

        starts = (doc_idx[indices] << 32) + self["first"][indices] + offset
        starts, ends = merge_intervals(starts, starts + num_windows)
        records = self.records.take(doc_order[doc_starts[starts >> 32]])
        records["first"], records["windows"], records["size"] = (
            starts & 0xFFFFFFFF,
            ends - starts,
            0,
        )
        return Pieces(records, binary_array(b"", np.zeros(len(records) + 1)))

    def combined(self) -> tuple["Pieces", "Pieces"]:
        """Deduplicate by text, returning the distinct pieces and spans covering all duplicates and existing spans."""
        codes = pc.dictionary_encode(self.texts).indices.to_numpy()
        _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
        has_text = self["size"] > 0
        duplicate_idx = np.flatnonzero((counts[codes] > 1) | ~has_text)
        return self.take(first_idx[has_text[first_idx]]), self.spans(
            duplicate_idx, 0, self["windows"][duplicate_idx]
        )

    def to_batch(self) -> pa.RecordBatch:
        """Convert the pieces to a record batch with the ``SPAN_COLUMNS`` schema."""
        return pa.record_batch(
            {name: self.records[name].copy() for name in (*ROW_KEY, "first", "windows")}
        )


@dataclass(frozen=True)
class PieceShuffle:
    """A plan for shuffling the pieces of a corpus into buckets. Its corpus statistics do not affect the result."""

    texts: DataFrame
    sample: DataFrame
    windows: WindowConfig
    order: Broadcast
    buckets: int

    @staticmethod
    def plan(
        texts: DataFrame, window_config: WindowConfig, bucket_bytes: int
    ) -> "PieceShuffle":
        """Measure and sample rows of ``ROW_KEY`` and ``text``, planning one bucket per ``bucket_bytes`` of text."""
        spark = texts.sparkSession
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        fraction = min(1.0, max(_SAMPLE_SHARE, _MIN_SAMPLE_BYTES / total_bytes))
        # Sample chunks rather than documents, so that a corpus of a few huge documents is sampled just as well.
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.octet_length("text"), F.lit(1)),
            F.lit(_STRETCH_BYTES),
        )
        sampled_starts = texts.withColumn("start", F.explode_outer(starts)).sample(
            fraction, seed=0
        )
        chunk = F.substring("text", F.col("start"), _STRETCH_BYTES).alias("text")
        sample = materialize(
            sampled_starts.select(
                *(F.lit(0).cast("long").alias(name) for name in ROW_KEY), chunk
            ),
            "sample",
        )
        num_buckets = min(
            MAX_BUCKETS,
            max(get_shuffle_partitions(spark), math.ceil(total_bytes / bucket_bytes)),
        )
        order_bc = spark.sparkContext.broadcast(
            build_ngram_order(sample, window_config)
        )
        return PieceShuffle(texts, sample, window_config, order_bc, num_buckets)

    def run(
        self,
        assign_buckets: Callable[[Pieces], np.ndarray],
        process_bucket: Callable[[int, Pieces], Iterable[pa.RecordBatch]],
        format_spans: Callable[[Pieces], pa.RecordBatch] = Pieces.to_batch,
        schema: str = SPAN_COLUMNS,
    ) -> DataFrame:
        """Partition the pieces with ``assign_buckets`` and call ``process_bucket`` on each bucket's distinct pieces.

        Returns the rows from ``process_bucket``, plus those from ``format_spans`` for spans found during the shuffle.
        """
        window_config = self.windows
        order_bc = self.order
        num_buckets = self.buckets

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_into_blocks(
                split_into_pieces(batches, window_config, order_bc.value)
            ):
                pieces, spans = block.combined()
                bucket_ids = np.concatenate(
                    [
                        assign_buckets(pieces),
                        (spans["id_hash"] ^ spans["content_hash"]) % num_buckets,
                    ]
                )
                yield _serialize_buckets(Pieces.concat([pieces, spans]), bucket_ids)

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket, group in groupby(_deserialize_buckets(batches), itemgetter(0)):
                buffer = []
                for block in _coalesce_into_blocks(map(itemgetter(1), group), buffer):
                    pieces, spans = block.combined()
                    buffer.append(pieces)
                    yield format_spans(spans)
                if len(buffer[0]):
                    yield from process_bucket(bucket, buffer[0])

        num_partitions = max(
            get_shuffle_partitions(self.texts.sparkSession),
            num_buckets // _BUCKETS_PER_TASK,
        )
        # A task retried after executor loss must combine the same pieces, so its row order must be deterministic.
        sorted_texts = self.texts.sortWithinPartitions("content_hash", "id_hash")
        payloads = map_batches(
            sorted_texts, map_partition, "bucket int, pieces int, parcel binary"
        )
        return map_batches(
            payloads.repartitionById(num_partitions, "bucket").sortWithinPartitions(
                "bucket"
            ),
            reduce_partition,
            schema,
        )


def split_into_pieces(
    batches: Iterable[pa.RecordBatch], window_config: WindowConfig, order: NgramOrder
) -> Iterator[Pieces]:
    """Split rows of ``ROW_KEY`` and ``text`` into pieces. Every window belongs to exactly one piece."""
    for batch in split_batches_by_size(batches):
        tokens = window_config.tokens(batch["text"])
        data = tokens.data.tobytes()
        for runs in iter_minimiser_runs(tokens, window_config, order):
            starts, ends = tokens.byte_at(runs.first), tokens.byte_at(
                runs.first + runs.windows + window_config.width - 1
            )
            records = np.empty(len(starts), _RECORD)
            for column in ROW_KEY:
                records[column] = batch[column].to_numpy()[runs.text]
            records["first"], records["windows"] = (
                runs.first - tokens.bounds[runs.text],
                runs.windows,
            )
            records["anchor"], records["size"] = runs.anchor - runs.first, ends - starts
            # Skip the highest bits, which are mostly zero because a minimiser is the smallest value in its window.
            records["minimiser"] = (runs.minimiser >> np.uint64(16)).astype(np.uint32)
            texts = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield Pieces(records, pa.array(texts, pa.binary()))


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Materialize each document's set of spans as ``found``. The set size is bounded by the document length."""
    packed_span = F.shiftleft(F.col("first").cast("long"), 32) + F.col("windows")
    return materialize(
        spans.groupBy(*ROW_KEY).agg(F.collect_set(packed_span).alias("found")),
        "repeated-spans",
    )


def find_runs_to_remove(
    span_lists: pa.Array, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal token run covered by the per-text ``span_lists``."""
    spans, counts = flatten_lists(span_lists)
    # Leave a one-position gap between texts so that their runs are not merged.
    text_offsets = bounds[:-1] + np.arange(len(counts))
    starts = np.repeat(text_offsets, counts) + (spans >> 32)
    starts, ends = merge_intervals(starts, starts + (spans & 0xFFFFFFFF) + width - 1)
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    return text_idx, starts - text_offsets[text_idx], ends - text_offsets[text_idx]


def remove_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return ``data`` without the given byte ranges, which must be ascending and disjoint."""
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    return data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]


def _coalesce_into_blocks(
    parts: Iterable[Pieces], buffer: list[Pieces] | None = None
) -> Iterator[Pieces]:
    """Coalesce small parts into blocks. Anything the caller appends to ``buffer`` is included in the next block."""
    buffer = [] if buffer is None else buffer
    added_bytes = 0
    for part in filter(len, parts):
        buffer.append(part)
        added_bytes += part.nbytes
        if added_bytes >= max(_BLOCK_BYTES, buffer[0].nbytes):
            added_bytes = 0
            yield _flush_parts(buffer)
    if added_bytes:
        yield _flush_parts(buffer)


def _flush_parts(parts: list[Pieces]) -> Pieces:
    block = Pieces.concat(parts)
    parts.clear()
    return block


def _serialize_buckets(pieces: Pieces, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize the pieces to one row per bucket, with its records and texts in a single compressed payload."""
    order = np.argsort(bucket_ids, kind="stable")
    pieces, bucket_ids = pieces.take(order), bucket_ids[order]
    data, offsets = flatten_bytes(pieces.texts)
    bounds = np.append(find_run_starts(bucket_ids), len(bucket_ids))
    compress = zstandard.ZstdCompressor(level=5).compress
    payloads = [
        compress(
            pieces.records[start:end].tobytes()
            + data[offsets[start] : offsets[end]].tobytes()
        )
        for start, end in pairwise(bounds.tolist())
    ]
    columns = {
        "bucket": bucket_ids[bounds[:-1]].astype(np.int32),
        "pieces": np.diff(bounds).astype(np.int32),
    }
    return pa.record_batch({**columns, "parcel": pa.array(payloads, pa.binary())})


def _deserialize_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Pieces]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for bucket, count, payload in zip(
            batch["bucket"].to_pylist(), batch["pieces"].to_pylist(), batch["parcel"]
        ):
            content = memoryview(decompress(payload.as_buffer()))
            records = np.frombuffer(content, _RECORD, count)
            yield bucket, Pieces(
                records,
                binary_array(
                    content[records.nbytes :], sizes_to_offsets(records["size"])
                ),
            )
