"""Byte-level exact substring deduplication using a distributed sparse suffix array.

Sorting all suffixes would shuffle each byte hundreds of times. Only suffixes that start at a window's minimiser
(its anchor) are sorted, each together with its preceding bytes (see ``pieces``). No duplicates are missed:
two windows are equal if and only if their anchors are at the same offset, their suffixes match up to the end
of the window, and their preceding bytes match back to its start.

1. Sampled splitters range-partition the suffixes by prefix.
2. Each range is sorted by multikey quicksort, and the longest common prefix (LCP) array identifies duplicates.
3. A window that ends within the partition key prefix may have a duplicate in another range. These few windows
   are compared across partition boundaries in a small final shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    is_duplicated,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from tillcast.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    map_batches,
    struct_array,
    make_text_udf,
)
from tillcast.llm.frames import (
    row_key,
    text_or_empty,
    with_struct_fields,
    join_and_apply_findings,
)
from tillcast.llm.minimisers import WindowConfig
from tillcast.llm.multikey_sort import common_prefix_lengths, sort_with_lcp
from tillcast.llm.pieces import (
    SPAN_COLUMNS,
    Pieces,
    PieceShuffle,
    split_into_pieces,
    find_runs_to_remove,
    group_spans_by_document,
    remove_byte_ranges,
)
from tillcast.sources.writers import materialize

_ANCHOR_BYTES = 32
_RESULT_TYPE = "n_bytes long, n_removed long, removed_spans array<struct<start long, end long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    bucket_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the input.

    Texts are compared as UTF-8 bytes, and substrings never span documents. Occurrences may be in the same
    document and may overlap. Every occurrence is removed, including the first and those in duplicate rows.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (half-open, zero-based byte offsets) and
    ``kept_bytes``, which is binary because a span may end inside a character. Texts shorter than ``length``
    are unchanged, and null texts are treated as empty. ``bucket_bytes`` is the target input size per
    bucket; it bounds task memory and does not affect the result.
    """
    config = WindowConfig(
        of_words=False, width=length, gram=min(_ANCHOR_BYTES, (length + 3) // 4)
    )
    text = text_or_empty(text_col).cast("binary")
    join_key = row_key(id_col, text)
    shuffle = PieceShuffle.plan(
        docs.select(*join_key, text.alias("text")), config, bucket_bytes
    )
    splitters = docs.sparkSession.sparkContext.broadcast(_sample_splitters(shuffle))

    def assign_buckets(pieces: Pieces) -> np.ndarray:
        return np.searchsorted(
            _to_fixed_width_strings(splitters.value),
            _to_fixed_width_strings(_partition_keys(pieces, config)),
            "right",
        )

    def process_bucket(bucket: int, pieces: Pieces) -> Iterator[pa.RecordBatch]:
        yield _to_resolved_batch(_find_duplicate_spans(pieces, config))
        yield _boundary_windows(
            pieces, config, splitters.value[max(bucket - 1, 0) : bucket + 1]
        )

    candidates_df = materialize(
        shuffle.run(
            assign_buckets,
            process_bucket,
            _to_resolved_batch,
            f"{SPAN_COLUMNS}, open_window binary",
        ),
        "sorted-suffixes",
    )
    # Each bucket emits a distinct window only once, so a group has at most one row per bucket.
    bucket_count = F.count("*").over(Window.partitionBy("open_window"))
    cross_bucket_df = (
        candidates_df.filter("open_window IS NOT NULL")
        .withColumn("buckets", bucket_count)
        .filter("buckets > 1")
    )
    spans_df = group_spans_by_document(
        candidates_df.filter("open_window IS NULL").unionByName(
            cross_bucket_df.drop("buckets")
        )
    )

    remove_udf = make_text_udf(
        docs.sparkSession,
        lambda texts, doc_spans: _remove_spans(texts, doc_spans, length),
        _RESULT_TYPE,
    )
    return join_and_apply_findings(
        docs,
        join_key,
        spans_df,
        lambda df, doc_spans: with_struct_fields(df, remove_udf(text, doc_spans)),
    )


def _prefix_length(config: WindowConfig) -> int:
    return config.gram + (config.gram + 1) // 2


def _to_fixed_width_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _extract_padded_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Extract one row of ``width`` bytes per start offset, zero-padded beyond the corresponding size."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows * (np.arange(width, dtype=np.int32) < sizes.astype(np.int32)[:, None])


def _suffix_prefixes(pieces: Pieces, width: int) -> np.ndarray:
    """Return the ``width`` bytes starting at each anchor."""
    data, offsets = flatten_bytes(pieces.texts)
    return _extract_padded_bytes(
        data, offsets[:-1] + pieces["anchor"], pieces["size"] - pieces["anchor"], width
    )


def _preceding_bytes(pieces: Pieces, width: int) -> np.ndarray:
    """Return the ``width`` bytes before each anchor, in reverse order."""
    data, offsets = flatten_bytes(pieces.texts)
    return _extract_padded_bytes(
        data[::-1], len(data) - offsets[:-1] - pieces["anchor"], pieces["anchor"], width
    )


def _partition_keys(pieces: Pieces, config: WindowConfig) -> np.ndarray:
    return _suffix_prefixes(pieces, _prefix_length(config))


def _sample_splitters(shuffle: PieceShuffle) -> np.ndarray:
    """Select evenly spaced splitters from the sample's sorted partition keys, about one per bucket."""
    config, order = shuffle.windows, shuffle.order

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in split_into_pieces(batches, config, order.value):
            yield pa.record_batch(
                {"lead": _to_binary_array(_partition_keys(pieces, config))}
            )

    # Identical suffixes are combined before the shuffle, so they count only once towards a bucket's size.
    sorted_df = (
        map_batches(shuffle.sample, extract_keys, "lead binary")
        .distinct()
        .orderBy("lead")
    )
    numbered_df = materialize(
        sorted_df.withColumn("number", F.monotonically_increasing_id()), "suffix-sample"
    )
    stride = numbered_df.count() // shuffle.buckets + 1
    # The numbering restarts in each partition, which can add one splitter per partition.
    splitters = (
        numbered_df.filter(F.col("number").bitwiseAND(2**33 - 1) % stride == 0)
        .toArrow()["lead"]
        .combine_chunks()
    )
    return flatten_bytes(splitters.sort())[0].reshape(-1, _prefix_length(config))


def _find_duplicate_spans(pieces: Pieces, config: WindowConfig) -> Pieces:
    """Return the spans of windows that have a duplicate in the same bucket."""
    width = config.width
    max_anchor_offset = config.width - config.gram
    order, lcp = sort_with_lcp(_suffix_prefixes(pieces, width))
    # A suffix is a candidate only if an adjacent suffix matches it up to the end of its first window.
    candidates = np.flatnonzero(
        np.maximum(lcp, np.append(lcp[1:], 0)) >= width - pieces["anchor"][order]
    )
    if not len(candidates):
        return pieces.take(candidates)
    lcp = np.minimum.reduceat(
        lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    pieces = pieces.take(order[candidates])
    backward_order, backward_lcp = sort_with_lcp(
        _preceding_bytes(pieces, max_anchor_offset)
    )
    backward_rank = np.argsort(backward_order)

    anchor = pieces["anchor"]
    window_counts = pieces["windows"]
    duplicate_mask = np.zeros((len(pieces), max_anchor_offset + 3), np.int8)
    for offset in range(max_anchor_offset + 1):
        rows = np.flatnonzero((offset <= anchor) & (offset > anchor - window_counts))
        forward_group = np.cumsum(lcp < width - offset)[rows]
        backward_group = np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        duplicate_rows = rows[
            is_duplicated(forward_group * (len(pieces) + 1) + backward_group)
        ]
        duplicate_mask[duplicate_rows, anchor[duplicate_rows] - offset + 1] = 1
    rows, edges = np.nonzero(np.diff(duplicate_mask))
    return pieces.spans(rows[::2], edges[::2], edges[1::2] - edges[::2])


def _boundary_windows(
    pieces: Pieces, config: WindowConfig, splitters: np.ndarray
) -> pa.RecordBatch:
    """Return the distinct windows whose bytes from the anchor onwards are a prefix of one of the bucket's splitters.

    Any string that sorts between two suffixes shares their common prefix, so only these windows can have a
    duplicate in another bucket.
    """
    keys = _partition_keys(pieces, config)
    max_lcp = np.zeros(len(pieces), np.int64)
    for splitter in splitters:
        max_lcp = np.maximum(max_lcp, common_prefix_lengths(keys, splitter))
    window_counts = np.clip(
        max_lcp - (config.width - pieces["anchor"]) + 1, 0, pieces["windows"]
    )
    piece_idx = sizes_to_run_ids(window_counts)
    window_offsets = concat_ranges(0, window_counts)
    data, offsets = flatten_bytes(pieces.texts)
    window_bytes = sliding_window_view(data, config.width)[
        offsets[piece_idx] + window_offsets
    ]

    _, unique_idx = np.unique(_to_fixed_width_strings(window_bytes), return_index=True)
    records = pieces.records.take(piece_idx[unique_idx])
    records["first"], records["windows"] = (
        records["first"] + window_offsets[unique_idx],
        1,
    )
    unique_windows = Pieces(records, _to_binary_array(window_bytes[unique_idx]))
    return unique_windows.to_batch().append_column("open_window", unique_windows.texts)


def _to_resolved_batch(spans: Pieces) -> pa.RecordBatch:
    return spans.to_batch().append_column(
        "open_window", pa.nulls(len(spans), pa.binary())
    )


def _remove_spans(texts: pa.Array, doc_spans: pa.Array, width: int) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    text_idx, start, end = find_runs_to_remove(doc_spans, bounds, width)
    run_offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    cumulative_removed = sizes_to_offsets(end - start)[run_offsets]
    deduped_bytes = remove_byte_ranges(
        data, bounds[text_idx] + start, bounds[text_idx] + end
    )
    return struct_array(
        n_bytes=np.diff(bounds),
        n_removed=np.diff(cumulative_removed),
        removed_spans=list_array(struct_array(start=start, end=end), run_offsets),
        kept_bytes=binary_array(deduped_bytes, bounds - cumulative_removed),
    )
