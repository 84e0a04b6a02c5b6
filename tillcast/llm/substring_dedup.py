"""Word-level exact substring deduplication using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string (see ``pieces``) and shuffled to that
minimiser's bucket. This co-locates all copies of a window, which are then found by sorting and comparing words.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm.arrays import (
    is_duplicated,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    window_hashes,
)
from tillcast.llm.batches import binary_array, list_array, struct_array, make_text_udf
from tillcast.llm.frames import (
    row_key,
    text_or_empty,
    with_struct_fields,
    join_and_apply_findings,
)
from tillcast.llm.minimisers import WindowConfig
from tillcast.llm.pieces import (
    Pieces,
    PieceShuffle,
    find_runs_to_remove,
    group_spans_by_document,
    remove_byte_ranges,
)
from tillcast.llm.words import split_words

_MINIMISER_WORDS = 4
_RESULT_TYPE = "n_words long, n_removed long, removed_spans array<struct<start long, end long>>, kept_text binary"


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    bucket_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences may be in the same
    document and may overlap. Every occurrence is removed, including the first and those in duplicate rows.

    Adds ``n_words``, ``n_removed``, the maximal ``removed_spans`` (half-open, zero-based word offsets) and
    ``kept_text``, the remaining words joined by single spaces. Texts with fewer than ``window`` words keep
    all their words, and null texts are treated as empty. ``bucket_bytes`` is the target input size per
    bucket; it bounds task memory and does not affect the result.
    """
    config = WindowConfig(
        of_words=True, width=window, gram=min(_MINIMISER_WORDS, (window + 1) // 2)
    )
    text = text_or_empty(text_col).cast("binary")
    join_key = row_key(id_col, text)
    shuffle = PieceShuffle.plan(
        docs.select(*join_key, text.alias("text")), config, bucket_bytes
    )
    n_buckets = shuffle.buckets
    spans_df = shuffle.run(
        lambda pieces: pieces["minimiser"] % n_buckets,
        lambda _, pieces: _find_duplicate_spans(pieces, window),
    )

    remove_udf = make_text_udf(
        docs.sparkSession,
        lambda texts, spans: _build_removal_results(texts, spans, window),
        _RESULT_TYPE,
    )
    result_df = join_and_apply_findings(
        docs,
        join_key,
        group_spans_by_document(spans_df),
        lambda df, spans: with_struct_fields(df, remove_udf(text, spans)),
    )
    return result_df.withColumn("kept_text", result_df["kept_text"].cast("string"))


def find_duplicate_windows(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a boolean mask of the duplicates among the windows of ``width`` codes at ``starts``.

    Windows are sorted by hash, and adjacent windows with equal hashes are compared code by code. On a hash
    collision the sort is retried with a new seed, so the result is exact.
    """
    for seed in count():
        hashes = window_hashes(codes, width, seed)[starts]
        order = np.argsort(hashes)
        ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        left, right = starts[order[ties]], starts[order[ties + 1]]
        if all(
            np.array_equal(codes[offset:].take(left), codes[offset:].take(right))
            for offset in range(width)
        ):
            break
    duplicate_mask = np.zeros(len(starts), bool)
    duplicate_mask[order[ties]] = duplicate_mask[order[ties + 1]] = True
    return duplicate_mask


def _find_duplicate_spans(pieces: Pieces, width: int) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's duplicate spans. Pieces with a unique minimiser have none and are not unpacked."""
    pieces = pieces.take(np.flatnonzero(is_duplicated(pieces["minimiser"])))
    words = split_words(pieces.texts)
    window_counts = pieces["windows"]
    piece_idx = sizes_to_run_ids(window_counts)
    window_offsets = concat_ranges(0, window_counts)
    duplicate_mask = find_duplicate_windows(
        words.codes(), words.bounds[piece_idx] + window_offsets, width
    )
    yield pieces.spans(
        piece_idx[duplicate_mask], window_offsets[duplicate_mask], 1
    ).to_batch()


def _build_removal_results(texts: pa.Array, spans: pa.Array, width: int) -> pa.Array:
    words = split_words(texts)
    text_idx, start, end = find_runs_to_remove(spans, words.bounds, width)
    start_byte = words.starts[words.bounds[text_idx] + start]
    end_byte = words.starts[words.bounds[text_idx] + end]
    run_offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    deduped_bounds = (
        words.starts[words.bounds]
        - sizes_to_offsets(end_byte - start_byte)[run_offsets]
    )
    deduped_texts = binary_array(
        remove_byte_ranges(words.data, start_byte, end_byte), deduped_bounds
    )
    return struct_array(
        n_words=words.per_text,
        n_removed=np.diff(sizes_to_offsets(end - start)[run_offsets]),
        removed_spans=list_array(struct_array(start=start, end=end), run_offsets),
        kept_text=pc.binary_slice(deduped_texts, 0, -1),
    )
