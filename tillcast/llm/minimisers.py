"""Minimiser-based grouping of consecutive token windows.

A window's minimiser is its smallest token n-gram under a fixed ordering. Identical windows have the same
minimiser at the same offset regardless of where they occur, so it can serve as their partition key.

To reduce skew, n-grams that are more frequent in the corpus sort later. A line or passage shared by millions of
documents therefore supplies the key only for windows fully contained in it, and these duplicates can be
combined before the shuffle. The ordering affects only load balancing, never the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    HashSet,
    distinct,
    find_run_starts,
    window_hashes,
    sliding_window_min,
)
from tillcast.llm.batches import flatten_bytes, map_batches, split_batches_by_size
from tillcast.llm.words import split_words

MAX_COMMON_NGRAMS = 1 << 20
_MIN_SAMPLE_COUNT = 3
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2**20 - 1)
_TIER_BITS = 4


@dataclass(frozen=True)
class Tokens:
    """A batch of texts flattened into one array of token ``values``; text ``t`` starts at token ``bounds[t]``."""

    data: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        """Convert token positions to their starting byte offsets in ``data``."""
        return positions if self.starts is None else self.starts[positions]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: ``width`` tokens (words or bytes) per window and ``gram`` tokens per minimiser."""

    of_words: bool
    width: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.width <= _CHUNK_SIZE:
            raise ValueError(
                f"a window has 1 to {_CHUNK_SIZE} tokens, and its minimiser at most as many"
            )

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenise the texts into bytes, or into words with whitespace normalised to single spaces."""
        if self.of_words:
            words = split_words(texts)
            return Tokens(words.data, words.hashes(), words.bounds, words.starts)
        data, bounds = flatten_bytes(texts)
        return Tokens(data, data, bounds)


class MinimiserRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows that start at token ``first`` and share the minimiser at ``anchor``."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    minimiser: np.ndarray


class NgramOrder:
    """An ordering of n-grams by sampled frequency tier (in powers of four), then by hash."""

    def __init__(self, common_ngrams: np.ndarray, counts: np.ndarray):
        self._common = HashSet(common_ngrams)
        tiers = np.clip(
            np.ceil(np.log2(counts[np.argsort(common_ngrams)]) / 2),
            1,
            2**_TIER_BITS - 1,
        )
        self._tiers = tiers.astype(np.uint64) << np.uint64(64 - _TIER_BITS)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return a sort key per n-gram. The low bits store the position, so ties resolve to the leftmost n-gram."""
        sort_keys = ((hashes >> np.uint64(_TIER_BITS)) & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        positions, common_idx = self._common.find(hashes)
        sort_keys[positions] |= self._tiers[common_idx]
        return sort_keys


def build_ngram_order(sample: DataFrame, config: WindowConfig) -> NgramOrder:
    """Build the ordering from the ``MAX_COMMON_NGRAMS`` most frequent n-grams in the sample's ``text`` column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            values = config.tokens(batch["text"]).values
            for start in range(0, len(values), 16 * _CHUNK_SIZE):
                hashes = window_hashes(
                    values[start : start + 16 * _CHUNK_SIZE + config.gram - 1],
                    config.gram,
                )
                ngrams, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"gram": ngrams.view(np.int64), "n": counts})

    counts = (
        map_batches(sample.select("text"), count, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    top_ngrams = (
        counts.filter(F.col("n") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("n"), "gram")
        .limit(MAX_COMMON_NGRAMS)
    )
    ngrams, frequencies = (column.to_numpy() for column in top_ngrams.toArrow().columns)
    return NgramOrder(ngrams.view(np.uint64), frequencies)


def iter_minimiser_runs(
    tokens: Tokens, config: WindowConfig, order: NgramOrder
) -> Iterator[MinimiserRuns]:
    """Group all windows into runs that share a minimiser, yielding one cache-sized chunk at a time."""
    width, bounds = config.width, tokens.bounds
    for start in range(0, len(tokens.values) - width + 1, _CHUNK_SIZE):
        hashes = window_hashes(
            tokens.values[start : start + _CHUNK_SIZE + width - 1], config.gram
        )
        min_keys = sliding_window_min(order.keys(hashes), width - config.gram + 1)

        end = start + len(min_keys)
        text_starts = bounds[
            np.searchsorted(bounds, start) : np.searchsorted(bounds, end)
        ]
        run_starts = distinct(
            np.concatenate([start + find_run_starts(min_keys), text_starts])
        )
        text_ids = np.searchsorted(bounds, run_starts, "right") - 1
        lengths = (
            np.minimum(np.append(run_starts[1:], end), bounds[text_ids + 1] - width + 1)
            - run_starts
        )
        is_valid = lengths > 0
        anchor = (min_keys[run_starts[is_valid] - start] & _POSITION_MASK).astype(
            np.int64
        )
        yield MinimiserRuns(
            text_ids[is_valid],
            run_starts[is_valid],
            lengths[is_valid],
            start + anchor,
            hashes[anchor],
        )
