"""Interpolated Kneser-Ney character language models (Chen and Goodman, 1999), estimated with Spark.

Characters are UTF-16 code units with case, digits and whitespace normalised. Each n-gram (n <= 4) is packed into a
64-bit integer, first character in the lowest bits, so Spark can extract suffixes and contexts with shifts and masks.
"""

from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import find_in_sorted, mix64, sizes_to_offsets
from tillcast.llm.batches import map_batches, split_batches_by_size
from tillcast.llm.frames import materialize_narrow

MAX_ORDER = 4
BLOCK_GRAMS = 1 << 21
_CHARACTER_BITS = 16
_ALPHABET = 1 << _CHARACTER_BITS
_DISCOUNT = 0.75
_COUNT_BYTES = 4 << 20


@cache
def _build_char_fold_table() -> np.ndarray:
    def fold_char(char: str) -> str:
        return " " if char.isspace() else "0" if char.isdecimal() else char.lower()[0]

    return np.array([ord(fold_char(chr(code))) for code in range(_ALPHABET)], "<u2")


def iter_char_ngrams(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded blocks of packed n-grams, along with each block's n-gram count per text.

    Texts are left-padded with spaces, so one n-gram ends at every character.
    """
    padding = MAX_ORDER - 1
    encoded = [(" " * padding + text).encode("utf-16-le") for text in texts]
    bounds = sizes_to_offsets([len(data) // 2 for data in encoded])
    units = np.frombuffer(b"".join(encoded), "<u2")
    for offset in range(0, len(units) - padding, BLOCK_GRAMS):
        folded = _build_char_fold_table().take(
            units[offset : offset + BLOCK_GRAMS + padding]
        )
        windows = np.ndarray(len(folded) - padding, "<u8", folded, strides=(2,))
        starts, ends = (
            np.clip(edges - offset, 0, len(windows))
            for edges in (bounds[:-1], bounds[1:] - padding)
        )
        ngrams = np.concatenate(
            [windows[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        ngrams >>= np.uint64(_CHARACTER_BITS * (MAX_ORDER - order))
        yield ngrams, ends - starts


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` in ``text``, grouped by the string column ``label``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _COUNT_BYTES):
            for label in batch["label"].unique():
                label_texts = (
                    batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
                )
                for ngrams, _ in iter_char_ngrams(label_texts, order):
                    values, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(counts)),
                            "gram": values,
                            "n": counts,
                        }
                    )

    partial_counts = map_batches(
        texts, count_partition, "label string, gram long, n long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def estimate(counts: DataFrame, order: int, min_share: float) -> DataFrame:
    """Estimate the discounted ``probability`` of each ``gram`` at every ``order``, with one model per ``label``.

    The highest order uses raw counts; lower orders use continuation counts (the number of distinct preceding
    characters). Estimation uses all counts. N-grams below ``min_share`` of a model's total count are then pruned and
    their probability mass backs off to the next lower order, leaving at most ``1 / min_share`` n-grams per order.
    """
    totals = materialize_narrow(
        counts.groupBy("label").agg(F.sum("n").alias("total")), "gram-totals"
    )
    levels = [
        counts.select(
            "label",
            "gram",
            "n",
            F.col("n").alias("evidence"),
            F.lit(order).alias("order"),
        )
    ]
    for level in range(order - 1, 0, -1):
        suffixes = levels[-1].groupBy(
            "label", F.shiftrightunsigned("gram", _CHARACTER_BITS).alias("gram")
        )
        levels.append(
            suffixes.agg(
                F.sum("n").alias("n"),
                F.count("*").alias("evidence"),
                F.lit(level).alias("order"),
            )
        )

    context = F.expr(f"gram & (shiftleft(1L, {_CHARACTER_BITS} * (`order` - 1)) - 1)")
    # Window partitions are bounded: each context has at most one row per character in the alphabet.
    context_total = F.sum("evidence").over(
        Window.partitionBy("label", "order", context)
    )
    ngrams = reduce(DataFrame.unionByName, levels)
    ngrams = ngrams.withColumn(
        "probability", (F.col("evidence") - _DISCOUNT) / context_total
    )
    frequent_ngrams = ngrams.join(totals, "label").filter(
        F.col("n") >= min_share * F.col("total")
    )
    return frequent_ngrams.select("label", "order", "gram", "probability")


class SortedHashArray:
    """A read-only map from integer keys to numeric values, using binary search over sorted key hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = mix64(keys)
        sort_idx = np.argsort(hashes)
        self._hashes = hashes[sort_idx]
        self._values = np.append(values[sort_idx], default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[find_in_sorted(self._hashes, mix64(keys))]


class DistinctNgrams:
    """A block's n-grams, deduplicated at every order so that each model looks up an n-gram only once.

    ``codes`` maps each n-gram in the block to its index in the deduplicated array.
    """

    def __init__(self, ngrams: np.ndarray, order: int):
        ngrams, self.codes = _factorize(ngrams)
        self.levels = []
        for level in range(order, 0, -1):
            suffixes, suffix_idx = _factorize(ngrams >> np.uint64(_CHARACTER_BITS))
            self.levels.insert(
                0, (ngrams, *_factorize(_extract_context(ngrams, level)), suffix_idx)
            )
            ngrams = suffixes


class CharacterModel:
    """A model built from the output of ``estimate``. A context's unassigned probability mass is its backoff weight."""

    def __init__(self, entries: pa.Table, order: int):
        self._levels = []
        for level in range(1, order + 1):
            rows = entries.filter(pc.field("order") == level).sort_by("gram")
            ngrams = rows["gram"].to_numpy().view(np.uint64)
            probabilities = rows["probability"].to_numpy()
            contexts, context_idx = np.unique(
                _extract_context(ngrams, level), return_inverse=True
            )
            backoff = 1 - np.bincount(context_idx, probabilities)
            self._levels.append(
                (
                    SortedHashArray(ngrams, probabilities, 0.0),
                    SortedHashArray(contexts, backoff, 1.0),
                )
            )

    def probabilities(self, ngrams: DistinctNgrams) -> np.ndarray:
        """Return the conditional probability of each distinct n-gram's last character given its context."""
        probability = np.array([1 / _ALPHABET])
        for (discounted, backoff), (keys, contexts, context_idx, suffix_idx) in zip(
            self._levels, ngrams.levels
        ):
            probability = (
                discounted[keys]
                + backoff[contexts][context_idx] * probability[suffix_idx]
            )
        return probability


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _extract_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _CHARACTER_BITS * (order - 1)) - 1)
