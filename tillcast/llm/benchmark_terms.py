"""Term extraction (word bigrams) and BM25 weighting for benchmark items.

Spark computes term statistics over the whole benchmark, so an item's weights do not depend on which shard
of the benchmark it is indexed in.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    find_in_sorted,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)
from tillcast.llm.batches import list_array, struct_array, make_text_udf
from tillcast.llm.frames import materialize_narrow, with_struct_fields
from tillcast.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

TERM_WORDS = 2

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Matches a character of an unspaced script (treated as one word) or a non-ASCII symbol (treated as a separator).
_UNSPACED_SCRIPT_OR_SYMBOL_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)


def normalize_words(texts: pa.Array) -> Words:
    """Split texts in any script into lowercase words, dropping punctuation."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_OR_SYMBOL_PATTERN, r" \1 "
    )
    return split_words(spaced, ASCII_NON_ALPHANUMERIC)


def hash_item_terms(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term hashes and per-item term counts. Items under ``min_words`` words have no terms."""
    counts = np.where(words.per_text >= min_words, words.per_text - TERM_WORDS + 1, 0)
    return (
        window_hashes(words.hashes(), TERM_WORDS)[
            concat_ranges(words.bounds[:-1], counts)
        ],
        counts,
    )


@dataclass(frozen=True)
class TermStatistics:
    """Benchmark-wide counts of ``items`` and ``words``, and the document frequencies (``holders``) of ``terms``.

    ``terms`` is sorted in ascending order. Unlisted terms have a document frequency of 1.
    """

    items: int
    words: int
    terms: np.ndarray
    holders: np.ndarray

    def bm25(
        self, terms: np.ndarray, term_freq: np.ndarray, item_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 weight of each term occurring ``term_freq`` times in an item of ``item_lengths`` words."""
        doc_freq = np.append(self.holders, 1)[find_in_sorted(self.terms, terms)]
        idf = np.log1p((self.items - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = item_lengths * self.items / max(self.words, 1)
        return (
            idf
            * term_freq
            * (_K1 + 1)
            / (term_freq + _K1 * (1 - _B + _B * relative_length))
        )


def with_terms(items: DataFrame, min_words: int) -> DataFrame:
    """Add ``n_words`` and the distinct ``terms`` of each item's concatenated ``question`` and ``answer``."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        words = normalize_words(texts)
        terms, counts = hash_item_terms(words, min_words)
        return struct_array(
            n_words=words.per_text,
            terms=list_array(terms.view(np.int64), sizes_to_offsets(counts)),
        )

    terms_udf = make_text_udf(
        items.sparkSession, extract_terms, "n_words long, terms array<long>"
    )
    items = with_struct_fields(items, terms_udf(F.concat_ws(" ", "question", "answer")))
    return items.withColumn("terms", F.array_distinct("terms"))


class TermCounts:
    """Benchmark-wide counts computed from the materialized output of ``with_terms``."""

    def __init__(self, items: DataFrame):
        self._items, self._words = items.agg(
            F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))
        ).first()
        doc_freqs = (
            _explode_terms(items).groupBy("term").agg(F.count("*").alias("holders"))
        )
        self._shared = materialize_narrow(
            doc_freqs.filter("holders > 1"), "benchmark-terms"
        )

    def statistics_for(self, shard: DataFrame) -> TermStatistics:
        """Collect the BM25 statistics for a bounded ``shard`` of items. The result is no larger than the shard."""
        doc_freqs = self._shared.join(
            _explode_terms(shard), "term", "left_semi"
        ).toArrow()
        terms = doc_freqs["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        return TermStatistics(
            self._items,
            self._words,
            terms[order],
            doc_freqs["holders"].to_numpy()[order],
        )


def _explode_terms(items: DataFrame) -> DataFrame:
    return items.select(F.explode("terms").alias("term"))
