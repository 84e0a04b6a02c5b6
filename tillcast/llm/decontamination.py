"""Detect benchmark contamination in documents using BM25 retrieval and overlap verification.

Benchmark items are indexed with word bigrams as terms. Each document passage is used as a query, and
block-max WAND retrieves all items scoring above a threshold. Each candidate is then verified by measuring
how much of its question and answer appears in the document. Detection scans the corpus without shuffling it.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    HashSet,
    merge_intervals,
    distinct,
    sizes_to_run_ids,
    concat_ranges,
    window_hashes,
)
from tillcast.llm.benchmark_terms import (
    TERM_WORDS,
    TermCounts,
    TermStatistics,
    hash_item_terms,
    normalize_words,
    with_terms,
)
from tillcast.llm.batches import map_batches, split_batches_by_size
from tillcast.llm.frames import (
    ROW_KEY,
    row_key,
    scan_broadcast_blocks,
    text_or_empty,
    valid_utf8_or_empty,
    join_and_apply_findings,
)
from tillcast.llm.wand import BlockMaxIndex
from tillcast.llm.words import Words
from tillcast.sources.writers import materialize

# Leaks are usually few enough to broadcast. Above this limit, the join shuffles the documents instead.
MAX_BROADCAST_LEAKS = 500_000

_SCORE_FIELDS = {
    "bm25": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
}


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item word is matched if it is part of an n-gram of ``run_words`` words that also occurs in the document.
    A leak must match at least ``min_overlap`` of the question or answer, and ``min_words`` words in total
    (or all words of a shorter item). A match of ``excerpt_words`` consecutive words always counts as a leak.

    Passages are ``passage_words`` words long with 50% overlap. A passage retrieves an item if it scores at
    least ``min_score`` times the BM25 score of ``min_words`` average words from that item.
    """

    min_overlap: float = 0.7
    min_words: int = 10
    run_words: int = 4
    excerpt_words: int = 13
    passage_words: int = 128
    min_score: float = 0.5

    def __post_init__(self):
        sizes_valid = (
            TERM_WORDS
            <= self.run_words
            <= self.min_words
            <= self.excerpt_words
            <= self.passage_words // 2
        )
        if not (sizes_valid and 0 < self.min_overlap <= 1 and 0 < self.min_score <= 1):
            raise ValueError(
                f"sizes must rise from a run to half a passage, and shares lie in (0, 1]: {self}"
            )


class BenchmarkIndex:
    """Inverted index and word hashes for a size-limited table of ``item_id``, ``question`` and ``answer``.

    If the table is one partition of the benchmark, ``statistics`` must describe the full benchmark.
    """

    def __init__(
        self, items: pa.Table, rule: LeakRule, statistics: TermStatistics | None = None
    ):
        item_ids, questions, answers = (
            items[name].combine_chunks() for name in ("item_id", "question", "answer")
        )
        words = normalize_words(pc.binary_join_element_wise(questions, answers, " "))
        self.item_ids, self._rule = item_ids, rule
        self._word_hashes = words.hashes()
        self._bounds = words.bounds
        lengths = words.per_text
        question_lengths = normalize_words(questions).per_text
        self._question_words = np.where(
            (question_lengths > 0) & (question_lengths < lengths),
            question_lengths,
            lengths // 2,
        )

        hashes, term_counts = hash_item_terms(words, rule.run_words)
        self._terms = HashSet(hashes)
        posting_keys = np.searchsorted(self._terms.hashes, hashes) * len(
            items
        ) + sizes_to_run_ids(term_counts)
        posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
        term_idx, item_idx = np.divmod(posting_keys, max(len(items), 1))
        statistics = statistics or TermStatistics(
            len(items), len(words), self._terms.hashes, np.bincount(term_idx)
        )
        bm25 = statistics.bm25(
            self._terms.hashes[term_idx], term_freqs, lengths[item_idx]
        )

        self_scores = np.bincount(item_idx, bm25, len(items))
        self._thresholds = (
            rule.min_score
            * self_scores
            * rule.min_words
            / np.maximum(lengths, rule.min_words)
        )
        # Normalize impact scores by each item's threshold so a single search threshold of 1 applies to all items.
        self._postings = BlockMaxIndex(
            term_idx, item_idx, bm25 / self._thresholds[item_idx]
        )

    def leaks(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``text`` and ``item`` indices, BM25 score and overlap ratios of each verified leak."""
        words = normalize_words(texts)
        hashes = words.hashes()
        candidates = defaultdict(list)
        for passage_start, item_idx, score in self._postings.search(
            *self._passage_terms(words, hashes), threshold=1.0
        ):
            candidates[int(words.text_at(passage_start)), item_idx].append(
                (passage_start, score)
            )

        leaks = []
        for (text_idx, item_idx), hits in candidates.items():
            passage_starts, scores = map(np.array, zip(*hits))
            margin = self._rule.passage_words // 2
            starts, ends = merge_intervals(
                passage_starts - margin,
                passage_starts + self._rule.passage_words + margin,
            )
            starts = np.maximum(starts, words.bounds[text_idx])
            ends = np.minimum(ends, words.bounds[text_idx + 1])
            if overlaps := self._verify(
                item_idx, hashes[concat_ranges(starts, ends - starts)]
            ):
                leaks.append(
                    (
                        text_idx,
                        item_idx,
                        round(scores.max() * self._thresholds[item_idx], 6),
                        *overlaps,
                    )
                )
        return pa.array(
            leaks, pa.struct({"text": pa.int64(), "item": pa.int64(), **_SCORE_FIELDS})
        )

    def _passage_terms(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (passage, indexed term) pairs, identifying each passage by its starting word offset."""
        positions, term_idx = self._terms.find(window_hashes(hashes, TERM_WORDS))
        text_idx = words.text_at(positions)
        in_bounds = positions + TERM_WORDS <= words.bounds[text_idx + 1]
        positions = positions[in_bounds]
        term_idx = term_idx[in_bounds]
        text_starts = words.bounds[text_idx[in_bounds]]
        stride = self._rule.passage_words // 2
        n_terms = max(len(self._terms.hashes), 1)
        starts = positions - (positions - text_starts) % stride
        prev_starts = np.maximum(starts - stride, text_starts)
        return np.divmod(
            distinct(
                np.concatenate(
                    [prev_starts * n_terms + term_idx, starts * n_terms + term_idx]
                )
            ),
            n_terms,
        )

    def _verify(
        self, item_idx: int, passage_hashes: np.ndarray
    ) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios if the passages leak the item, otherwise None."""
        rule = self._rule
        item_hashes = self._word_hashes[
            self._bounds[item_idx] : self._bounds[item_idx + 1]
        ]
        ngram_matches, excerpt_matches = (
            np.isin(
                window_hashes(item_hashes, width), window_hashes(passage_hashes, width)
            )
            for width in (rule.run_words, rule.excerpt_words)
        )
        matched = np.convolve(ngram_matches, np.ones(rule.run_words)) > 0
        question_overlap, answer_overlap = (
            part.mean() for part in np.split(matched, [self._question_words[item_idx]])
        )
        meets_thresholds = (
            matched.sum() >= min(rule.min_words, len(matched))
            and max(question_overlap, answer_overlap) >= rule.min_overlap
        )
        return (
            (question_overlap, answer_overlap)
            if meets_thresholds or excerpt_matches.any()
            else None
        )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    question_col: str = "text",
    answer_col: str | None = None,
    item_col: str = "item_id",
    index_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of item ID, best BM25 score, question and answer overlap.

    Matching ignores case, punctuation and whitespace. If an item has only a question or only an answer, its two
    halves are treated as the question and answer. Items shorter than ``rule.run_words`` words, including null
    items, are too short to indicate a leak and are never reported. Items are deduplicated. Null or empty
    documents are never flagged.

    The benchmark is indexed in partitions of about ``index_bytes`` of text to limit the size of each broadcast.
    Each partition requires one scan of the documents. The partition count does not affect the result.
    """
    answer_expr = valid_utf8_or_empty(answer_col) if answer_col else F.lit("")
    items = benchmark.select(
        item_col, valid_utf8_or_empty(question_col), answer_expr
    ).toDF("item_id", "question", "answer")

    join_key = row_key(id_col, text_or_empty(text_col))
    texts = docs.select(*join_key, valid_utf8_or_empty(text_col).alias("text"))
    search = partial(
        _search_index, texts, items.schema["item_id"].dataType.simpleString()
    )
    leaks = scan_broadcast_blocks(
        docs.sparkSession,
        _iter_indexes(items, rule, index_bytes),
        search,
        "benchmark-hits",
    )
    leaks_expr = F.sort_array(F.collect_set(F.struct("item_id", *_SCORE_FIELDS))).alias(
        "found"
    )
    findings = materialize(leaks.groupBy(*ROW_KEY).agg(leaks_expr), "benchmark-leaks")
    leak_count = findings.agg(F.sum(F.size("found"))).first()[0] or 0
    return join_and_apply_findings(
        docs, join_key, findings, _with_leaks, are_few=leak_count <= MAX_BROADCAST_LEAKS
    )


def _with_leaks(rows: DataFrame, found: Column) -> DataFrame:
    return rows.withColumns(
        {"contaminated": found.isNotNull(), "leaks": F.coalesce(found, F.array())}
    )


def _iter_indexes(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Lazily build an index for each hash partition of the benchmark items."""
    columns = items.columns
    items = materialize(with_terms(items.distinct(), rule.run_words), "benchmark-items")
    term_counts = TermCounts(items)
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", *columns)))).first()[0] or 1
    )
    n_partitions = math.ceil(total_bytes / index_bytes)
    for partition_id in range(n_partitions):
        partition = items.filter(
            F.pmod(F.xxhash64(*columns), F.lit(n_partitions)) == partition_id
        )
        yield BenchmarkIndex(
            partition.select(columns).toArrow(),
            rule,
            term_counts.statistics_for(partition),
        )


def _search_index(texts: DataFrame, item_id_type: str, index: Broadcast) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            leaks = index.value.leaks(batch["text"])
            columns = {name: batch[name].take(leaks.field("text")) for name in ROW_KEY}
            columns["item_id"] = index.value.item_ids.take(leaks.field("item"))
            yield pa.record_batch(
                columns | {name: leaks.field(name) for name in _SCORE_FIELDS}
            )

    fields = [*(f"{name} long" for name in ROW_KEY), f"item_id {item_id_type}"]
    return map_batches(
        texts,
        search_batches,
        ", ".join([*fields, *(f"{name} double" for name in _SCORE_FIELDS)]),
    )
