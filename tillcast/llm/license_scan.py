"""Licence name and notice detection using a positional inverted index of rare words.

Each template's words with the highest inverse document frequency (IDF) are indexed with their positions.
Subtracting a posting's position from the word's position in a document gives the template's implied start.
Postings that agree on the start form a candidate, which is aligned against the full template and must contain
its key phrases. The index size depends only on the templates, and the scan is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import sizes_to_offsets, concat_ranges
from tillcast.llm.batches import struct_array, make_text_udf
from tillcast.llm.frames import text_or_empty, with_struct_fields
from tillcast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tillcast.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_RESULT_TYPE = "n_words long, license_matches array<struct<start long, end long, template int, label string, score double>>"
_FLOAT_TOLERANCE = 1e-9


def _words(texts: pa.Array | Sequence[str]) -> Words:
    return split_words(pa.array(texts, pa.binary()), ASCII_NON_ALPHANUMERIC, lower=True)


def _contains_phrase(codes: np.ndarray, phrase: np.ndarray) -> bool:
    return len(codes) >= len(phrase) and bool(
        (sliding_window_view(codes, len(phrase)) == phrase).all(axis=1).any()
    )


class LicenseIndex:
    """An inverted index of each template's rarest words, plus the data needed to verify candidates.

    A match may omit up to ``1 - min_score`` of a template's total IDF weight; name templates must match exactly.
    The indexed words cover twice that weight, so every match contains at least one of them.
    """

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_score: float, max_drift: int
    ):
        self.labels = [template.label for template in templates]
        self.min_score = min_score
        self.vocabulary = (
            _words([template.text for template in templates]).strings().unique()
        )
        self.wordings = self._coded([template.text for template in templates])
        self.key_phrases = [self._coded(template.key_phrases) for template in templates]
        for template, codes, phrases in zip(templates, self.wordings, self.key_phrases):
            if not len(codes) or not all(
                len(phrase) and _contains_phrase(codes, phrase) for phrase in phrases
            ):
                raise ValueError(
                    f"a template of {template.label} has no words, or lacks one of its key phrases"
                )

        doc_freq = np.bincount(
            np.concatenate([np.unique(codes) for codes in self.wordings])
        )
        idf = np.log1p(len(templates) / doc_freq)
        self.weights = [idf[codes] / idf[codes].sum() for codes in self.wordings]
        self.is_name = np.array(
            [template.key_phrases == (template.text,) for template in templates]
        )
        self.drift = np.where(self.is_name, 0, max_drift)
        self._post_rare_words(np.where(self.is_name, 0, 1 - min_score))

    def _coded(self, texts: Sequence[str]) -> list[np.ndarray]:
        words = _words(texts)
        codes = words.codes_in(self.vocabulary)
        return [codes[start:end] for start, end in pairwise(words.bounds)]

    def _post_rare_words(self, max_missing: np.ndarray) -> None:
        postings = []
        for template_id, (codes, weights) in enumerate(
            zip(self.wordings, self.weights)
        ):
            rarest_first = np.argsort(-weights, kind="stable")
            num_postings = (
                np.searchsorted(
                    np.cumsum(weights[rarest_first]), 2 * max_missing[template_id]
                )
                + 2
            )
            postings += [
                (codes[pos], template_id, pos, weights[pos])
                for pos in rarest_first[:num_postings]
            ]
        terms, self.posted_template, self.posted_position, self.posted_weight = map(
            np.array, zip(*sorted(postings))
        )
        # The extra trailing zero count handles out-of-vocabulary words, which have code -1.
        self.posting_counts = np.bincount(terms, minlength=len(self.vocabulary) + 1)
        self.posting_starts = sizes_to_offsets(self.posting_counts)
        self.needed_weight = (
            np.bincount(self.posted_template, self.posted_weight)
            - max_missing
            - _FLOAT_TOLERANCE
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and its matches, sorted by position."""
        words = _words(texts)
        codes = words.codes_in(self.vocabulary)
        matches = [set() for _ in range(len(texts))]
        for text_id, template_id, min_start, max_start in self._candidates(
            words, codes
        ):
            text_codes = codes[words.bounds[text_id] : words.bounds[text_id + 1]]
            for start, end, score in self._verify(
                text_codes, template_id, min_start, max_start
            ):
                matches[text_id].add(
                    (start, end, template_id, self.labels[template_id], score)
                )
        sorted_matches = pa.array(
            [sorted(text_matches) for text_matches in matches], pa.list_(_MATCH_TYPE)
        )
        return struct_array(n_words=words.per_text, license_matches=sorted_matches)

    def _candidates(
        self, words: Words, codes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text ID, template ID, min start, max start) for each group of aligned postings with enough weight."""
        counts = self.posting_counts[codes]
        hits = np.flatnonzero(counts)
        postings = concat_ranges(self.posting_starts[codes[hits]], counts[hits])
        text, template = (
            np.repeat(words.text_at(hits), counts[hits]),
            self.posted_template[postings],
        )
        starts = (
            np.repeat(hits, counts[hits])
            - words.bounds[text]
            - self.posted_position[postings]
        )

        order = np.lexsort((starts, text * len(self.labels) + template))
        text, template, starts = text[order], template[order], starts[order]
        is_boundary = (
            (np.diff(text) != 0)
            | (np.diff(template) != 0)
            | (np.diff(starts) > self.drift[template[1:]])
        )
        first = np.flatnonzero(np.concatenate([[len(order) > 0], is_boundary]))
        last = np.append(first, len(order))[1:] - 1
        eligible = (
            np.add.reduceat(self.posted_weight[postings[order]], first)
            >= self.needed_weight[template[first]]
        )
        first, last = first[eligible], last[eligible]
        return zip(
            *(
                column.tolist()
                for column in (
                    text[first],
                    template[first],
                    starts[first],
                    starts[last],
                )
            )
        )

    def _verify(
        self, codes: np.ndarray, template_id: int, min_start: int, max_start: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the candidate's start, end and score if it contains all key phrases and reaches ``min_score``."""
        pattern = self.wordings[template_id]
        drift = int(self.drift[template_id])
        offset = max(min_start - drift, 0)
        region = codes[offset : max_start + len(pattern) + drift]
        if not all(
            _contains_phrase(region, phrase) for phrase in self.key_phrases[template_id]
        ):
            return
        if self.is_name[template_id]:
            yield offset, offset + len(pattern), 1.0
            return
        blocks = SequenceMatcher(
            None, pattern.tolist(), region.tolist(), autojunk=False
        ).get_matching_blocks()[:-1]
        score = round(
            sum(
                self.weights[template_id][block.a : block.a + block.size].sum()
                for block in blocks
            ),
            9,
        )
        if score >= self.min_score:
            yield offset + blocks[0].b, offset + blocks[-1].b + blocks[-1].size, score


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_score: float = 0.75,
    max_drift: int = 8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, all ``license_matches``, their distinct ``licenses`` and the highest ``license_score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so punctuation,
    comment markers and line breaks are ignored. Each match has zero-based word offsets (``start`` inclusive,
    ``end`` exclusive), the index of its ``template`` in ``templates``, a ``label`` and a ``score``: the
    fraction of the template's IDF weight matched in order. A notice may have up to ``max_drift`` consecutive
    words inserted or deleted.

    All occurrences are reported, including overlapping templates. Texts with no match, including null and
    empty ones, get empty arrays and a score of 0.
    """
    if not templates or not 0 < min_score <= 1:
        raise ValueError("a scan needs templates and a min_score above 0 and at most 1")
    index = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_score, max_drift)
    )
    scan_udf = make_text_udf(
        docs.sparkSession, lambda texts: index.value.scan(texts), _RESULT_TYPE
    )
    matches = F.col("license_matches")
    return with_struct_fields(
        docs, scan_udf(text_or_empty(text_col).cast("binary"))
    ).withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(matches["label"])),
            "license_score": F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
        }
    )
