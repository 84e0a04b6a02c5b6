"""Circulant MinHash (Li and Li, "C-MinHash", ICML 2022) and exact Jaccard matching for a batch of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import (
    distinct,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    window_hashes,
)
from tillcast.llm.batches import flatten_bytes, list_array, struct_array
from tillcast.llm.words import Words, split_words

SKETCH_TYPE = "n_shingles long, digest binary, bands array<long>"

_UNIVERSE_BITS = 20
_PARITY_BITS = 12
_SHINGLES_AT_ONCE = 512
_BITMAPS_AT_ONCE = 256
_MATRIX_CELLS = 1 << 21
_SIGNS_OF_BYTE = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
).astype(np.float32)


@lru_cache(maxsize=2)
def _permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose column ``k`` is the second, circularly shifted by ``k``."""
    rng = np.random.RandomState(seed)
    first, second = (
        rng.permutation(1 << _UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: coordinates - 1]]), coordinates
    )


def compute_signature(
    shingles: np.ndarray, coordinates: int, seed: int = 0
) -> np.ndarray:
    """Compute the MinHash signature of a non-empty set of shingle hashes.

    The first permutation randomizes the set. Coordinate ``k`` is its minimum under the second permutation
    shifted by ``k``, so each shingle's values are contiguous in memory and need no additional hashing.
    """
    first_perm, shifted_perms = _permutations(coordinates, seed)
    positions = first_perm[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
    chunks = (
        positions[start : start + _SHINGLES_AT_ONCE]
        for start in range(0, len(positions), _SHINGLES_AT_ONCE)
    )
    return np.minimum.reduce([shifted_perms[chunk].min(axis=0) for chunk in chunks])


@dataclass(frozen=True)
class Similarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words forms
    a single shingle. LSH uses enough bands of ``band_rows`` coordinates to keep the false negative probability
    at or below ``miss_chance`` for pairs at the threshold; it is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"sizes must be positive, and shares between 0 and 1, unlike in {self}"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count, word digest and LSH band keys (empty if it has no words)."""
        words = split_words(texts, lower=True)
        shingle_sets = self._hashed_sets(words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])

        coordinates = self.bands * self.band_rows
        signatures = np.array(
            [
                compute_signature(shingles, coordinates, self.seed)
                for shingles in shingle_sets
                if len(shingles)
            ],
            np.int64,
        )
        coordinate_hashes = mix64(
            signatures.reshape(-1, coordinates)
            + (np.arange(coordinates) << _UNIVERSE_BITS)
        )
        band_keys = (
            coordinate_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        )
        digests = [
            xxhash.xxh3_128_digest(words.data[start:end])
            for start, end in pairwise(words.starts[words.bounds])
        ]
        return struct_array(
            n_shingles=sizes,
            digest=pa.array(digests, pa.binary()),
            bands=list_array(band_keys, sizes_to_offsets(self.bands * (sizes > 0))),
        )

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of similar texts in a size-limited block, using exact shingles, not hashes."""
        text_idx, shingle_ids = self._exact_sets(texts)
        sizes = np.bincount(text_idx, minlength=len(texts))
        overlap = np.zeros((len(texts), len(texts)), np.int64)
        for incidence in _iter_incidence_blocks(text_idx, shingle_ids, len(texts)):
            overlap += (incidence @ incidence.T).astype(np.int64)
        threshold = Fraction(self.threshold).limit_denominator()
        return (overlap > 0) & (
            overlap * threshold.denominator
            >= (sizes[:, None] + sizes - overlap) * threshold.numerator
        )

    def parities(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count and a parity bitmap in which each shingle toggles one bit."""
        shingle_sets = self._hashed_sets(split_words(texts, lower=True))
        bit_indices = (
            (shingles >> np.uint64(64 - _PARITY_BITS)).astype(np.int64)
            for shingles in shingle_sets
        )
        bitmaps = [
            np.packbits(np.bincount(idx, minlength=1 << _PARITY_BITS) % 2).tobytes()
            for idx in bit_indices
        ]
        return struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            parity=pa.array(bitmaps, pa.binary()),
        )

    def may_link(self, sizes: np.ndarray, parities: pa.Array) -> np.ndarray:
        """Return a candidate pair mask covering ``links``, with few false positives except for very long texts.

        The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference
        (Sandes, Teodoro and Melo, "Bitmap filter", 2020), so this filter has no false negatives.
        """
        bitmaps = flatten_bytes(parities)[0].reshape(len(sizes), -1)
        tolerance = np.ceil(sizes * (1 - self.threshold) / (1 + self.threshold)).astype(
            np.float32
        )
        is_candidate = np.empty((len(sizes), len(sizes)), bool)
        chunks = [
            slice(start, start + _BITMAPS_AT_ONCE)
            for start in range(0, len(sizes), _BITMAPS_AT_ONCE)
        ]
        for rows, columns in combinations_with_replacement(chunks, 2):
            tile = (
                _hamming_distances(bitmaps[rows], bitmaps[columns])
                <= tolerance[rows, None] + tolerance[columns]
            )
            is_candidate[rows, columns], is_candidate[columns, rows] = tile, tile.T
        return is_candidate

    def _hashed_sets(self, words: Words) -> list[np.ndarray]:
        values, starts, counts = self._shingles(words, words.hashes())
        hashes = window_hashes(values, self.shingle_words)[starts]
        return [
            distinct(hashes[start:end])
            for start, end in pairwise(sizes_to_offsets(counts).tolist())
        ]

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word values zero-padded after each text, shingle offsets into them and shingle counts per text."""
        padding = self.shingle_words - 1
        lengths = words.per_text
        counts = np.maximum(lengths - padding, lengths > 0)
        starts = concat_ranges(
            words.bounds[:-1] + padding * np.arange(len(lengths)), counts
        )
        return (
            np.insert(values, np.repeat(words.bounds[1:], padding), 0),
            starts,
            counts,
        )

    def _exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, shingle ID) pairs, sorted by shingle ID."""
        words = split_words(texts, lower=True)
        codes, starts, counts = self._shingles(words, words.codes() + 1)
        shingle_ids = codes[starts].astype(np.int64)
        for offset in range(1, self.shingle_words):
            shingle_ids = (
                pc.dictionary_encode((shingle_ids << 32) + codes[starts + offset])
                .indices.to_numpy()
                .astype(np.int64)
            )
        shingle_ids, text_idx = np.divmod(
            distinct(shingle_ids * len(texts) + sizes_to_run_ids(counts)), len(texts)
        )
        return text_idx, shingle_ids


def _hamming_distances(bitmaps: np.ndarray, other_bitmaps: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the rows of two packed bitmap arrays."""
    signs, other_signs = (
        _SIGNS_OF_BYTE.take(arr, axis=0).reshape(len(arr), -1)
        for arr in (bitmaps, other_bitmaps)
    )
    return (signs.shape[1] - signs @ other_signs.T) / 2


def _iter_incidence_blocks(
    text: np.ndarray, shingle_ids: np.ndarray, texts: int
) -> Iterator[np.ndarray]:
    """Yield size-limited blocks of the text-by-shingle incidence matrix, omitting shingles unique to one text."""
    is_shared = np.bincount(shingle_ids) > 1
    text = text[is_shared[shingle_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    n_cols = int(is_shared.sum())
    block_width = max(1, _MATRIX_CELLS // texts)
    for start in range(0, n_cols, block_width):
        block_slice = slice(*np.searchsorted(col_idx, [start, start + block_width]))
        incidence = np.zeros((texts, min(block_width, n_cols - start)), np.float32)
        incidence[text[block_slice], col_idx[block_slice] - start] = 1
        yield incidence


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
