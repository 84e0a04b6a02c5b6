"""Vectorised word splitting for batches of texts, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from tillcast.llm.batches import binary_array, flatten_bytes

SPACE = ord(" ")
WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in a flat byte buffer, each followed by one space.

    Word ``i`` starts at byte ``starts[i]`` of ``data``, and text ``t`` starts at word ``bounds[t]``.
    The two offset arrays end with the total byte count and the total word count respectively.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array, including their trailing spaces."""
        return binary_array(self.data, self.starts)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. The codes are only comparable within this batch."""
        return pc.dictionary_encode(self.strings()).indices.to_numpy()

    def codes_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary`` (formatted like ``strings``), or -1 if it is missing."""
        return pc.fill_null(pc.index_in(self.strings(), vocabulary), -1).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_lane(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts]
                << (8 * (8 - np.minimum(sizes, 8))).astype(np.uint64)
            )

        starts = self.starts[:-1]
        sizes = np.diff(self.starts) - 1
        hashes = hash_lane(starts, sizes) + sizes.astype(np.uint64)
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra_lanes = (sizes[long_word_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, n_extra_lanes)
        word_idx = np.repeat(long_word_idx, n_extra_lanes)
        lane_hashes = mix64(
            hash_lane(starts[word_idx] + offsets, sizes[word_idx] - offsets)
            + offsets.astype(np.uint64)
        )
        hashes[long_word_idx] += np.add.reduceat(
            lane_hashes, sizes_to_offsets(n_extra_lanes)[:-1]
        )
        return hashes


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split texts on runs of ``separators``, which must include the space. ``lower`` lowercases A-Z only."""
    data, offsets = flatten_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    normalised = (
        np.insert(data, offsets[1:], SPACE)
        .tobytes()
        .translate(table.lower() if lower else table)
    )
    data = np.frombuffer(normalised, np.uint8)
    offsets = offsets + np.arange(len(offsets))

    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(data, starts, np.searchsorted(starts, offsets))
