"""NumPy helpers that operators apply to a single batch or bucket within a task."""

from collections.abc import Callable

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix integers into 64-bit hashes. Distinct values never collide."""
    hashes = values.astype(np.uint64)
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= factor
    return hashes ^ (hashes >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand consecutive run lengths to the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == values, positions, -1)


class HashSet:
    """A sorted set of 64-bit ``hashes`` with a high-bit prefilter that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = distinct(hashes)
        bits = len(self.hashes).bit_length() + 4
        self._shift = np.uint64(64 - bits)
        self._maybe = np.zeros(1 << bits, bool)
        self._maybe[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes``, both in the input and in the set."""
        candidates = np.flatnonzero(
            self._maybe.take((hashes >> self._shift).view(np.int64))
        )
        positions = find_in_sorted(self.hashes, hashes[candidates])
        return candidates[positions >= 0], positions[positions >= 0]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [ends[:-1][has_gap], ends[-1:]]
    )


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` integers. The high bits are better mixed."""
    factors = mix64(np.arange(1, 65) + 64 * seed) | np.uint64(3)
    hashes = _reduce_windows(
        values.astype(np.uint64),
        width,
        lambda left, right, level: left * factors[level] + right,
    )
    return hashes * factors[-1]


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce all sliding windows in about log2(width) passes, each combining two shorter windows."""
    current_width, level = 1, 0
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], level)
        current_width = current_width + step
        level = level + 1
    return values
