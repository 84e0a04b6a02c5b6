"""Block-max WAND (Ding and Suel, SIGIR 2011) with a fixed threshold, vectorised over a batch of queries.

Each query has one cursor per term. Each step finds the pivot, the first item at which the sum of the terms'
maximum impacts reaches the threshold, checks it against the block-max upper bound, and then either scores the
item or skips the blocks. All queries advance in lockstep using array operations.
"""

import numpy as np

from tillcast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
)

_SCORE_TOLERANCE = 1e-6


class BlockMaxIndex:
    """Posting lists keyed by term id and sorted by item, with the maximum impact of each list and block."""

    def __init__(
        self,
        term: np.ndarray,
        item: np.ndarray,
        impact: np.ndarray,
        block_size: int = 16,
    ):
        n_terms = term.max(initial=-1) + 1
        self._end = item.max(initial=-1) + 1
        # Every list ends with a sentinel posting for item ``_end``, where an exhausted cursor stops.
        keys = np.concatenate(
            [self._key(term, item), self._key(np.arange(n_terms), self._end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impact = np.concatenate([impact, np.zeros(n_terms)])[order]
        self._item = self._keys % (self._end + 1)

        lengths = np.bincount(term, minlength=n_terms) + 1
        self._list_start = sizes_to_offsets(lengths)[:-1]
        self._list_max = np.maximum.reduceat(self._impact, self._list_start)
        block_start = np.flatnonzero(concat_ranges(0, lengths) % block_size == 0)
        self._block_max = np.maximum.reduceat(self._impact, block_start)
        self._block_last = self._keys[np.append(block_start, len(keys))[1:] - 1]

    def _key(self, term: np.ndarray, item: np.ndarray | int) -> np.ndarray:
        return term * (self._end + 1) + item

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, item, score) that reaches ``threshold``, given distinct (query id, term id) pairs."""
        results = []
        min_score = threshold - _SCORE_TOLERANCE
        item = self._item[self._list_start[term]]
        while True:
            query, term, item, pivot = self._pivots(query, term, item, min_score)
            if not len(query):
                return results
            query_starts = find_run_starts(query)
            query_idx = sizes_to_run_ids(np.diff(query_starts, append=len(query)))
            up_to_pivot = item <= pivot

            block = np.searchsorted(self._block_last, self._key(term, pivot))
            is_candidate = (
                np.add.reduceat(self._block_max[block] * up_to_pivot, query_starts)
                >= min_score
            )
            to_score = np.flatnonzero(up_to_pivot & is_candidate[query_idx])
            posting = np.searchsorted(
                self._keys, self._key(term[to_score], pivot[to_score])
            )
            impacts = self._impact[posting] * (self._item[posting] == pivot[to_score])
            scores = np.bincount(query_idx[to_score], impacts, len(query_starts))
            hits = query_starts[scores >= min_score]
            results += zip(
                query[hits].tolist(),
                pivot[hits].tolist(),
                scores[scores >= min_score].tolist(),
            )

            block_end = np.minimum(
                self._block_last[block] % (self._end + 1) + 1, self._end
            )
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, block_end, item), query_starts
            )
            target = np.where(is_candidate, pivot[query_starts] + 1, skip_to)[query_idx]
            item[up_to_pivot] = self._item[
                np.searchsorted(
                    self._keys, self._key(term[up_to_pivot], target[up_to_pivot])
                )
            ]

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, item: np.ndarray, min_score: float
    ) -> list[np.ndarray]:
        """Return the active cursors and the pivot item of each query that can still reach the threshold."""
        order = np.argsort(self._key(query, item))
        query, term, item = query[order], term[order], item[order]
        query_starts = find_run_starts(query)
        sizes = np.diff(query_starts, append=len(query))
        max_impact = self._list_max[term]
        cumulative_impact = np.cumsum(max_impact)
        upper_bound = cumulative_impact - np.repeat(
            (cumulative_impact - max_impact)[query_starts], sizes
        )
        pivot = np.repeat(
            np.minimum.reduceat(
                np.where(upper_bound >= min_score, item, self._end), query_starts
            ),
            sizes,
        )
        is_active = (pivot < self._end) & (item < self._end)
        return [column[is_active] for column in (query, term, item, pivot)]
