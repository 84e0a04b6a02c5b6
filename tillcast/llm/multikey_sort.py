"""Multikey quicksort (Bentley and Sedgewick, SODA 1997) of the strings in one bucket.

Each group of strings is three-way partitioned on the pivot's next eight bytes, and only the equal partition
advances to the following eight. Each step is vectorised across all groups that are still unsorted.
"""

import numpy as np

from tillcast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
)


def multikey_sort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix in ascending order."""
    keys = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(
        ">u8"
    )
    order = np.arange(len(rows))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(rows)])
    depths = np.array([0])
    while (active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[active]
        sizes = sizes[active]
        depths = depths[active]
        positions = concat_ranges(starts, sizes)
        group_ids = sizes_to_run_ids(sizes)
        key = keys[order[positions], depths[group_ids]].astype(np.uint64)
        pivot = key[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (key >= pivot) + (key > pivot)

        sort_idx = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            order[positions[sort_idx]],
            partition_ids[sort_idx],
        )
        run_starts = find_run_starts(partition_ids)
        parent, side = np.divmod(partition_ids[run_starts], 3)
        starts = positions[run_starts]
        sizes = np.diff(run_starts, append=len(partition_ids))
        depths = depths[parent] + (side == 1)
    return order


def common_prefix_lengths(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length in bytes with the matching row of ``other_rows``, or with a single row."""
    return np.pad(rows != other_rows, ((0, 0), (0, 1)), constant_values=True).argmax(
        axis=1
    )


def sort_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and each sorted row's longest common prefix (LCP) length with the previous row."""
    order = multikey_sort(rows)
    sorted_rows = rows[order]
    return order, np.concatenate(
        [[0], common_prefix_lengths(sorted_rows[1:], sorted_rows[:-1])]
    )
