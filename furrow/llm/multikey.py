"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised over all active partitions."""

import numpy as np

from furrow.llm.arrays import counts_to_offsets


def sort_ranks(strings: np.ndarray, groups: np.ndarray | None = None) -> np.ndarray:
    """Rank each row of a byte matrix by the number of rows that sort before it. Ties share a rank.

    If given, `groups` is the primary sort key. Use dense ids, as memory grows with the largest id.
    Each iteration splits every active partition three ways around a random eight-byte pivot. Only
    rows equal to the pivot advance to their next eight bytes, so rows are read only as needed.
    """
    words = _pack_uint64(strings)
    ranks = np.zeros(len(words), np.int64)
    rows = np.random.default_rng(0).permutation(len(words))
    partition_ids = np.zeros(len(rows), np.int64) if groups is None else groups[rows]
    starts = counts_to_offsets(np.bincount(partition_ids))[:-1]
    depths = np.zeros(len(starts), np.int64)
    keys = words[rows, 0].astype(np.uint64)
    while len(rows):
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = keys
        row_pivots = pivots[partition_ids]
        child_ids = 3 * partition_ids + (keys >= row_pivots) + (keys > row_pivots)
        sizes = np.bincount(child_ids, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        depths = np.repeat(depths, 3)
        starts[1::3] += sizes[::3]
        starts[2::3] += sizes[::3] + sizes[1::3]
        depths[1::3] += 1

        is_active_partition = (sizes > 1) & (depths < words.shape[1])
        is_active_row = is_active_partition[child_ids]
        finished_idx = np.flatnonzero(~is_active_row)
        ranks[rows[finished_idx]] = starts[child_ids[finished_idx]]
        advance_idx = np.flatnonzero(is_active_row & (keys == row_pivots))
        keys[advance_idx] = words[rows[advance_idx], depths[child_ids[advance_idx]]]

        rows = rows[is_active_row]
        keys = keys[is_active_row]
        partition_ids = (np.cumsum(is_active_partition) - 1)[child_ids[is_active_row]]
        starts = starts[is_active_partition]
        depths = depths[is_active_partition]
    return ranks


def _pack_uint64(strings: np.ndarray) -> np.ndarray:
    """Pack each row of bytes into big-endian 64-bit integers, preserving sort order."""
    return np.pad(strings, [(0, 0), (0, -strings.shape[1] % 8)]).view(">u8")
