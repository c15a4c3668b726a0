"""Merge path (Odeh et al., 2012): merge two sorted lists of token end offsets in independent, equal-size partitions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Overlaps(NamedTuple):
    """Overlapping token pairs in text order: the two token indices, the overlap in bytes, and the alignment group."""

    a: np.ndarray
    b: np.ndarray
    length: np.ndarray
    group: np.ndarray

    def closing(self) -> np.ndarray:
        """Return the index of each group's last overlap, where both tokens end at the same offset."""
        return np.flatnonzero(np.diff(self.group, append=-1))


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Binary search each diagonal ``d`` for how many of the first ``d`` merged offsets come from A. Ties go to A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        search_right = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[search_right]] = mid[search_right] + 1
        high[active[~search_right]] = mid[~search_right]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int) -> Overlaps:
    """Align two tokenizations of the same bytes. A group ends at each token boundary they share.

    Each partition runs ``partition_size`` merge steps from its own diagonal, so the merge is vectorized across
    partitions regardless of text boundaries. Group ids start at 0 in each partition and are then offset by the number
    of groups closed in earlier partitions. This gives a group a single id even if it spans several partitions.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), partition_size)
    a_index = split_diagonals(a_ends, b_ends, diagonals)
    b_index = diagonals - a_index
    # Pad A with empty tokens and B with one unbounded token, so a short final partition emits no extra overlaps.
    a_offsets = np.pad(np.insert(a_ends, 0, 0), (0, partition_size), "edge")
    b_offsets = np.pad(b_ends, 1)
    b_offsets[-1] = np.iinfo(b_offsets.dtype).max

    a_indices, lengths, groups = np.empty((3, partition_size, len(diagonals)), np.int32)
    prev_end = np.maximum(a_offsets[a_index], b_offsets[b_index])
    closed_groups = np.zeros(len(diagonals), np.int32)
    for step in range(partition_size):
        a_end = a_offsets[1:][a_index]
        b_end = b_offsets[1:][b_index]
        end = np.minimum(a_end, b_end)
        advance_a = a_end <= b_end
        a_indices[step], lengths[step], groups[step] = (
            a_index,
            end - prev_end,
            closed_groups,
        )
        closed_groups += (a_end == b_end) & (end > prev_end)
        prev_end = end
        a_index = a_index + advance_a
        b_index = b_index + ~advance_a

    groups += np.cumsum(closed_groups, dtype=np.int32) - closed_groups
    lengths = lengths.T.ravel()
    nonempty = np.flatnonzero(lengths)
    a_indices = a_indices.T.ravel()[nonempty]
    return Overlaps(
        a_indices,
        (nonempty - a_indices).astype(np.int32),
        lengths[nonempty],
        groups.T.ravel()[nonempty],
    )
