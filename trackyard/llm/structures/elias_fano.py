"""Elias-Fano encoding of sorted integers, and trie levels built on it (Pibiri and Venturini, 2017)."""

from typing import NamedTuple, Self

import numpy as np

from trackyard.llm.arrays import lengths_to_offsets, find_runs
from trackyard.llm.structures.bits import BitVector

MISSING = -1
_SEARCHES_PER_BATCH = 1 << 15


class BitPackedArray(NamedTuple):
    """A bit-packed array storing the low ``width`` bits (at most 56) of each 64-bit integer."""

    content: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> Self:
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        return cls(
            np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)),
            width,
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            len(self.content) - 7, np.int64, self.content, strides=(1,)
        )
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


class EliasFano(NamedTuple):
    """A non-decreasing integer sequence, with the low bits bit-packed and the high bits stored as unary-coded gaps."""

    high: BitVector
    low: BitPackedArray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-empty array of 64-bit integers, all below 2^56."""
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        high = np.zeros(len(values) + (int(values[-1]) >> width) + 2, bool)
        high[(values >> width) + np.arange(1, len(values) + 1)] = True
        return cls(BitVector.of(high), BitPackedArray.of(values, width))

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.high.select_ones(indices) - indices - 1
        ) << self.low.width | self.low.at(indices)

    def find(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each value's index in ``[start, end)``, or ``MISSING``. Values must not exceed the last stored value.

        This is a successor search: two selects give the index range that shares the value's high bits, and binary
        search finds the first entry whose low bits are not smaller.
        """
        buckets = values >> self.low.width
        targets = values & (1 << self.low.width) - 1
        starts = np.maximum(starts, self.high.select_zeros(buckets) - buckets)
        ends = np.minimum(ends, self.high.select_zeros(buckets + 1) - buckets - 1)
        indices = np.full(len(values), MISSING)
        pending = np.arange(len(values))
        while len(active := np.flatnonzero(starts < ends)):
            pending = pending[active]
            starts = starts[active]
            ends = ends[active]
            targets = targets[active]
            midpoints = (starts + ends) >> 1
            mid_values = self.low.at(midpoints)
            matches = np.flatnonzero(mid_values == targets)
            indices[pending[matches]] = midpoints[matches]
            starts += (mid_values <= targets) * (midpoints + 1 - starts)
            ends -= (mid_values >= targets) * (ends - midpoints)
        return indices


class QuantisedLogProbs(NamedTuple):
    """Log probabilities quantised to non-positive integer steps, negated and packed at the minimum bit width."""

    depths: BitPackedArray

    @classmethod
    def of(cls, steps: np.ndarray) -> Self:
        return cls(BitPackedArray.of(-steps, int(-steps.min(initial=0)).bit_length()))

    def at(self, indices: np.ndarray) -> np.ndarray:
        return -self.depths.at(indices)


class TrieLevel(NamedTuple):
    """One trie level, holding the children of the previous level's nodes, each with a label and a quantised value.

    ``pointers`` gives each parent's range of children. Labels are offset by the last stored label of the previous
    range, so the whole level forms a single increasing sequence.
    """

    pointers: EliasFano
    labels: EliasFano
    values: QuantisedLogProbs

    @classmethod
    def of(
        cls,
        parents: np.ndarray,
        labels: np.ndarray,
        values: np.ndarray,
        num_parents: int,
    ) -> Self:
        """Build a level from distinct children, which must be sorted by parent and label."""
        gaps = np.diff(labels, prepend=0)
        first_children = find_runs(parents)[0]
        gaps[first_children] = labels[first_children] + 1
        pointers = lengths_to_offsets(np.bincount(parents, minlength=num_parents))
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(lengths_to_offsets(gaps)),
            QuantisedLogProbs.of(values),
        )

    def children(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child index and sibling rank for each parent and label, or ``MISSING`` if either is missing."""
        nodes, ranks = np.full((2, len(parents)), MISSING)
        valid = np.flatnonzero((parents != MISSING) & (labels != MISSING))
        width = int(labels.max(initial=0)).bit_length()
        pairs, pair_indices = np.unique(
            parents[valid] << width | labels[valid], return_inverse=True
        )
        results = np.empty((2, len(pairs)), np.int64)
        for batch_start in range(0, len(pairs), _SEARCHES_PER_BATCH):
            batch = slice(batch_start, batch_start + _SEARCHES_PER_BATCH)
            results[:, batch] = self._search(
                pairs[batch] >> width, pairs[batch] & (1 << width) - 1
            )
        nodes[valid], ranks[valid] = results[0][pair_indices], results[1][pair_indices]
        return nodes, ranks

    def _search(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_starts, sizes = find_runs(parents)
        starts = self.pointers.at(parents[run_starts])
        ends = self.pointers.at(parents[run_starts] + 1)
        bases = self.labels.at(starts)
        upper_bounds = self.labels.at(ends)
        targets = np.repeat(bases + 1, sizes) + labels
        starts = np.repeat(starts, sizes)
        ends = np.repeat(ends, sizes)
        in_range = np.flatnonzero(targets <= np.repeat(upper_bounds, sizes))
        nodes = np.full(len(labels), MISSING)
        indices = self.labels.find(
            targets[in_range], starts[in_range] + 1, ends[in_range] + 1
        )
        nodes[in_range] = np.maximum(indices - 1, MISSING)
        return nodes, np.maximum(nodes - starts, MISSING)
