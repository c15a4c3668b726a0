"""An FM-index (Ferragina and Manzini, 2000) over a sequence of integer symbols."""

from __future__ import annotations

import itertools

import numpy as np

from trackyard.llm.structures.bits import BitVector

NO_SYMBOL = -1
_SAMPLE_STEP = 16


class WaveletTree:
    """A wavelet tree stored level by level, with one bit vector for each bit of the symbols.

    Each level stably sorts the sequence by one more bit. Applying rank queries through all levels therefore maps a
    position to the number of smaller symbols plus the number of equal symbols before it. This is the LF-mapping
    used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[BitVector, int]] = []
        for bit in range(max(1, int(symbols.max()).bit_length())):
            is_set = symbols & (1 << bit) != 0
            zero_bit_symbols = symbols.compress(~is_set)
            self.levels.append((BitVector.of(is_set), len(zero_bit_symbols)))
            symbols = np.concatenate([zero_bit_symbols, symbols.compress(is_set)])

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the stable-sort indices of ``symbols`` at ``positions``, using the stored symbols by default."""
        for bit, (bit_vector, num_zeros) in enumerate(self.levels):
            ones_before = bit_vector.rank(positions)
            is_set = (
                bit_vector.get(positions) if symbols is None else symbols >> bit & 1
            )
            positions = np.where(
                is_set, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """Stores the Burrows-Wheeler transform of positive symbols in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % _SAMPLE_STEP == 0
        self.size = len(terminated)
        self.transform = WaveletTree(terminated[suffixes - 1])
        self.sampled = BitVector.of(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the occurrence count of each pattern, using backward search.

        Each pattern is a row of symbols that occur in the sequence, right-padded with ``NO_SYMBOL``.
        """
        bounds = np.tile([[0], [self.size]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols != NO_SYMBOL))
            bounds[:, active] = self.transform.sorted_places(
                bounds.take(active, axis=1), symbols[active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the sequence position of each suffix array row by stepping back to the nearest sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in itertools.count():
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            if is_sampled.all():
                return positions
            pending = pending[~is_sampled]
            rows = self.transform.sorted_places(rows[~is_sampled])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The input must end in a unique 0 sentinel."""
    size = len(symbols)
    bit_width = max(1, int(symbols.max()).bit_length())
    prefix_length = min(size, 63 // bit_width)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: size - offset] |= symbols[offset:]

    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied[key_order]]
        keys = keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_boundary[:-1]
        )
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[unresolved]
        suffixes = suffixes[unresolved]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
