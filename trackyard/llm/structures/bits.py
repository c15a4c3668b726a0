"""A bit vector with rank and select support, used as a building block for the other structures."""

from typing import NamedTuple, Self

import numpy as np

_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = _EACH_BYTE << 7
# Lookup table of set-bit positions for each byte value, least significant first.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


class BitVector(NamedTuple):
    """Fewer than 2^32 bits packed into 64-bit words, with a per-word rank index. Positions must be 64-bit integers."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        packed = np.packbits(bits, bitorder="little")
        words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            np.uint64
        )
        popcounts = np.bitwise_count(words)
        return cls(words, np.cumsum(popcounts, dtype=np.uint32) - popcounts)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        lower_bits = (
            self.words[word_indices]
            & (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        )
        return self.ones_before[word_indices].astype(np.int64) + np.bitwise_count(
            lower_bits
        )

    def select_ones(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each 0-based rank."""
        word_indices = (
            np.searchsorted(self.ones_before, ranks.astype(np.uint32), side="right") - 1
        )
        return (word_indices << 6) + _select_in_words(
            self.words[word_indices], ranks - self.ones_before[word_indices]
        )

    def select_zeros(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the zero bit with each 0-based rank."""
        zeros_before = 64 * np.arange(len(self.words)) - self.ones_before
        word_indices = np.searchsorted(zeros_before, ranks, side="right") - 1
        return (word_indices << 6) + _select_in_words(
            ~self.words[word_indices], ranks - zeros_before[word_indices]
        )


def _select_in_words(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Run broadword select (Vigna, 2008): compare all eight prefix sums to find the byte, then look up the bit."""
    ranks = ranks.view(np.uint64)
    prefix_sums = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _EACH_BYTE
    shift = (
        np.bitwise_count(((ranks * _EACH_BYTE | _TOP_BITS) - prefix_sums) & _TOP_BITS)
        << 3
    )
    lookup_indices = (words >> shift & 0xFF) << 3 | ranks - (
        prefix_sums << 8 >> shift & 0xFF
    )
    return shift + _SET_BITS[lookup_indices.view(np.int64)]
