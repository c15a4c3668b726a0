"""Odd sketches (Mitzenmacher, Pagh and Pham, 2014): MinHash signatures compressed into parity bitmaps.

Each MinHash sample flips one bit. Samples shared by two sets cancel out in the XOR of their sketches, so the remaining
bits measure only the symmetric difference. This makes a small sketch accurate for highly similar sets.
"""

from __future__ import annotations

import math

import numpy as np

from trackyard.llm.arrays import splitmix64_hash


def fold(signatures: np.ndarray, num_words: int) -> np.ndarray:
    """Build a sketch of ``num_words`` 64-bit words for each row of 32-bit MinHash samples."""
    (num_rows, num_samples), num_bits = signatures.shape, 64 * num_words
    bits = (
        splitmix64_hash(np.arange(num_samples, dtype=np.uint64) << 32 | signatures)
        % num_bits
    )
    flips = np.bincount(
        (bits.astype(np.int64) + num_bits * np.arange(num_rows)[:, None]).ravel(),
        minlength=num_bits * num_rows,
    )
    return np.packbits(flips % 2 == 1).view(np.uint64).reshape(num_rows, num_words)


def pairwise_hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every pair of left and right sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def similarity(
    distance: np.ndarray | float, num_samples: int, num_words: int
) -> np.ndarray:
    """Estimate Jaccard similarity from a Hamming distance. Returns 0 once half the bits differ."""
    parity_bias = np.maximum(1 - distance / (32 * num_words), np.finfo(float).tiny)
    return np.maximum(1 + 16 * num_words / num_samples * np.log(parity_bias), 0)


def most_odd_bits(
    threshold: float, num_samples: int, num_words: int, num_stddevs: float
) -> int:
    """Return the Hamming distance cutoff: the mean at similarity ``threshold`` plus ``num_stddevs`` standard deviations.

    The variance accounts for both the number of differing samples and their collisions on the same bit.
    """
    num_bits = 64 * num_words
    expected_flips = 2 * num_samples * (1 - threshold)
    decay = math.exp(-2 * expected_flips / num_bits)
    sampling_variance = 4 * num_samples * threshold * (1 - threshold) * decay**2
    collision_variance = (
        num_bits / 4 * (1 - decay**2 * (1 + 4 * expected_flips / num_bits))
    )
    return math.ceil(
        num_bits / 2 * (1 - decay)
        + num_stddevs * math.sqrt(sampling_variance + collision_variance)
    )
