"""Task-local MinHash operations: shingling, signature computation and pairwise comparison within bounded blocks."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from trackyard.errors import InputError
from trackyard.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_hash,
)
from trackyard.llm.structures import odd_sketch
from trackyard.llm.words import WHITESPACE_SPLIT_TABLE, hash_strings, split_words

_SHINGLES_PER_BATCH = 1 << 16
_MAX_MISS_RATE = 0.001


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``percent``.

    A candidate pair must match on all samples in one LSH band, and its sketch distance must be at most ``deviations``
    standard deviations above the distance expected at the threshold. With the defaults, the false negative rate is
    about 1 in 100,000 at the threshold and negligible above 85% similarity.

    The last three settings do not affect results. ``block_sets`` and ``block_shingles`` cap block size, and thus task
    memory. A bucket with more than ``tiled_blocks`` blocks of unconnected sets is pruned before comparing its blocks.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 50
    band_samples: int = 7
    sketch_words: int = 16
    deviations: float = 5
    block_sets: int = 1024
    block_shingles: int = 1_000_000
    tiled_blocks: int = 4

    def __post_init__(self):
        if self.band_miss_rate > _MAX_MISS_RATE:
            raise InputError(
                f"These bands would miss {self.band_miss_rate:.1%} of the pairs at {self.percent}%."
            )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def most_odd_bits(self) -> int:
        return odd_sketch.most_odd_bits(
            self.percent / 100, self.samples, self.sketch_words, self.deviations
        )

    @property
    def band_miss_rate(self) -> float:
        """The probability that a pair exactly at the similarity threshold matches in no LSH band."""
        return (1 - (self.percent / 100) ** self.band_samples) ** self.bands


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes per text, with offsets. A shorter text forms a single shingle."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    vocabulary, word_ids = words.numbered()
    word_hashes = np.pad(hash_strings(vocabulary)[word_ids], (0, shingle_words))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
    widths = np.repeat(widths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        hashes = np.where(
            position < widths,
            splitmix64_hash(hashes + word_hashes[starts + position]),
            hashes,
        )

    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def shingle_lists(texts: pa.Array, settings: MinHashSettings) -> list[pa.ListArray]:
    """Return each text's full shingle set as a single list column."""
    hashes, offsets = shingle_sets(texts, settings.shingle_words)
    return [as_lists(np.diff(offsets), hashes.view(np.int64))]


def signatures(texts: pa.Array, settings: MinHashSettings) -> list:
    """Return each text's shingle set size, 128-bit set digest, LSH bucket per band and odd sketch."""
    hashes, offsets = shingle_sets(texts, settings.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in itertools.pairwise(offsets.tolist())
    ]
    samples = min_hashes(hashes, offsets, settings.samples)
    buckets = np.arange(settings.bands, dtype=np.uint64) << 32
    for sample in np.split(samples, settings.band_samples, axis=1):
        buckets = splitmix64_hash(buckets + sample)
    matrices = buckets, odd_sketch.fold(samples, settings.sketch_words)
    list_cols = (
        as_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel().view(np.int64))
        for matrix in matrices
    )
    return [np.diff(offsets), digests, *list_cols]


def min_hashes(hashes: np.ndarray, offsets: np.ndarray, num_samples: int) -> np.ndarray:
    """Return each set's minimum hash per permutation. Multiplying by an odd number permutes the odd 32-bit integers."""
    multipliers = splitmix64_hash(np.arange(1, num_samples + 1)).astype(np.uint32) | 1
    minima = np.full((num_samples, len(offsets) - 1), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        values = hashes[start : start + _SHINGLES_PER_BATCH].astype(np.uint32) | 1
        batch_offsets = np.clip(offsets - start, 0, len(values))
        set_ids = np.flatnonzero(np.diff(batch_offsets))
        batch_minima = [
            np.minimum.reduceat(values * multiplier, batch_offsets[set_ids])
            for multiplier in multipliers
        ]
        minima[:, set_ids] = np.minimum(minima[:, set_ids], batch_minima)
    return minima.T


def find_candidate_pairs(
    left: pa.StructArray, right: pa.StructArray, settings: MinHashSettings
) -> np.ndarray:
    """Return a mask of left/right pairs in different groups that pass the ``n_shingles`` and ``sketch`` filters."""
    sides = [
        [side.field(name).to_numpy() for name in ("group", "n_shingles")]
        for side in (left, right)
    ]
    (left_groups, left_sizes), (right_groups, right_sizes) = sides
    sketches = (
        side.field("sketch").flatten().to_numpy().view(np.uint64)
        for side in (left, right)
    )
    distances = odd_sketch.pairwise_hamming(
        *(sketch.reshape(-1, settings.sketch_words) for sketch in sketches)
    )
    return (
        (distances <= settings.most_odd_bits)
        & (left_groups[:, None] != right_groups)
        & (100 * left_sizes[:, None] >= settings.percent * right_sizes)
        & (100 * right_sizes >= settings.percent * left_sizes[:, None])
    )


def verify_candidate_pairs(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    candidate_mask: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield edges between ``groups`` that give the same connected components as all matching candidate pairs.

    Jaccard similarity is computed exactly on the full sets. Pairs already connected by earlier edges are skipped.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    groups = groups.copy()
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(candidate_mask[i, :i] & (groups[:i] != groups[i]))
        if not len(candidates):
            continue
        current_set = shingle_ids[offsets[i] : offsets[i + 1]]
        in_current_set[current_set] = True
        is_shared = in_current_set[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_set[current_set] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for group in np.unique(
            groups[
                candidates[
                    100 * overlap >= percent * (sizes[i] + sizes[candidates] - overlap)
                ]
            ]
        ):
            yield int(group), int(groups[i])
            groups[groups == group] = groups[i]
