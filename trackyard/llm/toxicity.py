"""A toxicity filter: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The optimizer follows McMahan et al. (2013). Per-coordinate learning rates let the weight of a rare slur adapt quickly
while those of common words converge. L1 regularization keeps the model sparse and small enough to broadcast.
Features are scaled by their log-count ratio (Wang and Manning, 2012), so a few dozen toxic examples are enough.

Each text is scored over sliding windows of two adjacent word blocks, and its score is the maximum window score.
Training uses only the top-scoring window. As a result, surrounding clean text cannot dilute a toxic passage, and the
top-scoring window of a long clean text serves as a hard negative.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackyard.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    splitmix64_hash,
    sigmoid,
)
from trackyard.llm.batches import add_columns, slice_batches
from trackyard.llm.training import balanced_sample, fit_in_one_task
from trackyard.llm.words import ALPHANUMERIC_TABLE, Words, hash_strings, split_words

# Word prefixes of these lengths are also features, so inflections of the same stem share weights.
_STEM_LENGTHS = (4, 5, 6)
# Word offsets relative to the first word of an n-gram: bigrams, trigrams, and skip-grams that skip one or two words.
_GRAM_SHAPES = ((1,), (1, 2), (2,), (3,))
_BLOCK_WORDS = 128
# Cap each feature's count per block so that one repeated word cannot dominate the score.
_MAX_REPEATS = 3
_BIAS_VALUE = 4.0
_SLICE_BYTES = 256 << 10
# Count features one hash range at a time to avoid holding a second copy of all of them.
_HASH_RANGES = np.arange(1, 32, dtype=np.uint32) << 27


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` limit the labelled sample and thus the model size."""

    max_rows: int = 6_000
    max_bytes: int = 16 << 20
    min_documents: int = 3
    prior_sightings: float = 2.0
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 15.0
    l2: float = 1.0
    updates: int = 20_000


class ToxicityModel(NamedTuple):
    """A sparse linear model: 32-bit feature hashes, their nonzero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id`` and ``label``: 1 for toxic, 0 for clean) with balanced class weights.

    Null labels are ignored. If either class has no examples, the model scores every text 0.5.
    """
    sample_df = balanced_sample(docs, labels, settings.max_rows)
    return ToxicityModel(
        *fit_in_one_task(
            sample_df, functools.partial(_fit, settings), settings.max_bytes
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``score``, the maximum toxicity probability over all windows of each text, in a single scan.

    A null or empty text is scored from the intercept alone. Identical texts get the same score, duplicate rows are
    preserved, empty input gives empty output, and an existing ``score`` column is replaced.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_transform():
        features, weights, intercept = model_broadcast.value
        feature_index = pd.Index(features)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            offsets, block_ids, feature_ids = _find_feature_occurrences(
                texts, feature_index
            )
            window_scores = _window_sums(
                np.bincount(block_ids, weights[feature_ids], offsets[-1]), offsets
            )
            return [
                sigmoid(intercept + np.maximum.reduceat(window_scores, offsets[:-1]))
            ]

        return score_batch

    return add_columns(
        docs, ["text"], make_transform, "score double", keep, 4 * _SLICE_BYTES
    )


def _hash_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the starting word position and the hash of every occurrence."""
    vocabulary, word_ids = words.numbered()
    vocabulary, rows = pc.utf8_lower(vocabulary), lengths_to_row_indices(words.counts)
    word_hashes = hash_strings(vocabulary)
    stem_hashes = (
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, length), length)
        for length in _STEM_LENGTHS
    )
    for hashes in (word_hashes, *stem_hashes):
        yield np.arange(len(word_ids)), hashes.astype(np.uint32)[word_ids]

    word_hashes = word_hashes[word_ids]
    for salt, shape in enumerate(_GRAM_SHAPES):
        starts = np.flatnonzero(rows[: -shape[-1]] == rows[shape[-1] :])
        ngram_hashes = word_hashes[starts] + salt
        for distance in shape:
            ngram_hashes = (
                splitmix64_hash(ngram_hashes) + word_hashes[starts + distance]
            )
        yield starts, ngram_hashes.astype(np.uint32)


def _find_feature_occurrences(
    texts: pa.Array, feature_index: pd.Index, block_words: int = _BLOCK_WORDS
) -> tuple[np.ndarray, ...]:
    """Return each text's block offset, and the block id and feature id of each ``feature_index`` match, in sorted order.

    Every text has at least one block, even if it has no words. An n-gram belongs to the block of its first word.
    """
    words = split_words(texts, ALPHANUMERIC_TABLE)
    offsets = lengths_to_offsets(np.maximum(1, -(-words.counts // block_words)))
    word_block_ids = (
        concat_ranges(offsets[:-1] * block_words, words.counts) // block_words
    )
    keys = []
    for positions, hashes in _hash_features(words):
        feature_ids = feature_index.get_indexer(hashes)
        matched = np.flatnonzero(feature_ids >= 0)
        keys.append(word_block_ids[positions[matched]] << 32 | feature_ids[matched])
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = find_runs(keys)
    keys = np.repeat(keys[run_starts], np.minimum(counts, _MAX_REPEATS))
    return offsets, keys >> 32, keys.astype(np.int32)


def _window_sums(block_sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each block with the next one. A text's last block starts a window only if it is the text's only block."""
    next_sums = np.append(block_sums[1:], 0.0)
    next_sums[offsets[1:] - 1] = np.where(np.diff(offsets) > 1, -np.inf, 0)
    return block_sums + next_sums


def _select_frequent_features(sample: pa.RecordBatch, min_documents: int) -> np.ndarray:
    """Return the feature hashes found in at least ``min_documents`` texts. Rarer features would only overfit."""
    hashes_by_batch = []
    for batch in slice_batches([sample], _SLICE_BYTES):
        words = split_words(batch["text"], ALPHANUMERIC_TABLE)
        rows, features = lengths_to_row_indices(words.counts), _hash_features(words)
        keys = np.sort(
            np.concatenate(
                [
                    hashes.astype(np.int64) << 31 | rows[positions]
                    for positions, hashes in features
                ]
            )
        )
        hashes = (keys[find_runs(keys)[0]] >> 31).astype(np.uint32)
        hashes_by_batch.append(np.split(hashes, hashes.searchsorted(_HASH_RANGES)))

    frequent_hashes = []
    for range_hashes in zip(*hashes_by_batch):
        hashes, doc_frequencies = np.unique(
            np.concatenate(range_hashes), return_counts=True
        )
        frequent_hashes.append(hashes[doc_frequencies >= min_documents])
    return np.concatenate(frequent_hashes)


def _select_discriminative_features(
    sample: pa.RecordBatch, settings: FtrlSettings
) -> tuple[pd.Index, np.ndarray]:
    """Return the features that are more frequent in toxic than in clean texts, with their squared log-count ratios.

    Each text is treated as a single block, and the prior shrinks the ratios of rare features towards 1.
    """
    frequent_features = pd.Index(
        _select_frequent_features(sample, settings.min_documents)
    )
    clean_counts, toxic_counts = counts_by_class = np.zeros(
        (2, len(frequent_features)), np.int32
    )
    for batch in slice_batches([sample], _SLICE_BYTES):
        _, rows, feature_ids = _find_feature_occurrences(
            batch["text"], frequent_features, block_words=2**40
        )
        np.add.at(
            counts_by_class, (batch["label"].to_numpy()[rows], feature_ids), np.int32(1)
        )
    expected_counts = clean_counts * (
        (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    )
    ratios = (toxic_counts + settings.prior_sightings) / (
        expected_counts + settings.prior_sightings
    )
    return frequent_features[ratios > 1], np.log(ratios[ratios > 1]) ** 2


def _fit(settings: FtrlSettings, sample: pa.RecordBatch) -> ToxicityModel:
    labels = sample["label"].to_numpy()
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 0.0)

    feature_index, scales = _select_discriminative_features(sample, settings)
    examples = []
    for batch in slice_batches([sample], _SLICE_BYTES):
        offsets, block_ids, feature_ids = _find_feature_occurrences(
            batch["text"], feature_index
        )
        block_bounds = np.searchsorted(block_ids, np.arange(offsets[-1] + 1))
        for text_bounds in (
            block_bounds[first : last + 1]
            for first, last in itertools.pairwise(offsets)
        ):
            examples.append(
                (
                    feature_ids[text_bounds[0] : text_bounds[-1]],
                    text_bounds - text_bounds[0],
                )
            )

    optimizer = _FtrlProximal(np.append(scales, _BIAS_VALUE), settings)
    class_weights = len(labels) / (2 * class_sizes)
    rng = np.random.default_rng(0)
    for _ in range(math.ceil(settings.updates / len(labels))):
        for row in rng.permutation(len(labels)):
            window_features = np.append(
                _top_window_features(*examples[row], optimizer.effects),
                np.int32(len(feature_index)),
            )
            optimizer.learn(
                *np.unique(window_features, return_counts=True),
                labels[row],
                class_weights[labels[row]],
            )

    nonzero = np.flatnonzero(optimizer.effects[:-1])
    return ToxicityModel(
        feature_index.to_numpy()[nonzero],
        optimizer.effects[nonzero],
        float(optimizer.effects[-1]),
    )


def _top_window_features(
    feature_ids: np.ndarray, block_bounds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the feature ids of a text's top-scoring window (the first on ties). ``block_bounds`` delimits its blocks."""
    if len(block_bounds) <= 3:
        return feature_ids
    block_sums = np.bincount(
        lengths_to_row_indices(np.diff(block_bounds)),
        weights[feature_ids],
        len(block_bounds) - 1,
    )
    start_block = np.argmax(block_sums[:-1] + block_sums[1:])
    return feature_ids[block_bounds[start_block] : block_bounds[start_block + 2]]


class _FtrlProximal:
    """FTRL-proximal optimizer. Computes weights in closed form from the paper's z (``pulls``) and n (``squares``) sums.

    ``values`` holds each feature's scale. ``effects`` holds scale times weight, which each occurrence adds to the logit.
    Only the bias, which is stored last, may be negative, so clean words cannot offset a toxic one.
    """

    def __init__(self, scales: np.ndarray, settings: FtrlSettings):
        self.values, self.settings = scales, settings
        self.pulls, self.squares, self.effects = np.zeros((3, len(scales)))

    def learn(
        self,
        feature_ids: np.ndarray,
        counts: np.ndarray,
        label: int,
        sample_weight: float,
    ) -> None:
        settings = self.settings
        scales = self.values[feature_ids]
        scaled_weights = self.effects[feature_ids]
        gradient = (
            sample_weight
            * (sigmoid((scaled_weights * counts).sum()) - label)
            * scales
            * counts
        )
        n_old = self.squares[feature_ids]
        n_new = n_old + gradient**2
        z = (
            self.pulls[feature_ids]
            + gradient
            - (np.sqrt(n_new) - np.sqrt(n_old))
            / settings.alpha
            * scaled_weights
            / scales
        )
        denominator = (settings.beta + np.sqrt(n_new)) / settings.alpha + settings.l2
        self.pulls[feature_ids], self.squares[feature_ids] = z, n_new
        weights = (z.clip(-settings.l1, settings.l1) - z) / denominator
        weights[:-1] = np.maximum(weights[:-1], 0)
        self.effects[feature_ids] = scales * weights
