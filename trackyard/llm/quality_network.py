"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into chunks that overlap by ``filter_width - 1`` bytes, so every window belongs to exactly one
chunk. Filter activations are max-pooled per chunk. Their mean and maximum across chunks, along with the text length,
feed one hidden layer that produces a probability. Narrow filters cannot detect repetition, so a byte that starts a
repeat of a recent sequence is replaced with a dedicated symbol.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackyard.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    sigmoid,
)
from trackyard.llm.batches import add_columns
from trackyard.llm.training import Adam, balanced_sample, fit_in_one_task

CHUNK_WINDOWS = 256
_ECHO, _PADDING = 256, 257
_REPEAT_LOOKBACK = 32
_CHUNKS_PER_BATCH = 16


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters. ``max_rows`` and ``max_bytes`` limit the size of the labelled sample."""

    max_rows: int = 3_000
    max_bytes: int = 8 << 20
    filters: int = 32
    filter_width: int = 4
    hidden_units: int = 16
    steps: int = 600
    texts_per_step: int = 16
    rate: float = 0.01


class QualityNetwork(NamedTuple):
    """Network weights. ``filters[offset, byte]`` holds each filter's weight for that byte at that window offset."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit_quality_network(
    docs: DataFrame, labels: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> QualityNetwork:
    """Train the network on full texts using ``labels`` (``doc_id``, and ``label`` 1 for good or 0 for bad).

    Classes are weighted equally and null labels are ignored. If either class has no examples, the network
    scores every text 0.5.
    """
    sample = balanced_sample(docs, labels, settings.max_rows)
    return QualityNetwork(
        *fit_in_one_task(sample, functools.partial(_fit, settings), settings.max_bytes)
    )


def score_quality(
    docs: DataFrame, network: QualityNetwork, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, in a single scan.

    Null and empty texts are scored as one chunk of padding. Identical texts get identical scores, duplicate rows
    are preserved, empty input yields empty output, and an existing ``score`` column is replaced.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(network))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [predict(QualityNetwork(*broadcast_weights.value), texts)]

    return add_columns(docs, ["text"], lambda: score_batch, "score double", keep)


class _Chunks:
    """A batch of texts split into chunks, with each chunk's start offset and source text index."""

    def __init__(self, texts: pa.Array, filter_width: int):
        content, offsets = get_bytes_and_offsets(texts)
        self.symbols = np.append(content.astype(np.int16), np.int16(_PADDING))
        self.symbols[_find_repeats(content, offsets)] = _ECHO
        self.lengths = np.diff(offsets)
        self.counts = np.maximum(1, -(-self.lengths // CHUNK_WINDOWS))
        self.texts, self.firsts = (
            lengths_to_row_indices(self.counts),
            lengths_to_offsets(self.counts)[:-1],
        )
        self.begins = offsets[self.texts] + CHUNK_WINDOWS * concat_ranges(
            np.zeros_like(self.counts), self.counts
        )
        self.ends = offsets[self.texts + 1]
        chunk_lengths = (self.ends - self.begins).clip(1, CHUNK_WINDOWS)
        self.shares = (chunk_lengths / np.maximum(1, self.lengths)[self.texts])[:, None]
        self.span = np.arange(CHUNK_WINDOWS + filter_width - 1)[:, None]

    def blocks(self):
        """Yield batches with one chunk per column, small enough for their activations to fit in the CPU cache."""
        for start in range(0, len(self.begins), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            positions = self.begins[batch_slice] + self.span
            yield self.symbols[
                np.where(positions < self.ends[batch_slice], positions, -1)
            ].astype(np.intp)


def _find_repeats(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start positions of byte 8-grams already seen in the same text within the lookback window."""
    padded = np.append(content, np.zeros(8, np.uint8))
    ngrams = np.ndarray(len(content), np.uint64, padded, strides=(1,)).copy()
    match_distances = np.zeros(len(content), np.uint8)
    for distance in range(_REPEAT_LOOKBACK, 0, -1):
        match_distances[distance:][ngrams[distance:] == ngrams[:-distance]] = distance
    positions = np.flatnonzero(match_distances)
    rows = np.searchsorted(offsets, positions, side="right") - 1
    return positions[
        (positions - match_distances[positions] >= offsets[rows])
        & (positions + 8 <= offsets[rows + 1])
    ]


def predict(network: QualityNetwork, texts: pa.Array) -> np.ndarray:
    chunks = _Chunks(texts, len(network.filters))
    pooled = np.concatenate(
        [
            activations.max(axis=0)
            for _, activations in _convolve(network.filters, chunks)
        ]
    )
    return _classify(network, _pool_features(chunks, pooled))[1]


def compute_gradients(
    network: QualityNetwork, texts: pa.Array, labels: np.ndarray
) -> QualityNetwork:
    """Compute the gradients of the mean log loss. Max pooling backpropagates only through the argmax window."""
    width, n_symbols, n_filters = network.filters.shape
    chunks = _Chunks(texts, width)
    pooled, max_windows = [], []
    for batch, activations in _convolve(network.filters, chunks):
        max_indices = activations.argmax(axis=0)
        pooled.append(np.take_along_axis(activations, max_indices[None], axis=0)[0])
        max_windows.append(
            batch[
                max_indices + np.arange(width)[:, None, None],
                np.arange(batch.shape[1])[:, None],
            ]
        )
    pooled = np.concatenate(pooled)
    max_windows = np.concatenate(max_windows, axis=1)
    features = _pool_features(chunks, pooled)
    hidden, probability = _classify(network, features)

    grad_output = (probability - labels) / len(labels)
    grad_hidden = grad_output[:, None] * network.output * (1 - hidden**2)
    grad_features = (grad_hidden @ network.hidden.T)[chunks.texts]
    is_max = (pooled == features[chunks.texts, n_filters:-1]).astype(float)
    max_weights = is_max / np.add.reduceat(is_max, chunks.firsts)[chunks.texts]
    grad_pooled = (
        grad_features[:, :n_filters] * chunks.shares
        + grad_features[:, n_filters:-1] * max_weights
    )
    flat_indices = max_windows * n_filters + np.arange(n_filters)
    grad_filters = [
        np.bincount(idx.ravel(), grad_pooled.ravel(), n_symbols * n_filters)
        for idx in flat_indices
    ]
    return QualityNetwork(
        np.reshape(grad_filters, network.filters.shape),
        features.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_output,
        grad_output.sum(keepdims=True),
    )


def _convolve(filters: np.ndarray, chunks: _Chunks):
    """Yield each batch with its activations, indexed by (window, chunk, filter). The next batch overwrites them."""
    buffers = np.empty(
        (2, CHUNK_WINDOWS * _CHUNKS_PER_BATCH, filters.shape[2]), filters.dtype
    )
    for batch in chunks.blocks():
        shape = (CHUNK_WINDOWS, batch.shape[1], -1)
        activations, term = (
            buffer[: CHUNK_WINDOWS * batch.shape[1]].reshape(shape)
            for buffer in buffers
        )
        filters[0].take(batch[:CHUNK_WINDOWS], axis=0, out=activations, mode="clip")
        for offset in range(1, len(filters)):
            activations += filters[offset].take(
                batch[offset : offset + CHUNK_WINDOWS], axis=0, out=term, mode="clip"
            )
        yield batch, activations


def _pool_features(chunks: _Chunks, pooled: np.ndarray) -> np.ndarray:
    mean = np.add.reduceat(pooled * chunks.shares, chunks.firsts)
    maximum = np.maximum.reduceat(pooled, chunks.firsts)
    return np.column_stack(
        [mean, maximum, np.tanh(np.log((chunks.lengths + 1) / CHUNK_WINDOWS))]
    )


def _classify(
    network: QualityNetwork, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and output probabilities.

    Uses row-wise sums because the rounding of a matrix product would depend on the other rows in the batch.
    """
    hidden = np.tanh(
        (features[:, :, None] * network.hidden).sum(axis=1) + network.hidden_bias
    )
    return hidden, sigmoid((hidden * network.output).sum(axis=1) + network.output_bias)


def _fit(settings: NetworkSettings, sample: pa.RecordBatch) -> QualityNetwork:
    rng = np.random.default_rng(0)
    network = QualityNetwork(
        rng.normal(
            0, 0.1, (settings.filter_width, _PADDING + 1, settings.filters)
        ).astype(np.float32),
        rng.normal(0, 0.1, (2 * settings.filters + 1, settings.hidden_units)),
        np.zeros(settings.hidden_units),
        np.zeros(settings.hidden_units),
        np.zeros(1),
    )
    labels = sample["label"].to_numpy()
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, rows_by_class)):
        return network

    optimiser = Adam(network)
    for step in range(settings.steps):
        batch_rows = np.concatenate(
            [rng.choice(rows, settings.texts_per_step // 2) for rows in rows_by_class]
        )
        gradients = compute_gradients(
            network, sample["text"].take(batch_rows), labels[batch_rows]
        )
        optimiser.descend(
            gradients, settings.rate * min(1 - step / settings.steps, (step + 1) / 20)
        )
    return network
