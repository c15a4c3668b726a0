"""Utilities for fitting a small model on a sample capped by both row count and size in bytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from trackyard.sources.scratch import materialize, scratch_scope
from trackyard.sources.tables import from_records


def balanced_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``text`` and ``label`` of up to ``max_rows`` documents, with at most ``max_rows // 2`` per class.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, or with no matching document, are ignored.
    Sampling is by hash of ``doc_id`` alone, so it is deterministic and never shuffles unsampled text.
    """
    matched_df = labels.select("doc_id", col("label").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    negative_df, positive_df = (
        matched_df.where(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    sampled_labels_df = broadcast(negative_df.unionByName(positive_df))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("text", "label")
    )


def fit_in_one_task(
    sample_df: DataFrame,
    fit: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    max_bytes: int,
) -> list[np.ndarray]:
    """Run ``fit`` in a single executor task and collect the arrays it returns.

    ``fit`` receives the deduplicated sample in a deterministic pseudorandom order. A row is skipped entirely if its first
    column would push the total over ``max_bytes``. Selection needs only row sizes, so excess data never reaches the task.
    """
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(sample_df.schema))
    row_hash = xxhash64(*sample_df.columns)

    def run_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training_batch = pa.concat_batches(
            [empty_batch, *(batch.cast(empty_batch.schema) for batch in batches)]
        )
        yield pa.record_batch({"model": [pickle.dumps(list(fit(training_batch)))]})

    with scratch_scope(sample_df.sparkSession):
        sample_df, selected_hashes, remaining_bytes = (
            materialize(sample_df),
            [],
            max_bytes,
        )
        for hash_value, size in sorted(
            sample_df.select(row_hash, octet_length(sample_df.columns[0]))
            .distinct()
            .collect()
        ):
            if (size or 0) <= remaining_bytes:
                selected_hashes.append((hash_value,))
                remaining_bytes -= size or 0
        hashes_df = broadcast(
            from_records(sample_df.sparkSession, selected_hashes, "_place bigint")
        )
        training_df = sample_df.join(
            hashes_df, row_hash == col("_place"), "left_semi"
        ).distinct()
        model_rows = (
            training_df.repartition(1)
            .sortWithinPartitions(row_hash)
            .mapInArrow(run_fit, "model binary")
            .collect()
        )
    return pickle.loads(model_rows[0].model) if model_rows else list(fit(empty_batch))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters, self.steps = parameters, 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for param, gradient, (m, v) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**self.steps)
                / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)
            )
