"""Single-pass means and scatter matrices of vectors, the sufficient statistics for linear models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from trackyard.functions.vectors import as_matrix

_MERGE_PARTITIONS = 64
_PARTIAL_SCHEMA = "label string, size bigint, mean binary, scatter binary"


class Moments(NamedTuple):
    """The count, mean and scatter matrix (sum of outer products of deviations from the mean) of a set of vectors."""

    size: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        mean = matrix.mean(axis=0)
        deviations = matrix - mean
        return cls(len(matrix), mean, deviations.T @ deviations)

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments, using the numerically stable update of Chan, Golub and LeVeque (1979)."""
        size = self.size + other.size
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.size * other.size / size)
        return Moments(
            size,
            self.mean + delta * (other.size / size),
            self.scatter + other.scatter + between_scatter,
        )


def moments(df: DataFrame, vector: Column) -> Moments | None:
    """Compute the moments of all vectors, or return None if there are none."""
    return compute_moments_by_label(df, lit(""), vector).get("")


def compute_moments_by_label(
    df: DataFrame, label: Column, vector: Column
) -> dict[str, Moments]:
    """Compute the moments for each value of a non-null, low-cardinality label.

    Each task reduces its rows to one summary per label. A second stage merges those into a fixed number of
    buckets, so the amount collected to the driver does not grow with the data.
    """
    partial_df = df.select(label.alias("label"), vector.alias("vector")).mapInArrow(
        _summarise_partition, _PARTIAL_SCHEMA
    )
    bucketed_df = partial_df.withColumn(
        "lane", spark_partition_id() % _MERGE_PARTITIONS
    ).repartition("lane")
    return _merge_moments(
        _deserialize_moments(
            bucketed_df.mapInArrow(_merge_partition, _PARTIAL_SCHEMA).collect()
        )
    )


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summarise_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, Moments]]:
        matrix = as_matrix(batch["vector"])
        labels = batch["label"].dictionary_encode()
        for code, label in enumerate(labels.dictionary.to_pylist()):
            yield label, Moments.of(matrix[labels.indices.to_numpy() == code])

    return _serialize_moments(
        _merge_moments(
            summary for batch in batches for summary in summarise_batch(batch)
        )
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _serialize_moments(
        _merge_moments(
            _deserialize_moments(row for batch in batches for row in batch.to_pylist())
        )
    )


def _merge_moments(summaries: Iterable[tuple[str, Moments]]) -> dict[str, Moments]:
    totals: dict[str, Moments] = {}
    for label, summary in summaries:
        totals[label] = totals[label].merged(summary) if label in totals else summary
    return totals


def _serialize_moments(totals: dict[str, Moments]) -> Iterator[pa.RecordBatch]:
    for label, (size, mean, scatter) in totals.items():
        yield pa.record_batch(
            {
                "label": [label],
                "size": [size],
                "mean": [mean.tobytes()],
                "scatter": [scatter.tobytes()],
            }
        )


def _deserialize_moments(rows: Iterable) -> Iterator[tuple[str, Moments]]:
    for row in rows:
        mean = np.frombuffer(row["mean"])
        yield row["label"], Moments(
            row["size"], mean, np.frombuffer(row["scatter"]).reshape(len(mean), -1)
        )
