"""Helpers for fixed-length vectors stored in array columns."""

from __future__ import annotations

import functools
import io

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    expr,
    lit,
)

from trackyard.conventions import LATENT_SIZE
from trackyard.functions.per_value import apply_elementwise


def is_valid_latent(latent: Column) -> Column:
    """Return true if the vector has exactly 64 values, none of them null, NaN or infinite; otherwise false."""
    # array_contains returns null rather than false for an array that contains a null.
    no_missing_values = ~array_contains(latent, lit(float("nan")).cast("float"))
    all_finite = (array_min(latent) > float("-inf")) & (
        array_max(latent) < float("inf")
    )
    return coalesce(
        (array_size(latent) == LATENT_SIZE) & no_missing_values & all_finite, lit(False)
    )


def is_nonzero_vector(vector: Column) -> Column:
    """Return false for the zero vector, for which cosine similarity is undefined."""
    return (array_min(vector) != 0) | (array_max(vector) != 0)


def vector_sum(column: str, size: int) -> Column:
    """Sum vectors element-wise, using Spark's built-in map-side partial aggregation."""
    return expr(
        "array(" + ", ".join(f"sum(`{column}`[{index}])" for index in range(size)) + ")"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_npy(vector: Column) -> Column:
    """Serialize a vector to ``.npy`` bytes as little-endian 32-bit floats, preserving nulls."""

    @arrow_udf("binary")
    def serialize_vectors(vectors: pa.Array) -> pa.Array:
        get_header = functools.cache(_npy_header)
        arrays = vectors.to_numpy(zero_copy_only=False)
        blobs = [
            (
                None
                if array is None
                else get_header(len(array)) + array.astype("<f4").tobytes()
            )
            for array in arrays
        ]
        return pa.array(blobs, pa.binary())

    return serialize_vectors(vector)


def from_npy(content: Column) -> Column:
    """Deserialize a vector from ``.npy`` bytes, returning null for invalid content.

    An array with an extra axis, such as one latent per time step of the clip, is averaged over its last axis.
    """
    expected_header = _npy_header(LATENT_SIZE)

    def deserialize_vector(data: bytes | None) -> np.ndarray | None:
        try:
            if data and data.startswith(expected_header):
                return np.frombuffer(data, "<f4", LATENT_SIZE, len(expected_header))
            array = npy.read_array(io.BytesIO(data)).astype(np.float32).squeeze()
        except ValueError:
            return None
        return (array.mean(axis=-1) if array.ndim > 1 else array).ravel()

    return apply_elementwise(content, deserialize_vector, "array<float>")


def _npy_header(size: int) -> bytes:
    buffer = io.BytesIO()
    npy.write_array_header_1_0(
        buffer, {"descr": "<f4", "fortran_order": False, "shape": (size,)}
    )
    return buffer.getvalue()
