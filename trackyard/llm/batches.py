"""Apply vectorised transforms to large rows in size-bounded Arrow batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trackyard.errors import InputError
from trackyard.llm.arrays import lengths_to_offsets, find_runs

SLICE_BYTES = 2 << 20
_ROW_BYTES = 128

BatchTransform = Callable[..., Sequence[pa.Array | np.ndarray | list]]


@dataclass(frozen=True)
class ColumnSelection:
    """The columns sent to the Python worker: transform inputs first, then passthrough columns.

    Columns are renamed by position to avoid name collisions.
    """

    rows: DataFrame
    carried: list[int]
    result_schema: StructType
    result_names: list[str]


def select_transform_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    added_schema: StructType,
    keep: Sequence[str] | None,
) -> ColumnSelection:
    names = [name.lower() for name in df.columns]
    if missing_cols := [
        name for name in [*input_cols, *(keep or ())] if name.lower() not in names
    ]:
        raise InputError(f"The rows lack the column {', '.join(missing_cols)}.")
    requested_indices = (
        range(len(names))
        if keep is None
        else [names.index(name.lower()) for name in keep]
    )
    passthrough_indices = [
        i for i in requested_indices if names[i] not in added_schema.names
    ]
    selected_indices = list(
        dict.fromkeys(
            [*(names.index(name) for name in input_cols), *passthrough_indices]
        )
    )
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    return ColumnSelection(
        renamed_df.select(*(f"_{i}" for i in selected_indices)),
        [selected_indices.index(i) for i in passthrough_indices],
        StructType(
            [*(renamed_df.schema[i] for i in passthrough_indices), *added_schema]
        ),
        [*(df.columns[i] for i in passthrough_indices), *added_schema.names],
    )


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform_factory: Callable[[], BatchTransform],
    output_ddl: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, without a shuffle.

    Each task calls ``transform_factory`` once. The resulting transform receives the ``input_cols`` of each slice as
    Arrow arrays and returns one array per new column.
    """
    added_schema = StructType.fromDDL(output_ddl)
    selection = select_transform_columns(df, input_cols, added_schema, keep)
    passthrough_indices = selection.carried
    names = selection.result_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in slice_batches(batches, slice_bytes):
            transform = transform or transform_factory()
            new_columns = map(
                pa.array, transform(*batch.columns[: len(input_cols)]), arrow_types
            )
            yield pa.record_batch(
                [*(batch.column(i) for i in passthrough_indices), *new_columns], names
            )

    return selection.rows.mapInArrow(transform_partition, selection.result_schema).toDF(
        *selection.result_names
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's first column exceeds ``slice_bytes`` by at most one value."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            value_byte_sizes(batch.column(0)) + _ROW_BYTES
        )[:-1]
        for start_row, row_count in zip(*find_runs(byte_offsets // slice_bytes)):
            yield batch.slice(start_row, row_count)


def value_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, binary value or numeric list."""
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values.cast(pa.large_binary())).fill_null(0).to_numpy()
