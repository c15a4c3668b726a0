"""Running a small Python helper on bulky values, such as a page or an audio file."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_elementwise(column: Column, helper: Callable, returns: str) -> Column:
    """``helper`` applied to each value of Arrow batches. ``returns`` is the DDL of its result."""
    kind = DataType.fromDDL(returns)

    def on_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [helper(value.as_py()) for value in values], to_arrow_type(kind)
        )

    on_batch.__name__ = helper.__name__
    # The flag keeps Spark from copying the call into a later filter and so running it twice.
    return arrow_udf(on_batch, kind).asNondeterministic()(column)
