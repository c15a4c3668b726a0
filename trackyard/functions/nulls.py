"""Null-check predicates."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet scans."""
    return functools.reduce(
        operator.and_, (col(column).isNotNull() for column in columns)
    )
