"""Summary aggregations over a fixed set of categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)


def compute_category_shares(
    df: DataFrame, categories: Mapping[str, Column]
) -> DataFrame:
    """Compute the ``count`` of rows matching each category's condition and its ``share`` of ``total``.

    The result has one row per ``category``, even if the input is empty.
    """
    counts = [
        struct(lit(name).alias("category"), count_if(condition).alias("count"))
        for name, condition in categories.items()
    ]
    totals = df.agg(array(*counts).alias("counts"), count("*").alias("total"))
    return totals.select(inline("counts"), "total").withColumn(
        "share", try_divide("count", "total")
    )
