"""Ranks, running totals and medians that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from trackyard.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Spark also applies the limit before the shuffle, so each task writes at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` within each group, and ``group_total``.

    Rows are range-partitioned into partitions of similar size, so a large group spans many of them. Each partition
    is summed independently and then offset by the group's total in the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_part", struct(*group_by, "_slice"))

    group_window = Window.partitionBy(*(f"_part.{column}" for column in group_by))
    preceding_window = group_window.orderBy("_part._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_part",
            F.sum("_weight").over(preceding_window).alias("_before"),
            F.sum("_weight").over(group_window).alias("_whole"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )

    # Only a partition's first and last group can span partitions, so at most two rows per partition are broadcast.
    local_window = Window.partitionBy("_part")
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(broadcast(offsets), "_part", "left").select(
        *df.columns,
        (coalesce("_before", lit(0)) + F.sum(weight).over(running_window)).alias(
            "running_total"
        ),
        coalesce("_whole", F.sum(weight).over(local_window)).alias("group_total"),
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group. An empty ``group_by`` numbers the whole table."""
    numbered = with_running_total(df, group_by, order_by, lit(1))
    return numbered.select(*df.columns, col("running_total").alias(output_col))


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values without holding them in memory."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("_count"))
    )
    ranked = with_running_total(counts, group_by, [value_col], col("_count"))
    cumulative = col("running_total")
    total = col("group_total")
    middle_values = ranked.filter(
        (2 * cumulative >= total) & (2 * (cumulative - col("_count")) <= total)
    )
    return middle_values.groupBy(*group_by).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col)
    )
