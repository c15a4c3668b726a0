"""Merge duplicate rows and partition them by a coarser key, in one shuffle instead of two."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from trackyard.algorithms.membership import split_by
from trackyard.session import partition_count_for_rows
from trackyard.sources.scratch import materialize

MAX_GROUP_ROWS = 1_000_000
GROUP_ROWS_SETTING = "spark.trackyard.maxGroupRows"


def merge_and_partition_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``merge(df)`` partitioned by ``group_cols``, so a window or aggregate on them needs no further shuffle.

    ``merge`` must group by ``group_cols`` plus other columns, return its input columns, and give the same result on
    partially merged input, as ``max`` does. Rows are repartitioned by group and merged within each partition. By
    default, ``num_partitions`` scales with the row count, so memory per task does not grow with the table.
    """
    df, row_count = preaggregate_skewed_groups(df, group_cols, merge)
    # With a single partition, Spark drops the partitioning key and may run all later steps in one task.
    num_partitions = num_partitions or max(
        2, partition_count_for_rows(df.sparkSession, row_count)
    )
    return merge(df.repartition(num_partitions, *group_cols))


def preaggregate_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], merge: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Return ``df`` with its skewed groups pre-aggregated, along with the input row count.

    Duplicates could overload a group's task, so an initial scan counts each group. Groups with more than
    ``spark.trackyard.maxGroupRows`` rows are merged across all tasks first. The threshold does not affect results.
    """
    max_group_rows = int(
        df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
    )
    is_skewed = col("_rows") > max_group_rows
    observation = Observation()
    metrics = F.sum("_rows").alias("rows"), count_if(is_skewed).alias("crowded")
    group_sizes_df = materialize(
        df.groupBy(*group_cols)
        .agg(count("*").alias("_rows"))
        .observe(observation, *metrics)
    )
    if skewed_count := observation.get["crowded"]:
        skewed_df, remaining_df = split_by(
            df, group_sizes_df.filter(is_skewed).select(*group_cols), skewed_count
        )
        df = remaining_df.unionByName(merge(skewed_df))
    return df, observation.get["rows"] or 0
