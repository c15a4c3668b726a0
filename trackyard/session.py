"""SparkSession setup with tuned defaults, and partition sizing helpers."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Jobs run unattended in a dedicated session, and many execute the same small query plans on every iteration.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults only: cluster and spark-submit settings take precedence. None of these affect results.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_ROWS_PER_TASK = 1_000_000
ROWS_PER_TASK_CONF = "spark.trackyard.taskRows"
_MIN_ROWS_PER_TASK = 10_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("trackyard").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound stages with small inputs, which AQE would coalesce too aggressively."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """A partition count that gives a task about ``spark.trackyard.taskRows`` of ``count`` rows, or fewer.

    Adaptive execution sizes tasks by compressed bytes, and never makes more than ``spark.sql.shuffle.partitions``.
    Narrow rows take some twenty times those bytes once they are hashed and sorted.
    """
    rows_per_task = max(
        1, int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, min_partitions, math.ceil(row_count / rows_per_task))


def resize_partitions(
    df: DataFrame, row_count: int, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Coalesce ``df`` based on its approximate row count, reducing tasks and files without leaving cores idle."""
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, row_count // rows_per_task)
    )
