"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from trackyard.errors import naming_unreadable_input
from trackyard.sources.locations import child, resolve

SCRATCH_DIR_ENV_VAR = "TRACKYARD_SCRATCH_DIR"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_scope_tables: ContextVar[list[str]] = ContextVar("scope_tables")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A location that nothing has used yet, below ``spark.checkpoint.dir``.

    A session on a single machine that lacks this setting may name a folder in the environment instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        root = os.environ.get(SCRATCH_DIR_ENV_VAR)
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return child(root, f"trackyard-{sc.applicationId}", f"{label}-{uuid.uuid4().hex}")


def scoped_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path and register it for cleanup by the enclosing ``scratch_scope``, if any."""
    path = scratch_path(spark, label)
    _scope_tables.get([]).append(path)
    return path


def materialize(df: DataFrame, split_on: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike ``checkpoint()``, a Parquet table has accurate size statistics for join planning and supports column pruning.
    ``split_on`` names a boolean column to partition by, so filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    path = scoped_path(spark, "table")
    with naming_unreadable_input():
        if split_on:
            _write_partitioned_by_flag(df, split_on, path)
        else:
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count all rows, or those matching ``condition``, during the same write."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Their DataFrames are only valid within the block."""
    paths: list[str] = []
    token = _scope_tables.set(paths)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        _delete_scratch_tables(spark, paths)


@contextlib.contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as soon as a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and then deleting the previous one to limit disk usage."""
    spark, previous_paths = df.sparkSession, []
    for step in steps:
        path = scoped_path(spark, "step")
        with scratch_scope(spark), naming_unreadable_input():
            result_df = step(df)
            result_df.write.parquet(path)
        _delete_scratch_tables(spark, previous_paths)
        df = spark.read.schema(result_df.schema).parquet(path)
        previous_paths = [path]
    return df


def _write_partitioned_by_flag(df: DataFrame, flag_col: str, path: str) -> None:
    """Write ``df`` partitioned by the boolean ``flag_col``.

    Spark sorts each task's rows unless the concurrent writer limit exceeds the three values true, false and null.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_MAX_CONCURRENT_WRITERS_CONF)
    conf.set(_MAX_CONCURRENT_WRITERS_CONF, "4")
    try:
        df.write.partitionBy(flag_col).parquet(path)
    finally:
        conf.set(_MAX_CONCURRENT_WRITERS_CONF, previous_value)


def _delete_scratch_tables(spark: SparkSession, paths: list[str]) -> None:
    """Recursively delete ``paths``. Only pass paths generated by ``scoped_path``."""
    for path in paths:
        filesystem, hadoop_path = resolve(spark, path)
        filesystem.delete(hadoop_path, True)
