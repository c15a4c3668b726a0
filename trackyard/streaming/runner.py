"""Helpers to read a table as a stream, deduplicate rows, and run a handler on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from trackyard.errors import InputError
from trackyard.jobs.outputs import JobResult
from trackyard.sources import locations
from trackyard.sources.schemas import Table
from trackyard.streaming.sink import MergedTable

# Approximate micro-batch size per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# By default, Spark silently skips new files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "100000d"


def read_stream(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Stream existing and new Parquet files from ``location`` with the declared schema."""
    if not locations.exists(spark, location):
        raise InputError(
            f"The {table.name} stream is missing: nothing lies at '{location}'."
        )
    if not locations.is_folder(spark, location):
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        parent_dir, file_name = locations.qualify_location(spark, location).rsplit(
            "/", 1
        )
        location = f"{parent_dir}/{{{file_name}}}"
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(table.ddl).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(location)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily duplicated row
    cannot cause skew. A row is new if its state contains no earlier batch timestamp.
    """
    batch_time = col("_batch_time")
    grouped = df.withColumn("_batch_time", current_timestamp()).groupBy(df.columns)
    return (
        grouped.agg((F.min(batch_time) == F.max(batch_time)).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def run_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> None:
    """Pass each micro-batch's new and updated rows to ``handler``. A batch may be replayed after a restart."""
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_stream_result(df: DataFrame, *tables: MergedTable) -> JobResult:
    return JobResult(df, {table.rules.name: table.location for table in tables}, {})
