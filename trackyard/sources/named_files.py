"""A Spark data source that writes one file per file name, using Spark's commit protocol.

Each task attempt stages its files in its own directory and lists them in a Parquet manifest. Spark passes exactly one
attempt per task to the commit, and only those manifests are committed. Failed, retried or speculative attempts
therefore leave no partial or duplicate output, and no attempt needs to list the filesystem. Driver work scales with
the number of tasks rather than files, because executors move the files into place afterwards.
"""

from __future__ import annotations

import itertools
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from trackyard.session import cpu_bound_partition_count
from trackyard.sources import locations
from trackyard.sources.folders import WRITE_BUFFER_BYTES, resolve_filesystem

COMMIT_MARKER = "_COMMITTED"
STAGING_DIR = "_staged"

_FILE_LIST_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "attempt": pa.string()}
)
_FILES_PER_BATCH = 10_000
_REGISTRATION_LOCK = threading.Lock()


class NamedFiles(DataSource):
    """Sink for ``file_name`` and binary ``content`` rows. A file's chunks must be consecutive within one task."""

    @classmethod
    def name(cls) -> str:
        return "trackyard_named_files"

    def writer(self, schema, overwrite: bool) -> StagingWriter:
        return StagingWriter(self.options["path"])


@dataclass
class TaskAttempt(WriterCommitMessage):
    name: str


class StagingWriter(DataSourceArrowWriter):
    """Writer that requires a new output directory, so an abort can never delete pre-existing data."""

    def __init__(self, location: str):
        filesystem, base_path = resolve_filesystem(location)
        if filesystem.get_file_info(base_path).type != fs.FileType.NotFound:
            raise FileExistsError(location)
        filesystem.create_dir(f"{base_path}/{STAGING_DIR}")
        self.location = location

    def write(self, batches: Iterator[pa.RecordBatch]) -> TaskAttempt:
        (filesystem, base_path), attempt_id = (
            resolve_filesystem(self.location),
            uuid.uuid4().hex,
        )
        attempt_dir = f"{base_path}/{STAGING_DIR}/{attempt_id}"
        filesystem.create_dir(attempt_dir, recursive=False)

        def stage_file(file_name: str, chunks: Iterator[tuple]) -> tuple:
            with filesystem.open_output_stream(
                f"{attempt_dir}/{file_name}", None, WRITE_BUFFER_BYTES
            ) as stream:
                return (
                    file_name,
                    sum(stream.write(content.as_buffer()) for _, content in chunks),
                    attempt_id,
                )

        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["content"])
        )
        manifest_entries = itertools.starmap(
            stage_file, itertools.groupby(rows, itemgetter(0))
        )
        with pq.ParquetWriter(
            f"{attempt_dir}.parquet", _FILE_LIST_SCHEMA, filesystem=filesystem
        ) as manifest_writer:
            for entry_batch in itertools.batched(manifest_entries, _FILES_PER_BATCH):
                manifest_writer.write_batch(
                    pa.record_batch(list(zip(*entry_batch)), schema=_FILE_LIST_SCHEMA)
                )
        return TaskAttempt(attempt_id)

    def commit(self, messages: list[TaskAttempt]) -> None:
        filesystem, base_path = resolve_filesystem(self.location)
        for attempt in messages:
            filesystem.move(
                f"{base_path}/{STAGING_DIR}/{attempt.name}.parquet",
                f"{base_path}/{attempt.name}.parquet",
            )
        filesystem.open_output_stream(f"{base_path}/{COMMIT_MARKER}").close()

    def abort(self, messages: list[TaskAttempt | None]) -> None:
        filesystem, base_path = resolve_filesystem(self.location)
        if (
            filesystem.get_file_info(f"{base_path}/{COMMIT_MARKER}").type
            == fs.FileType.NotFound
        ):
            filesystem.delete_dir(f"{base_path}/{STAGING_DIR}")


def stage_files(chunks_df: DataFrame, location: str) -> None:
    """Stage and commit files in a new directory. Nothing is committed if the job fails."""
    spark = chunks_df.sparkSession
    with _REGISTRATION_LOCK:
        spark.dataSource.register(NamedFiles)
    # Spark resolves Python data sources through the calling thread's active session, which is unset in new threads.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    writer = chunks_df.select("file_name", col("content").cast("binary")).write.format(
        NamedFiles.name()
    )
    writer.mode("append").save(locations.qualify_location(spark, location))


def publish_files(spark: SparkSession, location: str, output_dir: str) -> int:
    """Move the files committed at ``location`` to ``output_dir`` and return their count. Rerun to resume a failure."""
    location, output_dir = locations.qualify_location(
        spark, location
    ), locations.qualify_location(spark, output_dir)

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, source_dir), (_, target_dir) = resolve_filesystem(
            location
        ), resolve_filesystem(output_dir)
        for batch in batches:
            for name, attempt_id in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                try:
                    filesystem.move(
                        f"{source_dir}/{STAGING_DIR}/{attempt_id}/{name}",
                        f"{target_dir}/{name}",
                    )
                except OSError:
                    if (
                        filesystem.get_file_info(f"{target_dir}/{name}").type
                        != fs.FileType.File
                    ):
                        raise
            yield pa.record_batch({"files": [batch.num_rows]})

    manifest_df = spark.read.schema("file_name string, attempt string").parquet(
        locations.escaped(location)
    )
    counts_df = manifest_df.repartition(
        cpu_bound_partition_count(spark), "file_name"
    ).mapInArrow(move_files, "files bigint")
    return counts_df.agg(F.sum("files")).first()[0] or 0
