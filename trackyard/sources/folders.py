"""List folders of raw files, read their contents and write individually named files, all on executors.

Spark's built-in file sources skip empty files and names starting with a dot or an underscore, and do not support
custom output file names. Song titles can produce all such names, so this module uses Arrow file systems.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import os
import stat
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trackyard.errors import InputError
from trackyard.session import cpu_bound_partition_count
from trackyard.sources import locations

MANIFEST = "_manifest"
WRITE_BUFFER_BYTES = 64 * 1024

_NAME_SCHEMA = pa.schema({"folder": pa.string(), "name": pa.binary()})
_ENTRY_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "is_dir": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_ENTRIES_PER_BATCH = 10_000
_MAX_NAME_BYTES = 255


def list_folders(
    spark: SparkSession, root: str, folders: Iterable[str] = ("",)
) -> DataFrame:
    """List ``folders`` under ``root`` using the stored-files table schema, without opening any file.

    ``file_id`` is a hash of the folder and file name, so it is stable across runs. Folder names may contain ``*``
    wildcards. A missing folder yields no rows, but ``root`` must exist.

    A mounted file system lists names quickly but needs a stat call per file for its size and modification time, so
    one task per folder streams the names and the stat calls are distributed across all tasks. Other file systems
    return this metadata with the listing.
    """
    if not locations.is_folder(spark, root):
        raise InputError(f"The folder '{root}' is missing.")
    root = locations.qualify_location(spark, root)
    folders = [
        match for folder in folders for match in _glob_folders(spark, root, folder)
    ]
    indices_df = spark.range(len(folders), numPartitions=len(folders) or 1)
    if root.startswith("file:"):
        base = resolve_filesystem(root)[1]
        names_df = _flat_map_rows(
            indices_df,
            lambda index: _list_mounted_names(base, folders[index]),
            _NAME_SCHEMA,
        )
        repartitioned_df = names_df.repartition(
            cpu_bound_partition_count(spark), *names_df.columns
        )
        listing_df = _flat_map_rows(
            repartitioned_df,
            functools.partial(_stat_mounted_entry, base),
            _ENTRY_SCHEMA,
        )
    else:
        listing_df = _flat_map_rows(
            indices_df,
            lambda index: _list_remote_entries(root, folders[index]),
            _ENTRY_SCHEMA,
        )
    return listing_df.select(
        xxhash64("folder", "file_name").alias("file_id"),
        "*",
        lit(None).cast("double").alias("duration_s"),
        lit(None).cast("binary").alias("wav"),
    )


def with_contents(listing_df: DataFrame, root: str, column: str) -> DataFrame:
    """Add each file's contents as a binary column. Only the listing is shuffled; each task reads its own files."""
    spark = listing_df.sparkSession
    root = locations.qualify_location(spark, root)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)
        for batch in batches:
            for row in (batch.slice(index, 1) for index in range(batch.num_rows)):
                path = "/".join(
                    filter(
                        None,
                        [base, row["folder"][0].as_py(), row["file_name"][0].as_py()],
                    )
                )
                yield row.append_column(
                    column, pa.array([_read_file_bytes(filesystem, path)], pa.binary())
                )

    repartitioned_df = listing_df.drop(column).repartition(
        cpu_bound_partition_count(spark), "file_id"
    )
    return repartitioned_df.mapInArrow(
        read_contents, f"{repartitioned_df.schema.toDDL()}, {column} binary"
    )


def sanitize_file_name(name: Column) -> Column:
    """Convert ``name`` to a valid file name, leaving valid names unchanged.

    Names that contain a slash or NUL, are too long or are reserved get a readable replacement, suffixed with a
    hash of the full name to avoid collisions.
    """
    is_valid = (octet_length(name) <= _MAX_NAME_BYTES) & ~name.rlike(r"[/\x00]")
    fallback_name = concat(
        substring(regexp_replace(name, r"[/\x00]", "_"), 1, 50),
        lit("~"),
        md5(name),
        regexp_extract(name, r"\.[A-Za-z0-9]{1,8}\z", 0),
    )
    return when(is_valid & ~name.isin("", ".", "..", MANIFEST), name).otherwise(
        fallback_name
    )


def write_files(chunks_df: DataFrame, folder: str, order_by: str | None = None) -> int:
    """Write the ``content`` of each ``file_name`` to a file in ``folder`` and return the number of files added.

    With ``order_by``, a file may consist of multiple chunks, which are streamed in that order. Writes are atomic
    and existing files are skipped, so retries and reruns are idempotent.
    """
    folder = locations.qualify_location(chunks_df.sparkSession, folder)
    chunks_df = chunks_df.withColumn("file_name", sanitize_file_name(col("file_name")))
    if order_by:
        chunks_df = chunks_df.repartition("file_name").sortWithinPartitions(
            "file_name", order_by
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(folder)
        filesystem.create_dir(base)
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["content"])
        )
        added_count = 0
        for name, chunks in itertools.groupby(rows, key=itemgetter(0)):
            if filesystem.get_file_info(f"{base}/{name}").type == fs.FileType.NotFound:
                write_file_atomically(
                    filesystem,
                    base,
                    name,
                    (content.as_buffer() for _, content in chunks),
                )
                added_count += 1
        yield pa.record_batch({"added": [added_count]})

    counts_df = chunks_df.select("file_name", col("content").cast("binary")).mapInArrow(
        write_partition, "added bigint"
    )
    return counts_df.agg(F.sum("added")).first()[0] or 0


def _glob_folders(spark: SparkSession, root: str, folder: str) -> list[str]:
    if "*" not in folder:
        return [folder]
    pattern = locations.child(locations.escaped(root), folder)
    return [
        match.removeprefix(root).lstrip("/")
        for match in locations.glob_locations(spark, pattern)
    ]


def _read_file_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    """Read a file, returning empty bytes if it is missing or permission is denied.

    Other errors fail the task, which Spark retries.
    """
    try:
        with filesystem.open_input_file(path) as input_file:
            return input_file.read()
    except (FileNotFoundError, PermissionError):
        return b""


def write_file_atomically(
    filesystem: fs.FileSystem, folder: str, name: str, chunks: Iterable[pa.Buffer]
) -> None:
    """Write to a hidden temporary file, then rename it to ``name`` on success or delete it on failure."""
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    output_stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    )
    try:
        with output_stream:
            for chunk in chunks:
                output_stream.write(chunk)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{folder}/{name}")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified location."""
    scheme, path = location.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path.rstrip("/")
    filesystem, base = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
    return filesystem, base.rstrip("/")


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each row's values and stream the flattened results in batches of bounded size."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in itertools.batched(
            (result for row in rows for result in func(*row)), _ENTRIES_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)

    return df.mapInArrow(
        map_batches, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _list_mounted_names(base: str, folder: str) -> Iterator[tuple]:
    if os.path.isdir(path := os.fsencode(f"{base}/{folder}")):
        with os.scandir(path) as entries:
            yield from (
                (folder, entry.name)
                for entry in entries
                if entry.is_file() or entry.is_dir()
            )


def _stat_mounted_entry(base: str, folder: str, name: bytes) -> Iterator[tuple]:
    """Yield the entry's metadata row, or nothing if it was deleted after being listed."""
    with contextlib.suppress(FileNotFoundError):
        file_stat = os.stat(os.fsencode(f"{base}/{folder}/") + name)
        modified_at = datetime.fromtimestamp(file_stat.st_mtime, UTC)
        yield folder, name.decode(errors="replace"), stat.S_ISDIR(
            file_stat.st_mode
        ), file_stat.st_size, modified_at


def _list_remote_entries(root: str, folder: str) -> Iterator[tuple]:
    filesystem, path = resolve_filesystem(f"{root}/{folder}")
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        yield folder, entry.base_name, not entry.is_file, entry.size or 0, entry.mtime
