"""Path utilities backed by the same Hadoop FileSystem that Spark uses to read each location."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from trackyard.errors import InputError


def child(location: str, *names: str) -> str:
    return "/".join([location.rstrip("/"), *names])


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the absolute location with its scheme, so it resolves identically on every node."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def require_new_folder(spark: SparkSession, location: str) -> str:
    """Return the qualified output location, raising if it exists to avoid mixing files from different runs."""
    if exists(spark, location):
        raise InputError(
            f"Something lies at '{location}' already; this output needs a new folder."
        )
    return qualify_location(spark, location)


def escaped(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob_locations(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted locations that match a glob pattern."""
    filesystem, path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first data file found under ``location``, if any, without a full listing."""
    filesystem, path = resolve(spark, location)
    entries = filesystem.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        data_file = (
            first_data_file(spark, entry.getPath().toString())
            if entry.isDirectory()
            else name
        )
        if data_file:
            return data_file
    return None


def data_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return a folder's total size, excluding its underscore-prefixed marker and metadata files."""
    filesystem, path = resolve(spark, folder)
    metadata_files = filesystem.globStatus(
        resolve(spark, child(escaped(folder), "_*"))[1]
    )
    return filesystem.getContentSummary(path).getLength() - sum(
        status.getLen() for status in metadata_files
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, path = resolve(spark, source)
    if not filesystem.rename(path, resolve(spark, target)[1]):
        raise OSError(f"'{source}' could not be moved to '{target}'.")


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
