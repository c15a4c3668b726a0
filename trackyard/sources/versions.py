"""Versioned tables with atomic full overwrites.

Each write goes to a new ``version-*`` directory under the table's location and is committed by its ``_SUCCESS``
marker. Readers use the latest committed version. A job can therefore read and overwrite the same table, an
interrupted write leaves either the old or the new version, and nothing is renamed or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrameWriter, SparkSession

from trackyard.errors import InputError, naming_unreadable_input
from trackyard.sources.locations import child, glob_locations, resolve

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def save_with_success_marker(writer: DataFrameWriter, folder: str) -> None:
    """Write to a new directory with a ``_SUCCESS`` marker, even if the cluster disables these markers."""
    with naming_unreadable_input():
        writer.option(_SUCCESS_MARKER_CONF, "true").save(folder)


def without_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Disable the ``_SUCCESS`` marker so more files can be added before ``mark_committed`` commits the version."""
    return writer.option(_SUCCESS_MARKER_CONF, "false")


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the committed directories matching a glob pattern, sorted by name."""
    return [
        marker.removesuffix("/" + SUCCESS_MARKER)
        for marker in glob_locations(spark, child(pattern, SUCCESS_MARKER))
    ]


def folder_number(folder: str) -> int:
    """Parse the number from a directory name of the form ``label-number-tag``."""
    return int(folder.split("-")[-2])


def list_versions(spark: SparkSession, location: str) -> list[str]:
    """Return the paths of a table's committed versions, oldest first."""
    return list_committed_folders(spark, child(location, "version-*"))


def resolve_current_location(spark: SparkSession, location: str) -> str:
    """Return the path of the latest committed version, or ``location`` itself if the table is unversioned."""
    committed_versions = list_versions(spark, location)
    if not committed_versions and glob_locations(spark, child(location, "version-*")):
        raise InputError(f"The table at '{location}' has no finished version.")
    return committed_versions[-1] if committed_versions else location


def next_version_path(spark: SparkSession, location: str, tag: str = "") -> str:
    """Return a unique path for the next version, with ``tag`` prepended to its random suffix."""
    return child(
        location,
        f"version-{latest_version_number(spark, location) + 1:08d}-{tag}{uuid.uuid4().hex[:8]}",
    )


def save_version(
    spark: SparkSession, writer: DataFrameWriter, location: str, tag: str = ""
) -> str:
    """Save the next version of a table and return its path."""
    version_path = next_version_path(spark, location, tag)
    save_with_success_marker(writer, version_path)
    return version_path


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Commit a version whose files were not written by Spark by creating its ``_SUCCESS`` marker."""
    filesystem, marker_path = resolve(spark, child(folder, SUCCESS_MARKER))
    filesystem.createNewFile(marker_path)


def latest_version_number(spark: SparkSession, location: str) -> int:
    """Return the latest committed version number, or 0 if there is none."""
    committed_versions = list_versions(spark, location)
    return folder_number(committed_versions[-1]) if committed_versions else 0
