"""An append-only folder of raw files, tracked across runs by a manifest table.

The manifest is a sequence of entries in the ``_manifest`` subfolder. Each entry is either a delta of the files
committed by one run or a full snapshot. Listing the contents is a parallel scan of a few Parquet folders, regardless
of the number of files. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trackyard.sources import locations, versions
from trackyard.sources.folders import MANIFEST, list_folders, sanitize_file_name
from trackyard.sources.named_files import (
    COMMIT_MARKER,
    STAGING_DIR,
    publish_files,
    stage_files,
)
from trackyard.sources.tables import from_records

_FILES = "file_name string, size_bytes bigint"
_ADDED, _ALL = "added", "all"


class ManagedFolder:
    """A manifest-backed folder. Opening it recovers any run that committed but did not finish publishing its files.

    The folder itself is listed only if it has no manifest yet or ``rescan`` is set. Otherwise the manifest is the
    source of truth, so use ``rescan`` after manually adding or deleting files. Entries are compacted into a snapshot
    once their number exceeds ``max_entries``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rescan: bool = False,
        max_entries: int = 32,
    ):
        self.spark = spark
        self.location = locations.qualify_location(spark, location)
        published_entries = self._marked(versions.SUCCESS_MARKER)
        for entry in sorted(set(self._marked(COMMIT_MARKER)) - set(published_entries)):
            self._publish(entry)
        entries = self._current_entries()
        if (rescan or not entries) and locations.is_folder(spark, location):
            self._save_all(
                list_folders(spark, location).filter(col("file_name") != MANIFEST)
            )
        elif len(entries) > max_entries:
            self._save_all(self.files())

    def files(self) -> DataFrame:
        """Return each tracked file's ``file_name`` and ``size_bytes``. Later additions do not affect the result."""
        if entries := self._current_entries():
            return self.spark.read.schema(_FILES).parquet(
                *map(locations.escaped, entries)
            )
        return from_records(self.spark, [], _FILES)

    def lacking(self, rows: DataFrame, name: Column) -> DataFrame:
        """Return the rows whose sanitized ``name`` is not in the manifest."""
        return self._without_known(
            rows.withColumn("_stored_as", sanitize_file_name(name)), "_stored_as"
        ).drop("_stored_as")

    def add(self, chunks_df: DataFrame, order_by: str | None = None) -> int:
        """Write the ``content`` of each ``file_name`` not yet in the manifest and return the number of files added.

        With ``order_by``, a file may consist of multiple chunks, which are streamed in that order. No file becomes
        visible until all files are fully written and committed.
        """
        chunks_df = self._without_known(
            chunks_df.withColumn("file_name", sanitize_file_name(col("file_name"))),
            "file_name",
        )
        if order_by:
            chunks_df = chunks_df.repartition("file_name").sortWithinPartitions(
                "file_name", order_by
            )
        entry = self._new_entry(_ADDED)
        stage_files(chunks_df, entry)
        added_count = self._publish(entry)
        filesystem, staging_path = locations.resolve(
            self.spark, locations.child(entry, STAGING_DIR)
        )
        filesystem.delete(staging_path, True)
        return added_count

    def _without_known(self, rows: DataFrame, join_key: str) -> DataFrame:
        return rows.join(
            self.files().select(col("file_name").alias(join_key)), join_key, "left_anti"
        )

    def _publish(self, entry: str) -> int:
        added_count = publish_files(self.spark, entry, self.location)
        versions.mark_committed(self.spark, entry)
        return added_count

    def _save_all(self, files: DataFrame) -> None:
        versions.save_with_success_marker(
            files.select("file_name", "size_bytes").write.format("parquet"),
            self._new_entry(_ALL),
        )

    def _current_entries(self) -> list[str]:
        """Return the entries from the latest full snapshot onward, or all entries if there is no snapshot."""
        entries = self._marked(versions.SUCCESS_MARKER)
        snapshot_indices = [
            index
            for index, entry in enumerate(entries)
            if entry.rsplit("-", 1)[1].startswith(_ALL)
        ]
        return entries[max(snapshot_indices, default=0) :]

    def _new_entry(self, kind: str) -> str:
        version = (
            max(
                map(versions.folder_number, self._marked(versions.SUCCESS_MARKER)),
                default=0,
            )
            + 1
        )
        return locations.child(
            self.location,
            MANIFEST,
            f"entry-{version:08d}-{kind}_{uuid.uuid4().hex[:8]}",
        )

    def _marked(self, marker: str) -> list[str]:
        pattern = locations.child(
            locations.escaped(self.location), MANIFEST, "entry-*", marker
        )
        return [
            path.removesuffix(f"/{marker}")
            for path in locations.glob_locations(self.spark, pattern)
        ]
