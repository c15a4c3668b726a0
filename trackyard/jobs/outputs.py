"""Shared job output utilities: save versioned tables, collect metrics during writes, and report results."""

from __future__ import annotations

import contextlib
import hashlib
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from trackyard.algorithms.joins import with_outranked_flag
from trackyard.sources import versions
from trackyard.sources.csv_files import read_written_csv, write_csv
from trackyard.sources.folders import write_files
from trackyard.sources.locations import child
from trackyard.sources.managed_folder import ManagedFolder

log = logging.getLogger("trackyard")


@dataclass(frozen=True)
class JobResult:
    """A job's main DataFrame, its output locations keyed by name, and its summary metrics."""

    rows: DataFrame
    outputs: dict[str, str]
    totals: dict[str, float | str | None]


class JobOutput:
    """The output folder of a job run. Each table save writes a new version and returns it as read back from storage.

    Aggregates passed as keyword arguments are observed during the write and added to ``totals`` without an extra scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.outputs: dict[str, str] = {}
        self.totals: dict[str, float | str | None] = {}
        self._stage_tag = ""

    def location(self, name: str) -> str:
        return child(self.folder, name)

    def version(self, name: str) -> int:
        """Return the latest version number of the named table, including versions saved by previous runs."""
        return versions.latest_version_number(self.spark, self.location(name))

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of a Parquet table in the output folder."""
        return self.spark.read.parquet(
            versions.resolve_current_location(self.spark, self.location(name))
        )

    def save_table(
        self, name: str, rows: DataFrame, *partition_by: str, **totals: Column
    ) -> DataFrame:
        with self._counting(rows, totals) as observed:
            writer = _parquet_writer(observed).partitionBy(*partition_by)
            self.outputs[name] = versions.save_version(
                self.spark, writer, self.location(name)
            )
        return self.spark.read.schema(rows.schema).parquet(self.outputs[name])

    def save_csv(self, name: str, rows: DataFrame, **totals: Column) -> DataFrame:
        with self._counting(rows, totals) as observed, self.new_version(name) as folder:
            write_csv(observed, folder)
        return read_written_csv(self.spark, folder, rows.schema)

    def stage(
        self, name: str, compute: Callable[[], DataFrame], *inputs: object
    ) -> DataFrame:
        """Reuse the latest version of the named table if its inputs are unchanged; otherwise compute and save it.

        ``inputs`` are fingerprints and settings. The cache key also includes the inputs of the run's earlier stages.
        """
        self._stage_tag = hashlib.sha256(
            repr((self._stage_tag, name, inputs)).encode()
        ).hexdigest()[:16]
        version_paths = versions.list_versions(self.spark, self.location(name))
        if version_paths and version_paths[-1].rsplit("-", 1)[1].startswith(
            self._stage_tag
        ):
            log.info("Reusing the finished %s.", name)
        else:
            version_paths.append(
                versions.save_version(
                    self.spark,
                    _parquet_writer(compute()),
                    self.location(name),
                    self._stage_tag,
                )
            )
        self.outputs[name] = version_paths[-1]
        return self.spark.read.parquet(version_paths[-1])

    @contextlib.contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield a new version folder for files that Spark's writers cannot produce, and commit it on success."""
        self.outputs[name] = versions.next_version_path(self.spark, self.location(name))
        yield self.outputs[name]
        versions.mark_committed(self.spark, self.outputs[name])

    def save_files(
        self, name: str, rows: DataFrame, name_col: str, content_col: str, owner: str
    ) -> None:
        """Write one file per distinct ``name_col`` value, using a new version to exclude files from previous runs."""
        with self.new_version(name) as folder:
            self.totals[f"new_{name}"] = write_files(
                self.owned_files(name, rows, name_col, content_col, owner), folder
            )

    def owned_files(
        self, name: str, rows: DataFrame, name_col: str, content_col: str, owner: str
    ) -> DataFrame:
        """Deduplicate by ``name_col``, keeping the row with the lowest ``owner``. Report the others as collisions."""
        files = rows.select(name_col, content_col, owner).toDF(
            "file_name", "content", owner
        )
        files = with_outranked_flag(files, "file_name", owner)
        report_name = f"{name}_collisions"
        self.save_csv(
            report_name,
            files.filter("outranked").select(owner, "file_name"),
            **{report_name: count("*")},
        )
        return files.filter("NOT outranked")

    def managed_folder(
        self, name: str, location: str | None = None, rescan: bool = False
    ) -> ManagedFolder:
        """Return a managed folder shared across runs, located under the output folder by default."""
        self.outputs[name] = location or self.location(name)
        return ManagedFolder(self.spark, self.outputs[name], rescan)

    def include(self, job_result: JobResult, prefix: str = "") -> DataFrame:
        """Merge another job's outputs and totals into this run's, and return that job's rows."""
        self.outputs.update(
            {prefix + name: value for name, value in job_result.outputs.items()}
        )
        self.totals.update(
            {prefix + name: value for name, value in job_result.totals.items()}
        )
        return job_result.rows

    def result(self, rows: DataFrame) -> JobResult:
        for name, value in (self.outputs | self.totals).items():
            log.info("%s: %s", name, value)
        return JobResult(rows, self.outputs, self.totals)

    @contextlib.contextmanager
    def _counting(
        self, rows: DataFrame, totals: dict[str, Column]
    ) -> Iterator[DataFrame]:
        observation = Observation()
        yield (
            rows.observe(
                observation, *(total.alias(label) for label, total in totals.items())
            )
            if totals
            else rows
        )
        self.totals.update(observation.get if totals else {})


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    # By default Parquet buffers 100 rows before checking the page size, and one row may hold megabytes of audio.
    return rows.write.format("parquet").option("parquet.page.size.row.check.min", 4)
