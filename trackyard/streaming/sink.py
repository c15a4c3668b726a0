"""A Parquet sink for streaming updates whose write cost scales with the update size, not the table size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from trackyard.sources.locations import child
from trackyard.sources.tables import from_records
from trackyard.sources.versions import (
    list_committed_folders,
    folder_number,
    save_with_success_marker,
)


@dataclass(frozen=True)
class MergeRules:
    """A table's name, schema and aggregations for merging rows with the same key.

    ``merge`` maps each value column to its aggregate function, such as sum for counts or max for
    an upsert. All other columns form the key.
    """

    name: str
    ddl: str
    merge: Mapping[str, Callable[[str], Column]]

    def table(self, spark: SparkSession, output: str) -> MergedTable:
        """Return the table defined by these rules under a job's output folder."""
        return MergedTable(spark, child(output, self.name), self)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table in which each micro-batch appends a folder of partial aggregates.

    Writes are idempotent per batch, giving exactly-once results across restarts. Every ``fold`` folders are
    compacted into one, and every ``fold`` of those are compacted in turn, so readers open few folders.
    Reads are safe at any time, including during writes.
    """

    spark: SparkSession
    location: str
    rules: MergeRules
    fold: int = 16

    @property
    def checkpoint(self) -> str:
        """The streaming checkpoint location, inside the table folder so that it stays with the data."""
        return child(self.location, "_checkpoint")

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Merge and write one micro-batch, run compaction if due, and return the batch's saved rows."""
        batch_path = self._save(df, batch_id, batch_id)
        batches_to_compact = 1
        while (batch_id + 1) % (batches_to_compact * self.fold) == 0:
            batches_to_compact *= self.fold
        if batches_to_compact > 1:
            first_batch_id = batch_id + 1 - batches_to_compact
            self._save(
                self._load(self._parts(first_batch_id)), first_batch_id, batch_id
            )
        return self._load([batch_path])

    def read(self, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Read the current table, applying the optional ``keep`` key filter before merging."""
        paths = self._parts()
        df = keep(self._load(paths)) if keep else self._load(paths)
        return self._merged(df) if len(paths) > 1 else df

    @property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.rules.ddl)

    @property
    def _key(self) -> list[str]:
        return [name for name in self._schema.names if name not in self.rules.merge]

    @property
    def _values(self) -> list[Column]:
        return [
            agg_func(name).alias(name) for name, agg_func in self.rules.merge.items()
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = self._values
        merged_df = (
            df.groupBy(self._key).agg(*agg_exprs)
            if agg_exprs
            else df.select(self._key).distinct()
        )
        return merged_df.to(self._schema)

    def _save(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> str:
        path = child(
            self._starting_at(first_batch_id),
            f"to-{last_batch_id:010d}-{uuid.uuid4().hex[:8]}",
        )
        save_with_success_marker(self._writer(df).format("parquet"), path)
        return path

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for the merged rows, sorted by key within each partition."""
        return self._merged(df).sortWithinPartitions(self._key).write

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return from_records(self.spark, [], self.rules.ddl)
        return self.spark.read.schema(self.rules.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _parts(self, first_batch_id: int = 0) -> list[str]:
        """List committed folders that cover each batch once, taking the widest range from each start ID."""
        paths = []
        while committed := list_committed_folders(
            self.spark, child(self._starting_at(first_batch_id), "to-*")
        ):
            paths.append(committed[-1])
            first_batch_id = folder_number(committed[-1]) + 1
        return paths

    def _starting_at(self, first_batch_id: int) -> str:
        return child(self.location, f"from-{first_batch_id:010d}")
