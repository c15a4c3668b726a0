"""Bucketed, sorted Parquet tables with sidecar metadata, readable without a metastore.

Spark only reads bucketing information from its catalog, so a folder is temporarily registered as an external table
while it is written or its scan is planned. Dropping the external table does not delete its files.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trackyard.errors import naming_unreadable_input
from trackyard.sources import locations
from trackyard.sources.layouts import read_layout, save_layout
from trackyard.sources.versions import without_success_marker


class BucketSpec(NamedTuple):
    """Rows are hashed by ``keys`` into ``buckets`` files, each sorted by ``keys`` and then by ``order``."""

    buckets: int
    keys: Sequence[str]
    order: Sequence[str]


def save_bucketed(df: DataFrame, folder: str, bucket_spec: BucketSpec) -> None:
    """Write one file per bucket to a new folder. Input with matching partitioning is not shuffled again."""
    spark, (num_buckets, keys, sort_columns) = df.sparkSession, bucket_spec
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys, *sort_columns)
    )
    with _temporary_catalog_table(spark) as name, naming_unreadable_input():
        without_success_marker(writer).format("parquet").option(
            "path", locations.require_new_folder(spark, folder)
        ).saveAsTable(name)
    save_layout(
        spark,
        folder,
        "buckets",
        {"ddl": df.schema.toNullable().toDDL(), **bucket_spec._asdict()},
    )


def read_bucket_spec(spark: SparkSession, folder: str) -> BucketSpec | None:
    metadata = read_layout(spark, folder, "buckets")
    return metadata and BucketSpec(*(metadata[name] for name in BucketSpec._fields))


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a bucketed table so that Spark can group, join and sort on its bucket keys without a shuffle."""
    metadata = read_layout(spark, folder, "buckets")
    location = (
        locations.qualify_location(spark, folder)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({metadata['ddl']}) USING parquet CLUSTERED BY ({', '.join(metadata['keys'])}) "
            f"SORTED BY ({', '.join(metadata['keys'] + metadata['order'])}) INTO {metadata['buckets']} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(name)


@contextlib.contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"trackyard_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
