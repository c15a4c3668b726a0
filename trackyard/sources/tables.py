"""Load tables with their declared schemas from a data directory or any job input location."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    bool_or,
    json_object_keys,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackyard.errors import InputError, naming_unreadable_input
from trackyard.sources import locations, versions
from trackyard.sources.csv_files import read_csv
from trackyard.sources.schemas import Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return locations.child(data_dir, f"{table.name}.parquet")


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def locate(spark: SparkSession, location: str, table: Table) -> tuple[str, str]:
    """Resolve ``location`` to its data path and file format (csv, json or parquet)."""
    if not locations.exists(spark, location):
        raise InputError(
            f"The {table.name} input is missing: nothing lies at '{location}'."
        )
    data_path = versions.resolve_current_location(spark, location)
    sample_file = locations.first_data_file(spark, data_path)
    if sample_file is None:
        raise InputError(f"The {table.name} input at '{location}' holds no data files.")
    extensions = sample_file.lower().split(".")[1:]
    return data_path, next(
        (fmt for fmt in ("parquet", "csv", "json") if fmt in extensions), "parquet"
    )


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a Parquet, CSV or JSON Lines file or directory, or a versioned table written by another job."""
    data_path, file_format = locate(spark, location, table)
    if file_format == "csv":
        return read_csv(spark, data_path, table)
    _validate_columns(spark, data_path, file_format, table)
    return (
        spark.read.schema(table.ddl)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(data_path)
    )


def identity(spark: SparkSession, location: str) -> int | None:
    """Return a fingerprint of a table's file paths, sizes and modification times, for change detection."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(versions.resolve_current_location(spark, location))
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def from_records(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a fitted model, from in-memory records. Reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _validate_columns(
    spark: SparkSession, data_path: str, file_format: str, table: Table
) -> None:
    """Raise if required columns are missing. Spark would read them as null and silently accept the wrong table."""
    required_cols = [
        name for name in table.columns if name not in table.optional or name == "row_id"
    ]
    with naming_unreadable_input():
        if file_format == "parquet":
            present_cols = {
                name.lower() for name in spark.read.parquet(data_path).columns
            }
        else:
            keys_df = spark.read.text(data_path).select(
                json_object_keys("value").alias("keys")
            )
            presence_flags = keys_df.agg(
                *(bool_or(array_contains("keys", name)) for name in required_cols)
            ).first()
            present_cols = {
                name
                for name, is_present in zip(required_cols, presence_flags)
                if is_present is not False
            }
    if missing_cols := [name for name in required_cols if name not in present_cols]:
        raise InputError(
            f"The {table.name} input at '{data_path}' lacks the column(s) {', '.join(missing_cols)}."
        )
