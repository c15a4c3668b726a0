"""Lossless reading and writing of UTF-8 CSV files with a header.

An unquoted empty field is null and ``""`` is an empty string. Values such as ``None`` or ``NA`` are ordinary strings.
Quotes are escaped by doubling, and whitespace and line breaks within a field are preserved.

Files with multiline fields are not splittable, so ``write_csv`` writes the few multiline rows to separate files
and saves the layout as metadata. External files are scanned first to infer their layout.
"""

from __future__ import annotations

import csv
import functools
import operator
import uuid
from collections import defaultdict
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Row,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    count,
    is_valid_utf8,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from trackyard.errors import InputError, naming_unreadable_input
from trackyard.sources import locations
from trackyard.sources.layouts import read_layout, save_layout
from trackyard.sources.locations import child, escaped
from trackyard.sources.schemas import Table
from trackyard.sources.versions import without_success_marker

# Spark reads any field equal to `nullValue` as null, so use a sentinel that never occurs in the data.
_NO_SUCH_TEXT = f"null-{uuid.uuid4().hex}"

# Cap the file size, because a multiline file is read by a single task.
_ROWS_PER_FILE = 1_000_000

# Patterns for a line that ends inside a quoted field, and for a line that starts inside one and closes it.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPENS_FIELD = rf'(?:\A|,)"{_QUOTED_TEXT}\z'
_CLOSES_FIELD = rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)'

# Matches a whitespace-only line, which Spark's CSV reader skips except in multiLine mode.
_BLANK = r"\A[\x00- ]+\z"

# File name prefixes for splittable files (one row per line) and multiline files.
_SPLITTABLE, _MULTILINE = "part", "multiline"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("csv").options(
        **_DIALECT,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("csv").options(
        **_DIALECT,
        multiLine=True,
        nullValue=_NO_SUCH_TEXT,
        enforceSchema=False,
        mode="FAILFAST",
    )


class _CsvLayout(NamedTuple):
    """A file's header line, and whether the file has multiline fields or whitespace-only lines."""

    header: str
    spans_lines: bool
    has_blanks: bool


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder, with metadata on which are splittable. Row order is not preserved."""
    spark = rows.sparkSession
    folder = locations.require_new_folder(rows.sparkSession, folder)
    staging_dir = child(folder.rsplit("/", 1)[0], f".draft-{uuid.uuid4().hex}")
    file_kind = when(_requires_multiline(rows), _MULTILINE).otherwise(_SPLITTABLE)
    try:
        with naming_unreadable_input():
            without_success_marker(
                csv_writer(rows.withColumn("_kind", file_kind))
            ).partitionBy("_kind").save(staging_dir)
        if locations.exists(
            spark, splittable_dir := child(staging_dir, f"_kind={_SPLITTABLE}")
        ):
            locations.move(spark, splittable_dir, folder)
        else:
            empty_df = spark.range(0, numPartitions=1).select(
                *(lit("").alias(name) for name in rows.columns)
            )
            without_success_marker(csv_writer(empty_df)).save(folder)
        multiline_files = locations.glob_locations(
            spark, child(escaped(staging_dir), f"_kind={_MULTILINE}", "*.csv")
        )
        for index, file in enumerate(multiline_files):
            locations.move(spark, file, child(folder, f"{_MULTILINE}-{index:05d}.csv"))
    finally:
        filesystem, staging_path = locations.resolve(spark, staging_dir)
        filesystem.delete(staging_path, True)
    metadata = {
        "header": rows.columns,
        "multiline_files": len(multiline_files),
        "bytes": locations.data_size_bytes(spark, folder),
    }
    save_layout(spark, folder, "csv", metadata)


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read back exactly the rows written by ``write_csv``."""
    dfs = (
        csv_reader(spark)
        .option("multiLine", layout.spans_lines)
        .schema(schema)
        .load(patterns)
        for layout, patterns in _read_recorded_layouts(spark, folder).items()
    )
    return functools.reduce(DataFrame.union, dfs)


def read_csv(
    spark: SparkSession,
    location: str,
    table: Table,
    malformed_column: str | None = None,
) -> DataFrame:
    """Read CSV files with the schema of ``table``, matching each file's header to the declared columns by name.

    Columns may be in any order, extra columns are ignored, and line endings may differ between files. A missing
    ``row_id`` is generated in line order; other missing optional columns are null. A line with a type mismatch or an
    unclosed quote fails the read, unless ``malformed_column`` names a column to capture its raw text. Empty lines
    are skipped, but a whitespace-only line is treated as a single-field row.
    """
    paths_by_layout = _read_recorded_layouts(spark, location) or _infer_layouts(
        spark, location, bool(malformed_column)
    )
    dfs = (
        _read_with_layout(spark, paths, layout, table, malformed_column)
        for layout, paths in paths_by_layout.items()
    )
    df = functools.reduce(DataFrame.unionByName, dfs)
    if "row_id" in table.columns and any(
        "row_id" not in _map_header_columns(layout, table) for layout in paths_by_layout
    ):
        return df.withColumn("row_id", monotonically_increasing_id() + 1)
    return df


def _requires_multiline(rows: DataFrame) -> Column:
    """Build a predicate for rows that a line-based reader would split or skip as blank."""
    string_cols = [
        F.col(_quote_identifier(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    conditions = [col.contains("\n") for col in string_cols] + [
        col.rlike(_BLANK) for col in string_cols if len(rows.columns) == 1
    ]
    return functools.reduce(operator.or_, conditions, lit(False))


def _read_recorded_layouts(
    spark: SparkSession, folder: str
) -> dict[_CsvLayout, list[str]]:
    """Return glob patterns by layout from ``write_csv`` metadata, or ``{}`` if it is missing or the size changed."""
    metadata = read_layout(spark, folder, "csv")
    if not metadata or metadata["bytes"] != locations.data_size_bytes(spark, folder):
        return {}
    header = ",".join(
        '"' + name.replace('"', '""') + '"' for name in metadata["header"]
    )
    file_kinds = (
        [_SPLITTABLE, _MULTILINE] if metadata["multiline_files"] else [_SPLITTABLE]
    )
    return {
        _CsvLayout(header, kind == _MULTILINE, False): [
            child(escaped(folder), f"{kind}-*.csv")
        ]
        for kind in file_kinds
    }


def _infer_layouts(
    spark: SparkSession, location: str, allow_open_quotes: bool
) -> dict[_CsvLayout, list[str]]:
    paths_by_layout = defaultdict(list)
    for file in _inspect(spark, location):
        path = unquote(file.path)
        if file.garbled:
            raise InputError(
                f"The CSV file '{path}' is unreadable: it is not encoded as UTF-8."
            )
        if file.quote_left_open and not allow_open_quotes:
            raise InputError(
                f"The CSV file '{path}' is unreadable: a quote is never closed."
            )
        layout = _CsvLayout(
            file.header, file.spans_lines and not file.quote_left_open, file.has_blanks
        )
        paths_by_layout[layout].append(escaped(path))
    if not paths_by_layout:
        raise InputError(f"The CSV at '{location}' is unreadable: it has no header.")
    return (
        paths_by_layout
        if len(paths_by_layout) > 1
        else {layout: [location] for layout in paths_by_layout}
    )


def _read_with_layout(
    spark: SparkSession,
    paths: list[str],
    layout: _CsvLayout,
    table: Table,
    malformed_column: str | None,
) -> DataFrame:
    """Read files that share a layout. Large files are split across tasks unless they have multiline fields."""
    header_names = _map_header_columns(layout, table)
    if missing_columns := [
        name
        for name in table.columns
        if name not in header_names and name not in table.optional
    ]:
        raise InputError(
            f"The {table.name} CSV at '{paths[0]}' lacks the column(s) {', '.join(missing_columns)}."
        )

    dtypes = {
        header_names[name]: dtype
        for name, dtype in table.columns.items()
        if name in header_names
    }
    extra_columns = [malformed_column] if malformed_column else []
    line_ending = "\r\n" if layout.header.endswith("\r") else "\n"
    reader = csv_reader(spark).options(
        lineSep=line_ending, multiLine=layout.spans_lines
    )
    if malformed_column:
        reader = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=malformed_column
        )
    schema = ", ".join(
        f"{_quote_identifier(name)} {dtypes.get(name, 'string')}"
        for name in _parse_header(layout) + extra_columns
    )
    columns = (
        (
            F.col(_quote_identifier(header_names[name]))
            if name in header_names
            else lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in table.columns.items()
    )
    df = reader.schema(schema).load(paths)
    if layout.has_blanks and not layout.spans_lines:
        first_dtype, *other_dtypes = (
            dtypes.get(name, "string") for name in _parse_header(layout)
        )
        blank_is_valid = first_dtype == "string" and not other_dtypes
        line = F.col("value")
        null = lit(None)
        if not blank_is_valid and not malformed_column:
            raise InputError(
                f"The CSV at '{paths[0]}' is unreadable: a line holds only white space."
            )
        fields = [
            line.try_cast(first_dtype),
            *map(null.cast, other_dtypes),
            *(null if blank_is_valid else line for _ in extra_columns),
        ]
        blank_lines_df = spark.read.text(paths, lineSep=line_ending).filter(
            line.rlike(_BLANK)
        )
        aliased_fields = (
            field.alias(name)
            for field, name in zip(
                fields, _parse_header(layout) + extra_columns, strict=True
            )
        )
        df = df.unionByName(
            blank_lines_df.select(*aliased_fields), allowMissingColumns=True
        )
    return df.select(*columns, *extra_columns)


def _inspect(spark: SparkSession, location: str) -> list[Row]:
    """Scan all lines in one parallel pass and return a metadata row for each non-empty file.

    Lines with an odd number of quotes must alternate between opening and closing a field. Otherwise a quote is
    unclosed, and parsing up to the next quote would merge the rows in between into one field. A lone carriage
    return is an empty line in a CRLF file and whitespace in any other file.
    """
    line = F.col("value")
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines_df = spark.read.text(location, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), position.alias("place"), line
    )
    summary_df = lines_df.groupBy(
        "path", when(has_odd_quotes, F.col("place")).alias("odd_place")
    ).agg(
        F.min(struct("place", line)).alias("first"),
        bool_or(~is_valid_utf8(line)).alias("garbled"),
        bool_or(line.rlike(_BLANK) & (line != "\r")).alias("blank"),
        bool_or(line == "\r").alias("lone_return"),
        bool_or(has_odd_quotes & line.rlike(_OPENS_FIELD)).alias("opens"),
        bool_or(has_odd_quotes & line.rlike(_CLOSES_FIELD)).alias("closes"),
    )
    odd_quote_rank = count("odd_place").over(
        Window.partitionBy("path").orderBy("odd_place")
    )
    is_alternating = isnull("odd_place") | when(
        odd_quote_rank % 2 == 1, F.col("opens")
    ).otherwise(F.col("closes"))
    quotes_balanced = bool_and("in_turn") & (count("odd_place") % 2 == 0)
    grouped_by_file = summary_df.withColumn("in_turn", is_alternating).groupBy("path")
    header = F.min("first")["value"]
    metadata_df = grouped_by_file.agg(
        header.alias("header"),
        bool_or("garbled").alias("garbled"),
        bool_or("opens").alias("spans_lines"),
        (bool_or("blank") | (bool_or("lone_return") & ~header.endswith("\r"))).alias(
            "has_blanks"
        ),
        (bool_or("opens") & ~quotes_balanced).alias("quote_left_open"),
    )
    return sorted(metadata_df.collect())


def _parse_header(layout: _CsvLayout) -> list[str]:
    return [
        name or _NO_SUCH_TEXT for name in next(csv.reader([layout.header.rstrip("\r")]))
    ]


def _map_header_columns(layout: _CsvLayout, table: Table) -> dict[str, str]:
    """Map canonical column names to the names used in the file's header."""
    return {
        table.aliases.get(name.lower(), name.lower()): name
        for name in _parse_header(layout)
    }


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
