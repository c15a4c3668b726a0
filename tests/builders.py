"""Helpers for building small test inputs and reading outputs independently of the library under test."""

from __future__ import annotations

import csv
import io
import wave
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackyard.sources import schemas

ALL_TABLES = {table.name: table for table in schemas.STORED_TABLES}

# Falls in the DST gap of the test time zone: clocks jump from 02:00 to 03:00 on this day.
START = datetime(2025, 3, 9, 2)

_ID_COLUMNS = (
    "row_id",
    "lookup_id",
    "page_id",
    "search_id",
    "fetch_id",
    "file_id",
    "clip_id",
)
_DEFAULTS = {
    "chart_id": 1,
    "market": "Brazil",
    "is_dir": False,
    "status": "Sucesso (Verificado)",
    "clip_no": 0,
}


def at(minutes: float = 0, **kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **kwargs)


def build_arrow_table(table: schemas.Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling in sequential IDs and defaults for the other non-nullable columns."""
    timestamps = {
        name: START for name, dtype in table.columns.items() if dtype == "timestamp_ntz"
    }
    records = [
        dict.fromkeys(_ID_COLUMNS, row_id) | _DEFAULTS | timestamps | row
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(table.ddl)))


def write_table(path: Path, table: schemas.Table, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each named table to ``folder`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", ALL_TABLES[name], rows)
    return str(folder)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def hits(*results: tuple | None) -> list:
    return [hit and {"link": hit[0], "title": hit[1]} for hit in results]


def make_wav_bytes(samples, rate: int = 1000) -> bytes:
    """Encode samples (one row per frame) as WAV bytes using the standard library."""
    samples = np.asarray(samples, "<i2")
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams(
            (samples.shape[1] if samples.ndim > 1 else 1, 2, rate, 0, "NONE", "")
        )
        writer.writeframes(samples.tobytes())
    return buffer.getvalue()


def read_wav(data: bytes) -> tuple[int, np.ndarray]:
    """Decode WAV bytes using the standard library and return the sample rate and frames."""
    with wave.open(io.BytesIO(data)) as reader:
        frames = np.frombuffer(reader.readframes(reader.getnframes()), "<i2")
        return reader.getframerate(), frames.reshape(-1, reader.getnchannels())


def read_csv_rows(folder: str) -> list[dict]:
    """Read all rows from a CSV output directory using the standard library."""
    texts = [path.read_bytes().decode() for path in sorted(Path(folder).glob("*.csv"))]
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
