"""Sidecar metadata files that record how a table was written, so readers do not have to infer its layout."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from trackyard.sources.locations import child, is_folder, resolve


def save_layout(spark: SparkSession, folder: str, kind: str, metadata: dict) -> None:
    """Atomically write a new table's layout metadata to a file that Spark's readers ignore."""
    filesystem, metadata_path = resolve(spark, _layout_path(folder, kind))
    temp_path = metadata_path.suffix(f".{uuid.uuid4().hex}")
    output_stream = filesystem.create(temp_path, False)
    try:
        output_stream.write(json.dumps(metadata, indent=2).encode())
    finally:
        output_stream.close()
    if filesystem.exists(metadata_path) or not filesystem.rename(
        temp_path, metadata_path
    ):
        filesystem.delete(temp_path, False)
        raise FileExistsError(f"The folder '{folder}' has a {kind} record already.")


def read_layout(spark: SparkSession, folder: str, kind: str) -> dict | None:
    """Return the layout metadata of the given kind, or ``None`` if it does not exist."""
    filesystem, metadata_path = resolve(spark, _layout_path(folder, kind))
    if not is_folder(spark, folder) or not filesystem.exists(metadata_path):
        return None
    input_stream = filesystem.open(metadata_path)
    try:
        return json.loads(input_stream.readAllBytes())
    finally:
        input_stream.close()


def _layout_path(folder: str, kind: str) -> str:
    return child(folder, f"_{kind}.json")
