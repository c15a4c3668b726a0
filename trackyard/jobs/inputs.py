"""Readers for job inputs that support multiple sources, such as a stored table or a folder of files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, lower, regexp_extract, xxhash64

from trackyard.conventions import AUDIO_EXTENSIONS
from trackyard.errors import InputError
from trackyard.functions.codecs import decode_to_wav
from trackyard.operators.rhythm import mark_as_indexed
from trackyard.sources import versions
from trackyard.sources.buckets import read_bucket_spec, read_bucketed
from trackyard.sources.folders import list_folders, with_contents
from trackyard.sources.schemas import DOWNLOAD_REPORT, ONSET_FRAMES, STORED_FILES
from trackyard.sources.scratch import materialize
from trackyard.sources.tables import identity, read_table

DEFAULT_HEADERS: Mapping[str, str] = MappingProxyType({})


def read_report(
    spark: SparkSession, location: str, headers: Mapping[str, str] = DEFAULT_HEADERS
) -> DataFrame:
    """Read a download report. For CSV files from other tools, ``headers`` maps their headers to report columns."""
    return read_table(spark, location, DOWNLOAD_REPORT.with_headers(headers))


def read_onsets(spark: SparkSession, location: str) -> DataFrame:
    """Read onset frames from a raw table or from the bucketed index written by ``index_frames``."""
    current_location = versions.resolve_current_location(spark, location)
    if read_bucket_spec(spark, current_location):
        return mark_as_indexed(read_bucketed(spark, current_location))
    return read_table(spark, location, ONSET_FRAMES)


def read_listing(
    spark: SparkSession,
    listing: str | None,
    root: str | None,
    folders: Iterable[str] = ("",),
) -> DataFrame:
    """Read the stored ``listing``, or scan ``folders`` under ``root`` once and materialize the result."""
    if (listing is None) == (root is None):
        raise InputError("Give either a storage listing or a real folder.")
    return (
        read_table(spark, listing, STORED_FILES)
        if listing
        else materialize(list_folders(spark, root, folders))
    )


def read_audio(
    spark: SparkSession,
    listing: str | None,
    folder: str | None,
    decode: bool = False,
    extensions: Sequence[str] = AUDIO_EXTENSIONS,
) -> DataFrame:
    """Read the audio files from the stored ``listing`` or from ``folder``, with their bytes in the ``wav`` column.

    With ``decode``, compressed formats are decoded to WAV using FFmpeg.
    """
    return with_audio(list_audio(spark, listing, folder, extensions), folder, decode)


def list_audio(
    spark: SparkSession,
    listing: str | None,
    folder: str | None,
    extensions: Sequence[str] = AUDIO_EXTENSIONS,
) -> DataFrame:
    """List the audio files without opening them, so callers can filter cheaply before loading their contents."""
    files = read_listing(spark, listing, folder)
    extension = lower(regexp_extract("file_name", r"\.[^.]*\z", 0))
    return files.filter(
        col("wav").isNotNull()
        if listing
        else ~col("is_dir") & extension.isin(*extensions)
    )


def compute_audio_fingerprint(
    spark: SparkSession, listing: str | None, folder: str | None
) -> int | None:
    """Return a hash for detecting changes to the stored ``listing`` or to the audio files in ``folder``."""
    if listing:
        return identity(spark, listing)
    metadata_hash = xxhash64(lit(folder), "file_name", "size_bytes", "modified_at")
    return list_audio(spark, listing, folder).agg(bit_xor(metadata_hash)).first()[0]


def with_audio(files: DataFrame, folder: str | None, decode: bool) -> DataFrame:
    """Return the files from ``list_audio`` with their bytes in the ``wav`` column."""
    files = with_contents(files, folder, "wav") if folder else files
    return decode_to_wav(files) if decode else files
