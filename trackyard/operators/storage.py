"""Storage listing queries: folder filters, temporary file cleanup and reconciliation of songs with stored files."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    replace,
    sort_array,
    substr,
    when,
)

from trackyard.algorithms.joins import skew_join, with_match_flag
from trackyard.conventions import TEMP_PREFIX, Folder, Status
from trackyard.functions.names import (
    full_stem,
    is_audio_name,
    track_to_search_text,
    strip_temp_prefix,
)
from trackyard.functions.nulls import all_not_null
from trackyard.operators.downloads import with_search_request


def matches_any_folder(path: Column, *folders: str) -> Column:
    """Check whether ``path`` matches any of the folders. A folder with a leading ``*`` matches by suffix."""
    suffix_matches = (
        path.endswith(folder[1:]) for folder in folders if folder.startswith("*")
    )
    return functools.reduce(operator.or_, suffix_matches, path.isin(*folders))


def filter_files_in_folders(listing: DataFrame, *folders: str) -> DataFrame:
    """Keep regular files directly inside the given folders."""
    return listing.filter(matches_any_folder(col("folder"), *folders) & ~col("is_dir"))


def filter_audio_files(listing: DataFrame, *folders: str) -> DataFrame:
    """Keep files in the given folders that have a lowercase audio extension."""
    return filter_files_in_folders(listing, *folders).filter(
        is_audio_name(col("file_name"))
    )


def filter_temporary_files(
    listing: DataFrame, folders: Sequence[str] = Folder.CATALOGUE
) -> DataFrame:
    """Keep downloads whose file name still has the temporary prefix."""
    return filter_files_in_folders(listing, *folders).filter(
        col("file_name").startswith(TEMP_PREFIX)
    )


def group_temporary_files(
    listing: DataFrame, folders: Sequence[str] = Folder.CATALOGUE
) -> DataFrame:
    """Group temporary files by folder and stem, returning their extensions and total size.

    File names are unique within a folder, so the groups stay small.
    """
    stem = full_stem(col("file_name"))
    extension = substr("file_name", length(stem) + 1)
    downloads = filter_temporary_files(listing, folders).groupBy(
        "folder", stem.alias("stem")
    )
    return downloads.agg(
        sort_array(collect_set(extension)).alias("extensions"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def build_cleanup_plan(
    listing: DataFrame, folders: Sequence[str] = Folder.CATALOGUE
) -> DataFrame:
    """Assign an action to each temporary file: ``keep`` an MP3, ``delete`` its other formats, ``leave`` the rest."""
    is_mp3 = col("file_name").endswith(".mp3")
    files = filter_temporary_files(listing, folders).select(
        "file_id", "folder", "file_name", full_stem(col("file_name")).alias("stem")
    )
    groups = files.groupBy("folder", "stem").agg(
        count("*").alias("group_size"), bool_or(is_mp3).alias("has_mp3")
    )
    action = when(is_mp3, "keep").when(col("has_mp3"), "delete").otherwise("leave")
    return skew_join(files, groups, ["folder", "stem"]).select(
        *files.columns, "group_size", action.alias("action")
    )


def search_text_from_file_name(file_name: Column) -> Column:
    """Derive the original search text from a download's file name."""
    return track_to_search_text(replace(full_stem(file_name), lit(TEMP_PREFIX)))


def verify_report(
    report: DataFrame, listing: DataFrame, folders: Sequence[str] = Folder.CATALOGUE
) -> DataFrame:
    """Flag report rows as ``matched`` and set their status to verified if their MP3 exists under a temporary name."""
    mp3_files = filter_temporary_files(listing, folders).filter(
        col("file_name").endswith(".mp3")
    )
    search_text = search_text_from_file_name(col("file_name"))
    flagged = with_match_flag(
        report, mp3_files.select(search_text.alias("texto_buscado")), "matched"
    )
    return flagged.withColumn(
        "status", when(col("matched"), Status.VERIFIED).otherwise(col("status"))
    )


def check_catalogue_files(catalogue: DataFrame, listing: DataFrame) -> DataFrame:
    """Classify each song's file as ``final``, ``temporary`` or ``absent``, and count the searches sharing its path."""
    path_keys = ["folder", "file_name"]
    requests = with_search_request(catalogue).filter(all_not_null("folder"))
    search_counts = requests.groupBy(path_keys).agg(
        count_distinct("texto_buscado").alias("claimants")
    )

    final = filter_files_in_folders(listing, *Folder.CATALOGUE).select(
        *path_keys, col("file_id").alias("final")
    )
    temporary = filter_temporary_files(listing).select(
        "folder",
        strip_temp_prefix(col("file_name")).alias("file_name"),
        col("file_id").alias("temporary"),
    )
    stored = (
        final.unionByName(temporary, allowMissingColumns=True)
        .groupBy(path_keys)
        .agg(F.min("final").alias("final"), F.min("temporary").alias("temporary"))
    )
    state = (
        when(isnotnull("final"), "final")
        .when(isnotnull("temporary"), "temporary")
        .otherwise("absent")
    )
    return skew_join(
        requests, search_counts.join(stored, path_keys, "left"), path_keys
    ).select(
        "row_id",
        *path_keys,
        state.alias("file_state"),
        coalesce("final", "temporary").alias("file_id"),
        "claimants",
    )
