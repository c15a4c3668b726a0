"""Per-playlist pipeline coverage, from listed videos through to tempo analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.ordering import exact_median
from trackyard.functions.names import beat_report_name
from trackyard.operators.storage import filter_files_in_folders
from trackyard.sources.scratch import materialize


def find_stored_tracks(
    report: DataFrame, listing: DataFrame, audio_folder: str
) -> DataFrame:
    """Return the playlist report's downloads that exist in ``audio_folder``, with ``track_id`` and ``result_name``."""
    stored = (
        filter_files_in_folders(listing, audio_folder)
        .groupBy("file_name")
        .agg(F.min("file_id").alias("track_id"))
    )
    downloaded = stored.join(
        report.select("file_name").distinct(), "file_name", "left_semi"
    )
    return downloaded.withColumn("result_name", beat_report_name(col("file_name")))


def beat_coverage(
    playlists: DataFrame, report: DataFrame, tracks: DataFrame, tempo: DataFrame
) -> DataFrame:
    """Summarise each playlist's distinct videos, downloads, stored and analysed files, beats and median tempo.

    Failed playlists are included. A file is counted once in each playlist that contains it. ``coverage`` is the
    fraction of stored files that were analysed.
    """
    downloads = report.select("playlist_url", "file_name").dropna().distinct()
    files = materialize(
        skew_join(downloads, tracks.join(tempo, "track_id", "left"), "file_name")
    )
    file_stats = files.groupBy("playlist_url").agg(
        count("*").alias("downloads"),
        count("track_id").alias("stored"),
        count("beats").alias("analysed"),
        F.sum("beats").alias("beats"),
    )
    videos = (
        report.filter("video_url != ''")
        .groupBy("playlist_url")
        .agg(count_distinct("video_url").alias("videos"))
    )
    return (
        playlists.select("playlist_url")
        .distinct()
        .join(videos, "playlist_url", "left")
        .join(file_stats, "playlist_url", "left")
        .fillna(0)
        .join(
            exact_median(files, ["playlist_url"], "bpm", "median_bpm"),
            "playlist_url",
            "left",
        )
        .withColumn("coverage", try_divide("analysed", "stored"))
    )
