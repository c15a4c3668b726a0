"""Mapping of well-matched downloads to each song's stored audio file and beat analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from trackyard.algorithms.joins import skew_join
from trackyard.conventions import Folder
from trackyard.operators.storage import filter_audio_files, search_text_from_file_name

ANALYSED, NO_SIGNAL, NO_AUDIO = BEAT_STATES = ("analysed", "no_signal", "no_audio")


def get_matched_songs(good_matches: DataFrame) -> DataFrame:
    """Return one row per searched song with its highest similarity score."""
    return good_matches.groupBy("texto_buscado").agg(
        F.max("similaridade").alias("similaridade")
    )


def find_song_tracks(songs: DataFrame, listing: DataFrame) -> DataFrame:
    """Find audio files in the catalogue and selected folders whose name matches one of the songs."""
    files = filter_audio_files(listing, *Folder.CATALOGUE, Folder.SELECTED).select(
        search_text_from_file_name(col("file_name")).alias("texto_buscado"),
        col("file_id").alias("track_id"),
        "folder",
        "file_name",
    )
    return skew_join(files, songs, "texto_buscado", "left_semi")


def song_beats(songs: DataFrame, tracks: DataFrame, tempo: DataFrame) -> DataFrame:
    """Return each song with its ``beat_state`` and best file, preferring files with a signal, then the lowest ID."""
    candidate = struct(
        isnull("beats").alias("silent"),
        "track_id",
        "folder",
        "file_name",
        "beats",
        "bpm",
    )
    best_files = (
        tracks.join(tempo, "track_id", "left")
        .groupBy("texto_buscado")
        .agg(F.min(candidate).alias("file"))
    )
    state = (
        when(isnull("file"), NO_AUDIO)
        .when(col("file.silent"), NO_SIGNAL)
        .otherwise(ANALYSED)
    )
    return songs.join(best_files, "texto_buscado", "left").select(
        *songs.columns,
        state.alias("beat_state"),
        col("file.track_id").alias("file_id"),
        *(f"file.{name}" for name in ("beats", "bpm", "folder", "file_name")),
    )
