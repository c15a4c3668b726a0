"""Find audio files that need a tempo and beat report, and generate the report text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from trackyard.algorithms.joins import skew_join, with_match_flag
from trackyard.algorithms.membership import possibly_among
from trackyard.conventions import Folder
from trackyard.functions.names import beat_report_name
from trackyard.operators import rhythm
from trackyard.operators.storage import filter_audio_files
from trackyard.operators.tallies import compute_category_shares
from trackyard.sources.scratch import materialize, materialize_counted

# Report line templates. The last one is repeated for each beat.
FILE_LINE = "Arquivo: %s"
TEMPO_LINE = "BPM Estimado: %s"
NO_TEMPO = "N/D"
SEPARATOR_LINE = "=" * 30
BEATS_HEADER_LINE = "Tempos das Batidas (em segundos):"
BEAT_LINE = "%.4f"


def audio_tracks(
    listing: DataFrame,
    audio_folder: str = Folder.SELECTED,
    report_folder: str = Folder.BEAT_REPORTS,
) -> DataFrame:
    """Return one track per audio file, with its report's ``result_name`` and whether it exists (``reported``)."""
    tracks = filter_audio_files(listing, audio_folder).select(
        col("file_id").alias("track_id"),
        "file_name",
        beat_report_name(col("file_name")).alias("result_name"),
    )
    reports = listing.filter(col("folder") == report_folder).select(
        col("file_name").alias("result_name")
    )
    return with_match_flag(tracks, reports, "reported")


def coverage(tracks: DataFrame, onsets: DataFrame) -> DataFrame:
    """Return the count and share of tracks in each report state: ``done``, ``pending`` or ``no_signal``."""
    reported = col("reported")
    has_signal = col("has_signal")
    states = {
        "done": reported,
        "pending": ~reported & has_signal,
        "no_signal": ~reported & ~has_signal,
    }
    flagged = with_match_flag(
        tracks, rhythm.filter_finite_frames(onsets).select("track_id"), "has_signal"
    )
    return (
        compute_category_shares(flagged, states)
        .drop("total")
        .toDF("beat_state", "files", "share")
    )


def get_beat_marks(tracks: DataFrame, onsets: DataFrame) -> DataFrame:
    """Compute and materialize the beat markers for the given tracks.

    A join could shuffle all frames by track, so frames are filtered at the scan and only the markers are joined.
    """
    track_ids, track_count = materialize_counted(tracks.select("track_id"))
    markers = rhythm.detect_beat_markers(possibly_among(onsets, track_ids, track_count))
    return materialize(skew_join(markers, track_ids, "track_id", "left_semi"))


def compose_reports(
    tracks: DataFrame, markers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered report lines for the given tracks, and the tracks that have no signal to report on.

    If several tracks map to the same report name, the lowest track id is used. Only one row per report is
    materialized; the lines are derived from it with a single join to the already materialized ``markers``.
    """
    start_markers = markers.filter("beat_no = 0")
    deduplicated_tracks = (
        tracks.join(start_markers, "track_id", "left_semi")
        .groupBy("result_name")
        .agg(
            F.min("track_id").alias("track_id"),
            min_by("file_name", "track_id").alias("file_name"),
        )
    )
    reports = materialize(
        deduplicated_tracks.join(rhythm.track_bpm(markers), "track_id", "left")
    )
    no_signal_tracks = tracks.join(start_markers, "track_id", "left_anti").select(
        col("track_id").alias("file_id"), "file_name"
    )
    return build_report_lines(reports, markers), no_signal_tracks


def build_report_lines(reports: DataFrame, markers: DataFrame) -> DataFrame:
    """Build numbered lines for ``reports``, which must have ``result_name``, ``track_id``, ``file_name`` and ``bpm``."""
    header = _heading()
    header_lines = reports.select(
        "result_name", "track_id", posexplode(array(*header))
    ).select("result_name", (col("pos") + 1).cast("bigint"), "track_id", "col")
    beat_lines = skew_join(rhythm.beats(markers), reports, "track_id", "inner").select(
        "result_name",
        col("beat_no") + len(header),
        "track_id",
        format_string(BEAT_LINE, "beat_s"),
    )
    return header_lines.union(beat_lines).toDF(
        "result_name", "line_no", "file_id", "line"
    )


def paginate_reports(lines: DataFrame, page_lines: int = 10_000) -> DataFrame:
    """Group each report's lines into numbered pages of text, so long reports can be assembled in parallel."""
    page_no = floor(col("line_no") / page_lines).alias("page_no")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    return lines.groupBy(col("result_name").alias("file_name"), page_no).agg(
        _join_lines(sorted_lines).alias("content")
    )


def build_tracked_reports(tracked_files: DataFrame) -> DataFrame:
    """Build the report ``result_name`` and full ``text`` for files whose beats were tracked directly from audio."""
    beat_lines = transform("beat_times", lambda time: format_string(BEAT_LINE, time))
    text = _join_lines(concat(array(*_heading()), beat_lines))
    return tracked_files.select(
        "file_id",
        beat_report_name(col("file_name")).alias("result_name"),
        text.alias("text"),
    )


def _heading() -> list[Column]:
    tempo = when(col("bpm").isNull(), NO_TEMPO).otherwise(format_string("%.2f", "bpm"))
    metadata_lines = [
        format_string(FILE_LINE, "file_name"),
        format_string(TEMPO_LINE, tempo),
    ]
    return [*metadata_lines, lit(SEPARATOR_LINE), lit(BEATS_HEADER_LINE)]


def _join_lines(lines: Column) -> Column:
    return concat(array_join(lines, "\n"), lit("\n"))
