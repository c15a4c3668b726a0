"""Beat detection and tempo estimation from onset-strength series (``track_id``, ``t``, ``strength``).

A track may be an arbitrarily long radio capture, so whole tracks are never sorted. Tracks are split into time
blocks that are processed in parallel, and per-track windows only read the first and last frame of each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    median,
    sort_array,
    try_divide,
    when,
)

from trackyard.algorithms.grouping import merge_and_partition_by_group
from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.ordering import exact_median
from trackyard.conventions import CLIP_SECONDS, HEAD_SECONDS
from trackyard.functions.numbers import is_finite, to_milliseconds, zero_padded
from trackyard.sources.scratch import materialize

BLOCK_KEYS = ["track_id", "block"]
BLOCK_SECONDS = 600
PREVIEW_BEATS = 10


def filter_finite_frames(onsets: DataFrame) -> DataFrame:
    """Keep rows with a finite time and strength."""
    return onsets.filter(is_finite(col("t")) & is_finite(col("strength")))


def frames(onsets: DataFrame) -> DataFrame:
    """Deduplicate finite frames by track and time, keeping the maximum strength."""
    return (
        filter_finite_frames(onsets)
        .groupBy("track_id", "t")
        .agg(F.max("strength").alias("strength"))
    )


def mark_as_indexed(df: DataFrame) -> DataFrame:
    """Mark saved ``partition_frames_by_block`` output so that it is not deduplicated and partitioned again."""
    return df.withMetadata("block", {"indexed": True})


def is_indexed(onsets: DataFrame) -> bool:
    return any(field.metadata.get("indexed") for field in onsets.schema)


def max_strength_by_block(
    df: DataFrame, time_col: str, buckets: int | None = None
) -> DataFrame:
    """Compute the maximum ``strength`` per block and ``time_col``, partitioning by block in a single shuffle."""

    def agg_max(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*BLOCK_KEYS, time_col).agg(
            F.max("strength").alias("strength")
        )

    return merge_and_partition_by_group(
        df.select(*BLOCK_KEYS, time_col, "strength"), BLOCK_KEYS, agg_max, buckets
    )


def partition_frames_by_block(
    onsets: DataFrame, block_seconds: float = BLOCK_SECONDS, buckets: int | None = None
) -> DataFrame:
    """Deduplicate frames and partition them by track and time ``block``. Indexed input is returned unchanged."""
    if is_indexed(onsets):
        return onsets
    with_block = filter_finite_frames(onsets).withColumn(
        "block", floor(col("t") / block_seconds)
    )
    return max_strength_by_block(with_block, "t", buckets).select(
        "track_id", "t", "strength", "block"
    )


def detect_beat_markers(
    onsets: DataFrame, block_seconds: float = BLOCK_SECONDS
) -> DataFrame:
    """Return markers for each track's start (``beat_no`` 0) and beats, with the previous beat time as ``previous_s``.

    A beat is a frame stronger than the previous frame and at least as strong as the next. Times are relative to
    the track's first frame. The tempo functions read the markers several times, so materialize them first.
    """
    candidates = materialize(
        _find_block_beats_and_boundaries(
            partition_frames_by_block(onsets, block_seconds)
        )
    )
    boundaries = _resolve_block_boundaries(candidates.filter("at_end"))
    block_starts = boundaries.filter("opens_block").select(
        "track_id", "block", "start", "beat_no", "latest_t"
    )
    inner_beats = (
        candidates.filter("NOT at_end")
        .join(block_starts, BLOCK_KEYS)
        .withColumns(
            {
                "beat_no": col("beat_no") + col("inner_no"),
                "previous_t": coalesce("inner_t", "latest_t"),
            }
        )
    )
    boundary_markers = boundaries.filter(_is_peak() | (col("t") == col("start")))
    marker_columns = [
        "track_id",
        "beat_no",
        (col("t") - col("start")).alias("beat_s"),
        "strength",
        (col("previous_t") - col("start")).alias("previous_s"),
    ]
    return inner_beats.select(marker_columns).union(
        boundary_markers.select(marker_columns)
    )


def beats(markers: DataFrame) -> DataFrame:
    """Return the beats from ``detect_beat_markers`` output, excluding track start markers."""
    return markers.filter("beat_no > 0").select(
        "track_id", "beat_no", "beat_s", "strength"
    )


def track_bpm(markers: DataFrame) -> DataFrame:
    """Compute BPM from the median inter-beat interval for tracks with at least two beats."""
    intervals = markers.select(
        "track_id", (col("beat_s") - col("previous_s")).alias("gap")
    )
    medians = exact_median(intervals, ["track_id"], "gap", "gap")
    return medians.select("track_id", try_divide(lit(60), "gap").alias("bpm"))


def track_tempo(markers: DataFrame) -> DataFrame:
    """Return each track's beat count, BPM, first beat times and number of remaining beats."""
    preview_time = when(col("beat_no").between(1, PREVIEW_BEATS), bround("beat_s", 2))
    tracks = markers.groupBy("track_id").agg(
        F.max("beat_no").alias("beats"),
        sort_array(collect_list(preview_time)).alias("first_beats"),
    )
    return tracks.join(track_bpm(markers), "track_id", "left").select(
        "track_id",
        "beats",
        "bpm",
        "first_beats",
        greatest(col("beats") - PREVIEW_BEATS, lit(0)).alias("more_beats"),
    )


def clip_tempo(markers: DataFrame, clip_seconds: int = CLIP_SECONDS) -> DataFrame:
    """Compute each clip's beat count, BPM and ratio of clip BPM to track BPM.

    Spark's in-memory median is safe here because a clip has few beats. It would not scale to a whole track.
    """

    def get_clip_no(time_col: str) -> Column:
        return floor(to_milliseconds(col(time_col)) / (clip_seconds * 1000))

    clip_no = get_clip_no("beat_s")
    previous_clip_no = get_clip_no("previous_s")
    interval = when(previous_clip_no == clip_no, col("beat_s") - col("previous_s"))
    clips = (
        markers.filter("beat_no > 0")
        .groupBy("track_id", clip_no.alias("clip_no"))
        .agg(
            count("*").alias("beats"),
            try_divide(lit(60), median(interval)).alias("bpm"),
        )
    )
    return skew_join(
        clips, track_bpm(markers).withColumnRenamed("bpm", "track_bpm"), "track_id"
    ).select(
        "track_id",
        "clip_no",
        zero_padded(col("clip_no")).alias("clip_label"),
        "beats",
        "bpm",
        try_divide("bpm", "track_bpm").alias("tempo_ratio"),
    )


def compute_track_spans(onsets: DataFrame) -> DataFrame:
    """Compute each track's ``start`` and ``duration_s``."""
    by_track = filter_finite_frames(onsets).groupBy("track_id")
    return by_track.agg(
        F.min("t").alias("start"), (F.max("t") - F.min("t")).alias("duration_s")
    )


def head_frames(
    onsets: DataFrame, spans: DataFrame, seconds: int = HEAD_SECONDS
) -> DataFrame:
    """Return the frames in the first ``seconds`` of each track with a positive duration."""
    with_start = skew_join(
        onsets,
        spans.filter("duration_s > 0").select("track_id", "start"),
        "track_id",
        "inner",
    )
    return frames(
        with_start.filter(to_milliseconds(col("t") - col("start")) < seconds * 1000)
    )


def summarise_head_frames(
    spans: DataFrame, trimmed: DataFrame, seconds: int = HEAD_SECONDS
) -> DataFrame:
    """Summarise ``head_frames`` output per track, marking zero-duration tracks as failed."""
    stats = trimmed.groupBy("track_id").agg(
        count("*").alias("kept_frames"), avg("strength").alias("mean_strength")
    )
    return spans.join(stats, "track_id", "left").select(
        "track_id",
        "duration_s",
        least("duration_s", lit(float(seconds))).alias("kept_s"),
        when(col("duration_s") > 0, "ok").otherwise("failed").alias("status"),
        coalesce("kept_frames", lit(0)).alias("kept_frames"),
        "mean_strength",
    )


def _is_peak() -> Column:
    return (col("strength") > col("before")) & (col("strength") >= col("after"))


def _find_block_beats_and_boundaries(blocks: DataFrame) -> DataFrame:
    """Return each block's inner beats, plus its first and last frames, which lack a neighbour for peak detection.

    ``inner_no`` is the running count of inner beats, and ``inner_t`` is the time of the previous inner beat.
    """
    window = Window.partitionBy(BLOCK_KEYS).orderBy("t")
    is_inner = ~col("at_end")
    return (
        blocks.withColumns(
            {
                "before": lag("strength").over(window),
                "after": lead("strength").over(window),
            }
        )
        .withColumn("at_end", isnull("before") | isnull("after"))
        .filter(col("at_end") | _is_peak())
        .withColumns(
            {
                "inner_no": count_if(is_inner).over(window),
                "inner_t": lag(when(is_inner, col("t"))).over(window),
            }
        )
    )


def _resolve_block_boundaries(boundaries: DataFrame) -> DataFrame:
    """Fill in each boundary frame's missing neighbours from adjacent blocks and add running per-track state.

    The state is the track's ``start``, the ``beat_no`` and ``latest_t`` of the last beat up to and including the
    frame, and ``previous_t``, the time of the last beat before it.
    """
    window = Window.partitionBy("track_id").orderBy("t")
    return (
        boundaries.withColumns(
            {
                "opens_block": isnull("before"),
                "before": coalesce("before", lag("strength").over(window)),
                "after": coalesce("after", lead("strength").over(window)),
            }
        )
        .withColumns(
            {
                "start": F.min("t").over(window),
                "beat_no": F.sum("inner_no").over(window)
                + count_if(_is_peak()).over(window),
                "latest_t": F.max(
                    when(_is_peak(), col("t")).otherwise(col("inner_t"))
                ).over(window),
            }
        )
        .withColumn("previous_t", coalesce("inner_t", lag("latest_t").over(window)))
    )
