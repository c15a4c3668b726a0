"""Streaming aggregation of onset frames into fixed-length segments per track."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, struct

from trackyard.conventions import CLIP_SECONDS
from trackyard.jobs.outputs import JobResult
from trackyard.operators.rhythm import filter_finite_frames
from trackyard.session import partition_count_for_rows
from trackyard.sources.schemas import ONSET_FRAMES
from trackyard.sources.scratch import scratch_scope
from trackyard.streaming.frame_store import (
    SEGMENT_KEYS,
    FrameLayout,
    FrameStore,
    SegmentTable,
)
from trackyard.streaming.runner import read_stream, run_stream, build_stream_result
from trackyard.streaming.sink import MergeRules

TRACK_SEGMENTS = MergeRules(
    "track_segments",
    "track_id bigint, clip_no bigint, "
    "summary struct<revision bigint, frames bigint, mean_strength double, peak_strength double, peak_t double>",
    {"summary": F.max},
)


def summarise_segments(
    spark: SparkSession,
    *,
    onsets: str,
    output: str,
    seconds: int = CLIP_SECONDS,
    track_buckets: int = FrameLayout.track_buckets,
    range_clips: int = FrameLayout.range_clips,
    every: str | None = None,
) -> JobResult:
    """Maintain the frame count, mean strength and peak strength for each fixed-length track segment.

    The query is stateless. Frames are stored in ``track_buckets`` hash buckets and ranges of ``range_clips`` segments.
    Each micro-batch recomputes only the affected segments, so late or stronger measurements are never lost.
    The much smaller summary table has the same partitioning. A batch reads the affected summary partitions to find
    which earlier batches hold frames for its segments, then reads frames only from those, however its tracks are
    distributed.
    """
    onsets_df = filter_finite_frames(
        read_stream(spark, onsets, ONSET_FRAMES)
    ).withColumn("clip_no", floor(col("t") / seconds))
    layout = FrameLayout(seconds, track_buckets, range_clips)
    frames = FrameStore.open(spark, output, layout)
    segments = SegmentTable.following(TRACK_SEGMENTS, spark, output, layout)
    run_stream(
        onsets_df,
        functools.partial(revise_segments, frames, segments),
        segments.checkpoint,
        every,
    )
    return build_stream_result(read_segments(spark, output), segments, frames)


def revise_segments(
    frames: FrameStore, segments: SegmentTable, batch: DataFrame, batch_id: int
) -> None:
    """Idempotently write a batch of frames and a new revision of each affected segment.

    Both tables must be compacted the same way, and frames must be written first. That way, when compaction keeps only
    a segment's latest revision, the frames of its earlier revisions are in the same part as those of the latest.
    """
    with scratch_scope(frames.spark):
        new_df = frames.add(batch, batch_id)
        if batch_id:
            affected_df = frames.completed(
                new_df, _find_previous_segment_batches(new_df, segments)
            )
        else:
            affected_df = new_df.repartition(
                partition_count_for_rows(frames.spark, new_df.count()), *SEGMENT_KEYS
            )
        segments.add(_aggregate_segment_frames(affected_df, batch_id), batch_id)


def read_segments(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest revision of each segment written by ``summarise_segments``."""
    return (
        TRACK_SEGMENTS.table(spark, output)
        .read()
        .select(*SEGMENT_KEYS, "summary.*")
        .drop("revision")
    )


def _find_previous_segment_batches(
    new_df: DataFrame, segments: SegmentTable
) -> DataFrame:
    """Return the segment keys and ``batch`` ID of each stored revision of the segments in ``new_df``."""
    revisions_df = segments.rows_of(new_df.select(SEGMENT_KEYS).distinct())
    return revisions_df.select(*SEGMENT_KEYS, col("summary.revision").alias("batch"))


def _aggregate_segment_frames(frames: DataFrame, revision: int) -> DataFrame:
    peak = F.max(struct("strength", (-col("t")).alias("earliness")))
    summary = struct(
        lit(revision).alias("revision"),
        count("*").alias("frames"),
        avg("strength").alias("mean_strength"),
        peak["strength"].alias("peak_strength"),
        (-peak["earliness"]).alias("peak_t"),
    )
    return frames.groupBy(SEGMENT_KEYS).agg(summary.alias("summary"))
