"""Jobs that index onset frames and measure tempo. The index lets later beat jobs avoid shuffling the largest table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trackyard.jobs.inputs import read_onsets
from trackyard.jobs.outputs import JobOutput, JobResult
from trackyard.operators import rhythm
from trackyard.sources import versions
from trackyard.sources.buckets import (
    BucketSpec,
    read_bucket_spec,
    read_bucketed,
    save_bucketed,
)
from trackyard.sources.scratch import materialize

FRAME_INDEX = "frame_index"
FRAMES_PER_BUCKET = 20_000_000


def index_frames(
    spark: SparkSession,
    *,
    onsets: str,
    output: str,
    bucket_frames: int = FRAMES_PER_BUCKET,
) -> JobResult:
    """Merge onset frames into ``frame_index``: one row per track and time, bucketed and sorted by track and block.

    Any job accepts this table in place of the raw ``onsets``. Long tracks span multiple buckets. A rerun merges
    late-arriving or duplicate data without shuffling the existing frames, unless the average bucket size exceeds
    ``bucket_frames`` and the bucket count has to be doubled.
    """
    out = JobOutput(spark, output)
    incoming = read_onsets(spark, onsets)
    existing = None
    num_buckets = spark.sparkContext.defaultParallelism
    frame_count = incoming.count()
    if out.version(FRAME_INDEX):
        index_path = versions.resolve_current_location(spark, out.location(FRAME_INDEX))
        existing = read_bucketed(spark, index_path)
        num_buckets = read_bucket_spec(spark, index_path).buckets
        frame_count += existing.count()
    while num_buckets * max(bucket_frames, 1) < frame_count:
        num_buckets *= 2

    frames = rhythm.partition_frames_by_block(incoming, buckets=num_buckets)
    if existing is not None:
        combined = existing.unionByName(
            frames.repartition(num_buckets, *rhythm.BLOCK_KEYS)
        )
        frames = (
            combined.groupBy(*rhythm.BLOCK_KEYS, "t")
            .agg(F.max("strength").alias("strength"))
            .select(frames.columns)
        )
    with out.new_version(FRAME_INDEX) as folder:
        save_bucketed(frames, folder, BucketSpec(num_buckets, rhythm.BLOCK_KEYS, ["t"]))
    frame_index = read_onsets(spark, folder)
    out.totals.update(frames=frame_index.count(), buckets=num_buckets)
    return out.result(frame_index)


def measure_tempo(spark: SparkSession, *, onsets: str, output: str) -> JobResult:
    """Save beat times and the tempo per track and per 10-second clip, using a single pass over the frames."""
    markers = materialize(rhythm.detect_beat_markers(read_onsets(spark, onsets)))
    out = JobOutput(spark, output)
    out.save_table("beat_times", rhythm.beats(markers), beats=count("*"))
    out.save_table("clip_tempo", rhythm.clip_tempo(markers))
    tracks = out.save_table(
        "track_tempo",
        rhythm.track_tempo(markers),
        tracks=count("*"),
        with_tempo=count("bpm"),
    )
    return out.result(tracks)
