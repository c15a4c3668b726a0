"""Tempo estimation and beat tracking based on the autocorrelation of onset series.

Each track is split into blocks of bounded size, padded with the context frames they need from adjacent blocks.
This distributes long tracks across tasks while keeping results independent of the block size.
Indexed onsets are grouped within their existing buckets, so only the overlapping frames are shuffled in that step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    inline,
    sequence,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.ordering import with_row_number
from trackyard.conventions import ONSET_RATE
from trackyard.functions import pulse
from trackyard.functions.vectors import vector_sum
from trackyard.operators.rhythm import (
    BLOCK_KEYS,
    BLOCK_SECONDS,
    is_indexed,
    filter_finite_frames,
    max_strength_by_block,
)
from trackyard.session import cpu_bound_partition_count
from trackyard.sources.scratch import materialize

BLOCK_FRAMES = BLOCK_SECONDS * ONSET_RATE


def tempo_by_autocorrelation(
    onsets: DataFrame,
    min_lag: int = 5,
    max_lag: int = 20,
    block_frames: int = BLOCK_FRAMES,
) -> DataFrame:
    """Return each track's peak autocorrelation lag, the corresponding tempo and a regularity score."""
    blocks = _onset_blocks(onsets, block_frames, before=0, after=max_lag)
    candidates = F.slice("scores", min_lag + 1, max_lag - min_lag + 1)
    best_score = when(array_max(candidates) > 0, array_max(candidates))
    best_lag = (array_position(candidates, best_score) + min_lag - 1).cast("int")
    return _aggregate_lag_scores(blocks, max_lag, block_frames).select(
        "track_id",
        best_lag.alias("best_lag"),
        (60 * ONSET_RATE / best_lag).alias("bpm"),
        try_divide(best_score, col("scores")[0]).alias("regularity"),
    )


def steady_beats(onsets: DataFrame, block_frames: int = BLOCK_FRAMES) -> DataFrame:
    """Return each track's numbered beats, with their time in seconds from the file start and the track's tempo."""
    blocks = _onset_blocks(
        onsets,
        block_frames,
        before=pulse.context_radius_frames(ONSET_RATE),
        after=pulse.context_radius_frames(ONSET_RATE),
    )
    beats = _detect_beats(blocks, ONSET_RATE, block_frames).select(
        "track_id",
        (col("frame_no") / ONSET_RATE).alias("t"),
        (60 * ONSET_RATE / col("period")).alias("bpm"),
    )
    return with_row_number(materialize(beats), ["track_id"], ["t"], "beat_no").select(
        "track_id", "beat_no", "t", "bpm"
    )


def beat_frames(
    grid: DataFrame, rate: int, block_frames: int = BLOCK_FRAMES
) -> DataFrame:
    """Return the ``track_id`` and ``frame_no`` of each beat, with the track's ``period`` in frames.

    ``grid`` has one ``strength`` per track and frame number, at approximately ``rate`` frames per second. No beats
    are returned for tracks without periodicity or during long pauses.
    """
    replicated = _replicate_to_blocks(
        grid,
        block_frames,
        before=pulse.context_radius_frames(rate),
        after=pulse.context_radius_frames(rate),
    )
    return _detect_beats(
        _group_into_blocks(replicated, block_frames), rate, block_frames
    )


def _detect_beats(input_blocks: DataFrame, rate: int, block_frames: int) -> DataFrame:
    blocks = materialize(input_blocks)
    periods = materialize(_estimate_periods(blocks, rate, block_frames)).dropna()
    # Blocks are small but CPU-intensive, so the partition count must not be based on data size.
    num_partitions = cpu_bound_partition_count(blocks.sparkSession)
    with_periods = skew_join(blocks, periods, "track_id", "inner").repartition(
        num_partitions, "track_id", "start"
    )
    beat_path = pulse.detect_beat_positions(
        *map(col, ("frames.place", "frames.strength", "period", "mean", "spread"))
    )
    beats = with_periods.withColumn("path", beat_path).select(
        "track_id", "start", "period", explode("path").alias("place")
    )
    in_block_beats = beats.filter(col("place").between(0, block_frames - 1))
    return in_block_beats.select(
        "track_id", (col("start") + col("place")).alias("frame_no"), "period"
    )


def _frame_no() -> Column:
    return floor(col("t") * ONSET_RATE + 0.5)


def _snap_to_grid(onsets: DataFrame) -> DataFrame:
    return (
        filter_finite_frames(onsets)
        .groupBy("track_id", _frame_no().alias("frame_no"))
        .agg(F.max("strength").alias("strength"))
    )


def _onset_blocks(
    onsets: DataFrame, block_frames: int, before: int, after: int
) -> DataFrame:
    """Group raw or indexed onsets into blocks with the same schema as ``_group_into_blocks``.

    If the index has the same block size, frames stay in their bucket and only boundary frames are replicated to
    adjacent blocks. Offset 0 is shuffled with them, since a time at the very end of the previous block rounds to it.
    """
    if not is_indexed(onsets) or block_frames != BLOCK_FRAMES:
        replicated = _replicate_to_blocks(
            filter_finite_frames(onsets).withColumn("frame_no", _frame_no()),
            block_frames,
            before,
            after,
        )
        return _group_into_blocks(
            max_strength_by_block(replicated, "place"), block_frames
        )

    start = col("block") * block_frames
    offset = col("place")
    with_offsets = onsets.withColumn("place", _frame_no() - start)
    is_local = offset.between(1, block_frames - 1)
    local_frames = (
        with_offsets.filter(is_local)
        .groupBy(*BLOCK_KEYS, "place")
        .agg(F.max("strength").alias("strength"))
    )
    boundary_frames = with_offsets.filter(
        ~offset.between(max(after, 1), block_frames - 1 - before)
    )
    overlap_frames = _replicate_to_blocks(
        _snap_to_grid(boundary_frames), block_frames, before, after
    ).filter(~is_local)
    joined = _collect_block_frames(local_frames, "own").join(
        _collect_block_frames(overlap_frames, "received"), BLOCK_KEYS, "full"
    )
    frames = concat(coalesce("own", array()), coalesce("received", array()))
    return joined.select("track_id", start.alias("start"), frames.alias("frames"))


def _group_into_blocks(replicated: DataFrame, block_frames: int) -> DataFrame:
    """Collect ``frames`` per track and block, including overlap. A frame's ``place`` is its offset from ``start``."""
    return _collect_block_frames(replicated, "frames").select(
        "track_id", (col("block") * block_frames).alias("start"), "frames"
    )


def _replicate_to_blocks(
    grid: DataFrame, block_frames: int, before: int, after: int
) -> DataFrame:
    """Replicate each frame to every ``block`` that needs it, with its offset in that block as ``place``."""
    frame_no = col("frame_no")
    target_blocks = sequence(
        floor((frame_no - after) / block_frames),
        floor((frame_no + before) / block_frames),
    )
    return grid.withColumn("block", explode(target_blocks)).withColumn(
        "place", frame_no - col("block") * block_frames
    )


def _collect_block_frames(frames: DataFrame, output_column: str) -> DataFrame:
    return frames.groupBy(BLOCK_KEYS).agg(
        collect_list(struct("place", "strength")).alias(output_column)
    )


def _estimate_periods(blocks: DataFrame, rate: int, block_frames: int) -> DataFrame:
    """Estimate each track's beat ``period`` (null if aperiodic) and its strength ``mean`` and ``spread`` (stddev).

    Values are rounded to single precision because the last digits of a floating-point sum depend on partitioning.
    """
    in_block_frames = blocks.select("track_id", inline("frames")).filter(
        col("place").between(0, block_frames - 1)
    )
    strength_stats = in_block_frames.groupBy("track_id").agg(
        count("*").alias("count"),
        avg("strength").cast("float").alias("mean"),
        stddev_pop("strength").cast("float").alias("spread"),
    )
    centred = transform(
        "frames",
        lambda frame: frame.withField("strength", frame["strength"] - col("mean")),
    )
    centred_blocks = skew_join(
        blocks, strength_stats.filter("spread > 0"), "track_id", "inner"
    ).withColumn("frames", centred)
    track_scores = _aggregate_lag_scores(
        centred_blocks,
        pulse.max_lag_frames(rate),
        block_frames,
        "count",
        "mean",
        "spread",
    )
    ratios = transform("scores", lambda score: try_divide(score, get("scores", 0)))
    period = (
        pulse.estimate_beat_period(col("ratios"), col("count"), rate)
        .cast("float")
        .cast("double")
    )
    return track_scores.withColumn("ratios", ratios).select(
        "track_id", period.alias("period"), "mean", "spread"
    )


def _aggregate_lag_scores(
    blocks: DataFrame, max_lag: int, block_frames: int, *extra_columns: str
) -> DataFrame:
    """Sum the autocorrelation ``scores`` over each track's blocks. Each frame pair is counted in exactly one block."""
    scores = pulse.autocorrelation_sums(
        col("frames.place"), col("frames.strength"), max_lag, block_frames
    )
    block_scores = blocks.select("track_id", *extra_columns, scores.alias("scores"))
    return block_scores.groupBy("track_id", *extra_columns).agg(
        vector_sum("scores", max_lag + 1).alias("scores")
    )
