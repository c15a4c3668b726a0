"""Audio processing for DataFrames with ``file_id``, ``file_name`` and binary ``wav`` columns.

Audio is sliced in Spark and never shuffled. Python workers receive only short PCM chunks and return numeric results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
)

from trackyard.conventions import CLIP_MARKER, CLIP_SECONDS, HEAD_SECONDS, ONSET_RATE
from trackyard.functions import codecs, encoding, wav
from trackyard.functions.encoding import Encoder, encode_clip, spectral_summary
from trackyard.functions.names import before_last_dot, clip_name, strip_temp_prefix
from trackyard.operators.beat_tracking import beat_frames
from trackyard.sources.scratch import materialize

OK = "ok"
EMPTY = "empty"
UNREADABLE = "unreadable"
NO_PULSE = "no_pulse"

_TRACKING_RATE = 50
_BLOCKS_PER_PIECE = 256


def heads(files: DataFrame, seconds: int = HEAD_SECONDS) -> DataFrame:
    """Return each file's ``status`` and, if it is ``ok``, its first ``seconds`` as playable ``wav`` data."""
    valid_layout = when(col("status") == OK, col("layout"))
    head_frames = least(
        valid_layout["frames"], valid_layout["sample_rate"].cast("bigint") * seconds
    )
    trimmed = _with_wav_metadata(files).withColumn(
        "pcm", wav.samples(col("wav"), valid_layout, lit(0), head_frames)
    )
    return trimmed.select(
        "file_id",
        "file_name",
        "status",
        *(valid_layout[name].alias(name) for name in ("sample_rate", "channels")),
        head_frames.alias("kept_frames"),
        *_checksum_and_wav_columns(),
    )


def clips(files: DataFrame, seconds: int = CLIP_SECONDS) -> DataFrame:
    """Split files into numbered, named WAV clips. A file with no clips gets one placeholder row with its ``status``."""
    clip_frames = col("layout.sample_rate").cast("bigint") * seconds
    return _split_pcm_chunks(
        _with_wav_metadata(files), col("layout.frames"), clip_frames
    ).select(
        "file_id",
        "file_name",
        "status",
        col("piece_no").alias("clip_no"),
        clip_name(before_last_dot(col("file_name")), col("piece_no"), ".wav").alias(
            "clip_name"
        ),
        "frames",
        *_checksum_and_wav_columns(),
    )


def onset_envelope(files: DataFrame, rate: int = ONSET_RATE) -> DataFrame:
    """Return ``rate`` blocks per second, each with its mean ``level`` and ``strength`` (rise from the prior block)."""
    t = col("block_no") * col("block_frames") / col("sample_rate")
    return _explode_blocks(_compute_block_levels(files, rate)).select(
        "file_id", "block_no", t.alias("t"), "level", "strength"
    )


def tracked_beats(files: DataFrame) -> DataFrame:
    """Estimate each file's tempo and beat times from its envelope, using the same tracker as stored onset series.

    ``status`` is ``ok``, ``no_pulse`` (no periodicity detected), ``empty`` or ``unreadable``.
    """
    chunks = materialize(_compute_block_levels(files, _TRACKING_RATE))
    grid = (
        _explode_blocks(chunks)
        .select("file_id", "block_no", "strength")
        .toDF("track_id", "frame_no", "strength")
    )
    by_file = beat_frames(grid, _TRACKING_RATE).groupBy(
        col("track_id").alias("file_id"), "period"
    )
    beat_paths = by_file.agg(sort_array(collect_list("frame_no")).alias("path"))
    block_seconds = col("block_frames") / col("sample_rate")
    beat_path = coalesce("path", array())
    status = when((col("status") == OK) & col("period").isNull(), NO_PULSE).otherwise(
        col("status")
    )
    return (
        chunks.filter(coalesce("piece_no", lit(0)) == 0)
        .join(beat_paths, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            status.alias("status"),
            (60 / (col("period") * block_seconds)).alias("bpm"),
            size(beat_path).alias("beats"),
            transform(beat_path, lambda block_no: block_no * block_seconds).alias(
                "beat_times"
            ),
        )
    )


def encoded_clips(
    files: DataFrame, encoder: Encoder = spectral_summary, seconds: int = CLIP_SECONDS
) -> DataFrame:
    """Split files into clips and encode them using ``with_latents``.

    A file that is already a numbered clip keeps its track name and clip number.
    """
    clip_pattern = rf"(?s)\A(.*){CLIP_MARKER}([0-9]{{1,9}})\z"
    stem = track_name(col("file_name"))
    is_existing_clip = stem.rlike(clip_pattern) & (col("clip_no") == 0)
    clip_columns = {
        "track_name": when(
            is_existing_clip, regexp_extract(stem, clip_pattern, 1)
        ).otherwise(stem),
        "clip_no": when(
            is_existing_clip, regexp_extract(stem, clip_pattern, 2).cast("int")
        ).otherwise(col("clip_no")),
    }
    return with_latents(
        with_clip_id(clips(files, seconds)).withColumns(clip_columns), encoder
    )


def track_name(file_name: Column) -> Column:
    return strip_temp_prefix(before_last_dot(file_name))


def with_clip_id(clips_df: DataFrame) -> DataFrame:
    """Add a deterministic ``clip_id`` by hashing ``file_id`` and ``clip_no``."""
    clip_id = shiftrightunsigned(xxhash64("file_id", "clip_no"), 1)
    return clips_df.withColumn("clip_id", when(col("status") == OK, clip_id))


def with_latents(clips_df: DataFrame, encoder: Encoder = spectral_summary) -> DataFrame:
    """Replace each clip's audio with its ``npy_name`` and ``latent``. Expects ``clips`` output plus ``track_name``.

    ``problem`` gives the reason a clip, or its entire file, could not be encoded.
    """
    if encoder is spectral_summary:
        encoded = _compute_spectral_summaries(clips_df)
    else:
        encoded = clips_df.withColumn("encoded", encode_clip(col("wav"), encoder))
    output_columns = {
        "npy_name": clip_name(col("track_name"), col("clip_no"), ".npy"),
        "latent": col("encoded.latent"),
        "problem": when(col("status") == OK, col("encoded.problem")).otherwise(
            col("status")
        ),
    }
    return encoded.withColumns(output_columns).drop(
        "encoded", "status", "clip_name", "frames", "wav"
    )


def transcode_files(
    files: DataFrame, command: Sequence[str] = codecs.MP3_COMMAND
) -> DataFrame:
    """Pipe each file through an encoder ``command`` on its executor, returning ``mp3`` data or a ``problem``."""
    converted = _filter_with_audio(files).withColumn(
        "result", codecs.pipe_through_command(col("wav"), command)
    )
    mp3_name = concat(before_last_dot(col("file_name")), lit(".mp3")).alias("mp3_name")
    return converted.select(
        "file_id",
        "file_name",
        mp3_name,
        col("result.output").alias("mp3"),
        "result.problem",
    )


def _filter_with_audio(files: DataFrame) -> DataFrame:
    return files.filter(col("wav").isNotNull())


def _with_wav_metadata(files: DataFrame) -> DataFrame:
    status = (
        when(isnull("layout"), UNREADABLE)
        .when(col("layout.frames") == 0, EMPTY)
        .otherwise(OK)
    )
    parsed = _filter_with_audio(files).select(
        "file_id", "file_name", "wav", wav.layout("wav").alias("layout")
    )
    return parsed.withColumn("status", status)


def _split_pcm_chunks(
    files: DataFrame, total: Column, chunk_frames: Column, lead_in: Column | int = 0
) -> DataFrame:
    """Split each file's first ``total`` frames into ``pcm`` chunks, each prefixed with ``lead_in`` frames of overlap.

    A file with no frames to split keeps a single row with a null ``piece_no``.
    """
    chunk_indices = when(
        total > 0, sequence(lit(0), ((total - 1) / chunk_frames).cast("int"))
    )
    start_frame = greatest(col("piece_no") * chunk_frames - lead_in, lit(0))
    frames = when(
        isnotnull("piece_no"),
        least(total, (col("piece_no") + 1) * chunk_frames) - start_frame,
    )
    chunks = files.withColumn("piece_no", explode_outer(chunk_indices)).withColumn(
        "frames", frames
    )
    return chunks.withColumn(
        "pcm", wav.samples(col("wav"), col("layout"), start_frame, col("frames"))
    ).drop("wav")


def _checksum_and_wav_columns() -> tuple[Column, Column]:
    wav_bytes = wav.pcm_to_wav(
        col("pcm"), col("layout.sample_rate"), col("layout.channels")
    )
    return sha2("pcm", 256).alias("pcm_sha256"), wav_bytes.alias("wav")


def _compute_spectral_summaries(clips_df: DataFrame) -> DataFrame:
    """Add the ``encoded`` column using the default encoder. Only the FFT and mel projection run in Python."""
    windows = encoding.extract_analysis_windows(col("wav"), col("layout"))
    windowed = (
        clips_df.withColumn("layout", wav.layout("wav"))
        .withColumn("windows", windows)
        .drop("wav")
    )
    schema = f"{clips_df.drop('wav').schema.toDDL()}, powers array<array<double>>"
    band_powers = windowed.mapInArrow(encoding.measure_bands, schema)
    return band_powers.withColumn(
        "encoded", encoding.summarise_bands(col("powers"))
    ).drop("powers")


def _compute_block_levels(files: DataFrame, rate: int) -> DataFrame:
    """Compute ``levels``, the mean absolute amplitude of each complete block, in chunks that overlap by one block."""
    block_size = col("block_frames")
    frames = col("layout.frames")
    with_block_size = _with_wav_metadata(files).withColumn(
        "block_frames", floor(col("layout.sample_rate") / rate)
    )
    chunks = _split_pcm_chunks(
        with_block_size,
        frames - try_mod(frames, block_size),
        block_size * _BLOCKS_PER_PIECE,
        lead_in=block_size,
    )
    metadata_columns = [
        "file_id",
        "file_name",
        "status",
        "layout.sample_rate",
        "block_frames",
        "piece_no",
    ]
    schema = f"{chunks.select(metadata_columns).schema.toDDL()}, levels array<double>"
    block_samples = (block_size * col("layout.channels")).alias("block_samples")
    return chunks.select(*metadata_columns, "pcm", block_samples).mapInArrow(
        _measure_batch_levels, schema
    )


def _measure_batch_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_levels(pcm: pa.Scalar, block_samples: int) -> np.ndarray:
        blocks = np.frombuffer(pcm.as_buffer(), "<i2").reshape(-1, block_samples)
        return (
            np.abs(blocks, dtype=np.int32).sum(axis=1, dtype=np.int64)
            / block_samples
            / wav.FULL_SCALE
        )

    for batch in batches:
        chunks = zip(batch["pcm"], batch["block_samples"].to_pylist())
        levels = pa.array(
            [compute_levels(*chunk) if chunk[0].is_valid else None for chunk in chunks],
            pa.list_(pa.float64()),
        )
        yield batch.drop_columns(["pcm", "block_samples"]).append_column(
            "levels", levels
        )


def _explode_blocks(chunks: DataFrame) -> DataFrame:
    def build_onset_struct(level: Column, index: Column) -> Column:
        strength = greatest(level - get("levels", index - 1), lit(0.0))
        return struct(level.alias("level"), strength.alias("strength"))

    lead_in = least("piece_no", lit(1))
    exploded = chunks.select(
        "*", posexplode(transform("levels", build_onset_struct)).alias("place", "step")
    )
    block_no = col("piece_no") * _BLOCKS_PER_PIECE + col("place") - lead_in
    without_overlap = exploded.filter(col("place") >= lead_in)
    return without_overlap.select(
        "file_id", "sample_rate", "block_frames", block_no.alias("block_no"), "step.*"
    )
