"""Queries on the audio files in the storage listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trackyard.jobs import audio as jobs
from trackyard.jobs.latents import encode_clips
from trackyard.operators import audio
from trackyard.sources.schemas import STORED_FILES
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path


def audio_head_cut_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each audio file to its first 40 seconds and return the format, length and checksum."""
    result = jobs.cut_heads(
        spark,
        listing=table_path(data_dir, STORED_FILES),
        output=scratch_path(spark, "heads"),
    )
    return result.rows.select(
        "file_id", "status", "sample_rate", "channels", "kept_frames", "pcm_sha256"
    )


def audio_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each audio file into 10-second clips and return their names, lengths and checksums."""
    listing_path = table_path(data_dir, STORED_FILES)
    result = jobs.split_into_clips(
        spark, listing=listing_path, output=scratch_path(spark, "clips")
    )
    return result.rows.select("file_id", "clip_no", "clip_name", "frames", "pcm_sha256")


def audio_onset_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audio file's onset strength envelope at 20 values per second."""
    return audio.onset_envelope(load(spark, data_dir, STORED_FILES))


def audio_beat_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each audio file's beat times from its samples, and its tempo if it has at least two beats.

    Playable audio with no detectable beat has status ``ok`` and empty ``beat_times``. Empty or unreadable
    files have null ``beat_times``.
    """
    listing_path = table_path(data_dir, STORED_FILES)
    beats_df = jobs.track_audio_beats(
        spark, listing=listing_path, output=scratch_path(spark, "tracked-beats")
    ).rows
    return beats_df.replace(audio.NO_PULSE, audio.OK, "status").select(
        "file_id",
        "status",
        when(col("beats") > 1, col("bpm")).alias("bpm"),
        when(col("status") == audio.OK, col("beat_times")).alias("beat_times"),
    )


def clip_latent_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each 10-second clip and return its latent vector or the failure reason."""
    result = encode_clips(
        spark,
        listing=table_path(data_dir, STORED_FILES),
        output=scratch_path(spark, "encoded"),
    )
    return result.rows.select(
        "file_id", "clip_no", "npy_name", "clip_id", "track_name", "latent", "problem"
    )
