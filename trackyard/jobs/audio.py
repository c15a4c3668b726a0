"""Jobs that trim, split, convert and analyse audio.

Audio is read from a storage ``listing`` that contains it, or from a filesystem ``folder``. Results are saved as tables
of file names and playable content to avoid billions of small files; ``as_files`` also writes individual files.
Only 16-bit WAV is supported, unless ``decode`` is set to decode other formats with FFmpeg.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, nullif

from trackyard.conventions import AUDIO_EXTENSIONS, CLIP_SECONDS, HEAD_SECONDS, Folder
from trackyard.errors import InputError
from trackyard.functions.codecs import MP3_COMMAND
from trackyard.functions.names import beat_report_name
from trackyard.jobs.inputs import list_audio, read_audio, read_onsets, with_audio
from trackyard.jobs.outputs import JobOutput, JobResult
from trackyard.operators import audio, beat_reports, rhythm
from trackyard.operators.storage import matches_any_folder
from trackyard.sources import schemas
from trackyard.sources.managed_folder import ManagedFolder
from trackyard.sources.scratch import materialize, materialize_counted
from trackyard.sources.tables import read_table

# Container formats of downloaded files before conversion.
DOWNLOAD_EXTENSIONS = (".webm", ".m4a", ".opus")


def cut_heads(
    spark: SparkSession,
    *,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
    seconds: int = HEAD_SECONDS,
    decode: bool = False,
    as_files: bool = False,
) -> JobResult:
    """Trim every audio file to its first ``seconds``, and log empty and unreadable files."""
    files_df = read_audio(spark, listing, folder, decode)
    is_ok = col("status") == audio.OK
    out = JobOutput(spark, output)
    heads_df = out.save_table(
        "heads", audio.heads(files_df, seconds), cut=count_if(is_ok)
    )
    out.save_csv(
        "uncut_files",
        heads_df.filter(~is_ok).select("file_id", "file_name", "status"),
        set_aside=count("*"),
    )
    if as_files:
        out.save_files(
            "head_files", heads_df.filter(is_ok), "file_name", "wav", owner="file_id"
        )
    return out.result(heads_df)


def split_into_clips(
    spark: SparkSession,
    *,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
    seconds: int = CLIP_SECONDS,
    decode: bool = False,
    as_files: bool = False,
) -> JobResult:
    """Split every audio file into numbered clips, and log files that produce no clips."""
    files_df = read_audio(spark, listing, folder, decode)
    is_ok = col("status") == audio.OK
    out = JobOutput(spark, output)
    clips_df = out.save_table(
        "clips", audio.clips(files_df, seconds), clip_count=count_if(is_ok)
    )
    out.save_csv(
        "unsplit_files",
        clips_df.filter(~is_ok).select("file_id", "file_name", "status"),
        set_aside=count("*"),
    )
    if as_files:
        out.save_files(
            "clip_files", clips_df.filter(is_ok), "clip_name", "wav", owner="file_id"
        )
    return out.result(clips_df.filter(is_ok))


def convert_to_mp3(
    spark: SparkSession,
    *,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
    command: Sequence[str] = MP3_COMMAND,
    as_files: bool = False,
) -> JobResult:
    """Convert every audio file to MP3 at 192 kbit/s, and log failures. The encoder must be installed on every node."""
    files_df = read_audio(
        spark, listing, folder, extensions=AUDIO_EXTENSIONS + DOWNLOAD_EXTENSIONS
    )
    out = JobOutput(spark, output)
    converted_df = out.save_table(
        "mp3", audio.transcode_files(files_df, command), converted=count("mp3")
    )
    failed_df = converted_df.filter("problem IS NOT NULL").select(
        "file_id", "file_name", "problem"
    )
    out.save_csv("unconverted_files", failed_df, failed=count("*"))
    if as_files:
        out.save_files(
            "mp3_files",
            converted_df.filter("problem IS NULL"),
            "mp3_name",
            "mp3",
            owner="file_id",
        )
    return out.result(converted_df)


def track_audio_beats(
    spark: SparkSession,
    *,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
    decode: bool = False,
    as_files: bool = False,
    rescan: bool = False,
) -> JobResult:
    """Estimate the tempo and the beat times of every audio file from its samples, and save them.

    With ``as_files``, also write a text report for each readable file. Files that already have one are skipped
    and keep their row from a previous run. Pass ``rescan`` after modifying the reports manually.
    """
    out = JobOutput(spark, output)
    files_df = list_audio(spark, listing, folder)
    if as_files:
        reports = out.managed_folder("beat_reports", rescan=rescan)
        files_df = reports.lacking(files_df, beat_report_name(col("file_name")))
    beats_df = audio.tracked_beats(with_audio(files_df, folder, decode))
    if as_files and out.version("tracked_beats"):
        beats_df = beats_df.unionByName(
            out.read_table("tracked_beats").join(files_df, "file_id", "left_anti")
        )
    saved_df = out.save_table(
        "tracked_beats", beats_df, files=count("*"), with_tempo=count("bpm")
    )
    if as_files:
        report_texts_df = beat_reports.build_tracked_reports(
            saved_df.filter(col("status") != audio.UNREADABLE)
        )
        report_files_df = out.owned_files(
            "beat_reports", report_texts_df, "result_name", "text", owner="file_id"
        )
        out.totals["new_beat_reports"] = reports.add(report_files_df)
    return out.result(saved_df)


def write_beat_reports(
    spark: SparkSession,
    *,
    listing: str,
    onsets: str,
    output: str,
    audio_folder: str = Folder.SELECTED,
    report_folder: str = Folder.BEAT_REPORTS,
    rescan: bool = False,
) -> JobResult:
    """Write a text report of tempo and beats for every audio file without one, and log files with no signal.

    A file has a report if the listing shows one in ``report_folder`` or the manifest in ``output`` records one.
    Pass ``rescan`` after manually adding or deleting reports there.
    """
    files_df = read_table(spark, listing, schemas.STORED_FILES)
    frames_df = read_onsets(spark, onsets)
    tracks_df, track_count = materialize_counted(
        beat_reports.audio_tracks(files_df, audio_folder, report_folder)
    )
    is_audio_dir = col("is_dir") & matches_any_folder(
        concat_ws("/", nullif("folder", lit("")), "file_name"), audio_folder
    )
    if (
        not track_count
        and files_df.filter(
            matches_any_folder(col("folder"), audio_folder) | is_audio_dir
        ).isEmpty()
    ):
        raise InputError(
            f"The audio folder '{audio_folder}' is missing from the listing at '{listing}'."
        )

    out = JobOutput(spark, output)
    reports = out.managed_folder("beat_reports", rescan=rescan)
    pending_df = reports.lacking(tracks_df.filter("NOT reported"), col("result_name"))
    return out.result(
        add_beat_reports(
            out, pending_df, beat_reports.get_beat_marks(pending_df, frames_df), reports
        )
    )


def keep_track_heads(
    spark: SparkSession, *, onsets: str, output: str, seconds: int = HEAD_SECONDS
) -> JobResult:
    """Save the first ``seconds`` of every track's onset series; tracks with no duration count as failed."""
    frames_df = read_onsets(spark, onsets)
    spans_df = materialize(rhythm.compute_track_spans(frames_df))
    out = JobOutput(spark, output)
    heads_df = out.save_table(
        "head_frames",
        rhythm.head_frames(frames_df, spans_df, seconds),
        kept_frames=count("*"),
    )
    return out.result(rhythm.summarise_head_frames(spans_df, heads_df, seconds))


def add_beat_reports(
    out: JobOutput,
    tracks_df: DataFrame,
    beat_marks_df: DataFrame,
    reports: ManagedFolder,
) -> DataFrame:
    """Write the tracks' reports to the ``reports`` folder, log tracks with no signal, and return the report lines."""
    lines_df, no_signal_df = beat_reports.compose_reports(tracks_df, beat_marks_df)
    out.save_csv("unanalysed_files", no_signal_df, no_signal=count("*"))
    out.totals["new_reports"] = reports.add(
        beat_reports.paginate_reports(lines_df), order_by="page_no"
    )
    return lines_df
