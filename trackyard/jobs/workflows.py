"""End-to-end pipelines in which each stage reads the saved output of the previous stage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from trackyard.conventions import UNKNOWN, Folder
from trackyard.errors import InputError
from trackyard.functions.encoding import Encoder, spectral_summary
from trackyard.functions.names import beat_report_name
from trackyard.jobs import catalogue, charts
from trackyard.jobs.audio import add_beat_reports
from trackyard.jobs.inputs import (
    DEFAULT_HEADERS,
    compute_audio_fingerprint,
    read_audio,
    read_onsets,
    read_report,
)
from trackyard.jobs.latents import save_latents, with_npy_bytes
from trackyard.jobs.outputs import JobOutput, JobResult
from trackyard.operators import (
    audio,
    beat_reports,
    chart_files,
    clips,
    match_quality,
    origins,
    playlists,
    rhythm,
    song_audio,
    weekly_charts,
    yearly_charts,
)
from trackyard.sources import schemas
from trackyard.sources.scratch import materialize
from trackyard.sources.tables import identity, read_table


def clean_chart(
    spark: SparkSession, *, chart: str, lookups: str, output: str
) -> JobResult:
    """Deduplicate the chart, backfill countries and genres, and rerun the influence analysis on the result.

    Artists whose country or genre is still unknown are listed for manual review. The input is not modified.
    """
    cleaned = origins.cleaned_chart(
        read_table(spark, chart, schemas.YEARLY_CHART),
        read_table(spark, lookups, schemas.ARTIST_LOOKUPS),
    )
    cleaned = materialize(cleaned)
    out = JobOutput(spark, output)
    out.save_table("cleaned_chart", cleaned.drop("changed"), chart_rows=count("*"))
    out.save_csv(
        "artists_to_review",
        origins.find_unresolved_artists(cleaned),
        artists_to_review=count("*"),
    )
    out.include(
        charts.report_influence(
            spark, chart=out.location("cleaned_chart"), output=output
        )
    )
    return out.result(cleaned)


def study_weekly_charts(
    spark: SparkSession,
    *,
    weekly: str,
    lookups: str,
    output: str,
    market: str | None = None,
) -> JobResult:
    """Aggregate weekly charts into a yearly chart with countries and genres, and run the influence analysis on it.

    ``weekly`` is a table or CSV files, and may be incremental. It is merged with previously loaded rows and all derived
    tables are rebuilt, so late-arriving charts and corrections leave no stale data. Rejected rows are never applied.
    """
    out = JobOutput(spark, output)
    lookups_df = read_table(spark, lookups, schemas.ARTIST_LOOKUPS)
    out.include(
        charts.load_weekly_charts(
            spark, deliveries=weekly, output=output, market=market, keep_earlier=True
        )
    )
    ranked = weekly_charts.to_yearly_chart(out.read_table("weekly_chart"))
    unenriched = ranked.withColumns(dict.fromkeys(["country", "genre"], lit(UNKNOWN)))
    columns = list(schemas.YEARLY_CHART.columns)
    enriched = materialize(
        origins.cleaned_chart(unenriched, lookups_df).select(
            *columns, "points", "weeks"
        )
    )

    chart = out.save_table(
        "yearly_chart", enriched.select(columns), chart_rows=count("*")
    )
    out.save_csv(
        "artists_to_review",
        origins.find_unresolved_artists(chart),
        artists_to_review=count("*"),
    )
    out.include(
        charts.report_influence(
            spark, chart=out.location("yearly_chart"), output=output
        )
    )
    out.save_table("market_influence", yearly_charts.market_influence(chart))
    out.save_table("exported_genres", yearly_charts.exported_genres(chart))
    return out.result(enriched.drop("row_id"))


def collect_chart_audio(
    spark: SparkSession,
    *,
    chart: str,
    searches: str,
    fetches: str,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
    year: int | None = None,
    position: int | None = None,
) -> JobResult:
    """List the chart downloads, find the missing songs, retry them, and save each chart year's coverage.

    Files come from a storage ``listing`` or a scan of ``folder``. If ``year`` or ``position`` is given, the matching
    entries that are still missing are also saved separately.
    """
    out = JobOutput(spark, output)
    files = out.include(
        charts.list_chart_files(spark, output=output, listing=listing, folder=folder)
    )
    first_pass = charts.find_missing_songs(
        spark,
        chart=chart,
        files=out.location("file_list"),
        output=out.location("first_pass"),
    )
    out.include(first_pass, prefix="first_pass_")
    retry_result = charts.retry_missing_songs(
        spark, chart=chart, searches=searches, fetches=fetches, output=output
    )
    songs = read_table(spark, chart, schemas.YEARLY_CHART)
    entries = chart_files.collection_states(
        songs, files.toDF("file_id", "file_name"), out.include(retry_result)
    )
    if year is not None or position is not None:
        filtered = chart_files.filter_entries(
            entries.filter("missing"), year, position
        ).select(first_pass.rows.columns)
        out.save_csv("asked_missing_songs", filtered, asked_entries=count("*"))
    return out.result(
        out.save_table("yearly_coverage", chart_files.yearly_coverage(entries))
    )


def analyse_playlists(
    spark: SparkSession,
    *,
    fetched: str,
    fetches: str,
    listing: str,
    onsets: str,
    output: str,
    audio_folder: str = Folder.PLAYLIST_AUDIO,
    result_folder: str | None = None,
    rescan: bool = False,
) -> JobResult:
    """List and download the videos of the ``fetched`` playlists, write beat reports, and save per-playlist coverage.

    ``audio_folder`` is the download folder within the listing. Reports are written to ``result_folder``, under
    ``output`` by default; existing reports are skipped. Pass ``rescan`` after changing them manually.
    """
    out = JobOutput(spark, output)
    out.include(catalogue.list_playlist_videos(spark, playlists=fetched, output=output))
    report_df = out.include(
        catalogue.download_playlists(
            spark, videos=fetched, fetches=fetches, output=output
        )
    )
    stored_files = read_table(spark, listing, schemas.STORED_FILES)
    tracks = materialize(
        playlists.find_stored_tracks(report_df, stored_files, audio_folder)
    )
    markers = beat_reports.get_beat_marks(tracks, read_onsets(spark, onsets))

    report_folder = out.managed_folder("playlist_beat_reports", result_folder, rescan)
    add_beat_reports(
        out, report_folder.lacking(tracks, col("result_name")), markers, report_folder
    )
    playlists_df = read_table(spark, fetched, schemas.PLAYLISTS)
    coverage = playlists.beat_coverage(
        playlists_df, report_df, tracks, rhythm.track_tempo(markers)
    )
    return out.result(out.save_table("playlist_coverage", coverage))


def analyse_downloads(
    spark: SparkSession,
    *,
    report: str,
    listing: str,
    onsets: str,
    output: str,
    result_folder: str | None = None,
    rescan: bool = False,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> JobResult:
    """Verify the downloads, filter to well-matched songs, select a file for each, and write its beat report.

    Stored files are not modified. Reports are written to ``result_folder``, under ``output`` by default; existing
    reports are skipped. Pass ``rescan`` after changing them manually.
    """
    out = JobOutput(spark, output)
    frames = read_onsets(spark, onsets)
    cleanup_result = catalogue.clean_up_downloads(
        spark, output=output, listing=listing, report=report, headers=headers
    )
    verified = out.include(cleanup_result).drop("matched")
    if "download_report" not in out.outputs:
        out.save_csv("download_report", verified)
    good_matches = out.save_csv(
        "good_matches", match_quality.good_matches(verified), good=count("*")
    )

    songs = song_audio.get_matched_songs(good_matches)
    tracks = materialize(
        song_audio.find_song_tracks(
            songs, read_table(spark, listing, schemas.STORED_FILES)
        )
    )
    markers = beat_reports.get_beat_marks(tracks, frames)
    beat_state = col("beat_state")
    totals = {state: count_if(beat_state == state) for state in song_audio.BEAT_STATES}
    beats = song_audio.song_beats(songs, tracks, rhythm.track_tempo(markers))
    beats = out.save_table("song_beats", beats, songs=count("*"), **totals)
    files = beats.select(
        "texto_buscado", "beat_state", "file_id", "folder", "file_name"
    )
    out.save_csv("chosen_files", files.filter(beat_state != song_audio.NO_AUDIO))
    out.save_csv("unanalysed_songs", files.filter(beat_state != song_audio.ANALYSED))

    report_folder = out.managed_folder("song_beat_reports", result_folder, rescan)
    report_name = beat_report_name(col("file_name"))
    pending = report_folder.lacking(
        beats.filter(beat_state == song_audio.ANALYSED), report_name
    )
    pending = pending.select(
        report_name.alias("result_name"),
        col("file_id").alias("track_id"),
        "file_name",
        "bpm",
    )
    pages = beat_reports.paginate_reports(
        beat_reports.build_report_lines(pending, markers)
    )
    out.totals["new_reports"] = report_folder.add(pages, order_by="page_no")
    return out.result(beats.drop("folder", "file_name"))


def prepare_latents(
    spark: SparkSession,
    *,
    report: str,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
    encoder: Encoder = spectral_summary,
    encoder_version: str | None = None,
    as_files: bool = False,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> JobResult:
    """Split recordings into clips, select those of well-matched songs, and encode them as ``clip_latents``.

    Completed stages are reused while their inputs are unchanged, so rerunning an interrupted job resumes it. A
    custom ``encoder`` requires an ``encoder_version``, which must be updated whenever the encoder's output changes.
    """
    if encoder is not spectral_summary and not encoder_version:
        raise InputError(
            "Give the encoder a version, so that the latents of another are never taken for its own."
        )
    files = read_audio(spark, listing, folder)
    out = JobOutput(spark, output)
    clips_df = out.stage(
        "clips",
        lambda: audio.clips(files),
        compute_audio_fingerprint(spark, listing, folder),
    )
    unsplit_files = clips_df.filter(col("status") != audio.OK).select(
        "file_id", "file_name", "status"
    )
    out.save_csv("unsplit_files", unsplit_files, set_aside=count("*"))

    def select_matched_tracks() -> DataFrame:
        return clips.select_tracks(
            clips_df, match_quality.good_matches(read_report(spark, report, headers))
        )

    selection = out.stage(
        "selected_tracks", select_matched_tracks, identity(spark, report), dict(headers)
    )
    out.save_csv(
        "name_collisions",
        selection.filter("outranked").drop("outranked"),
        name_collisions=count("*"),
    )

    def encode_selected_clips() -> DataFrame:
        tracks = selection.filter("NOT outranked").select(
            "file_id", "track_name", "similaridade"
        )
        return with_npy_bytes(
            audio.with_latents(
                audio.with_clip_id(clips_df).join(tracks, "file_id"), encoder
            )
        )

    encoded = out.stage("encoded_clips", encode_selected_clips, encoder_version)
    save_latents(out, encoded, as_files)
    return out.result(encoded)
