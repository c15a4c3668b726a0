"""Jobs that build the song catalogue, resolve download statuses and score match quality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from trackyard.conventions import GOOD_SCORE, Folder, Status
from trackyard.jobs.inputs import DEFAULT_HEADERS, read_listing, read_report
from trackyard.jobs.outputs import JobOutput, JobResult
from trackyard.operators import downloads, match_quality, scraping, storage
from trackyard.operators.catalogue import merge_crawl
from trackyard.operators.match_model import (
    MatchModel,
    build_match_examples,
    extract_match_features,
    evaluate_predictions,
)
from trackyard.sources import schemas
from trackyard.sources.scratch import materialize, materialize_counted
from trackyard.sources.tables import identity, locate, read_table

CATALOGUE_HEADER = ("Titulo", "Autor", "Ano")
REPORT_COLUMNS = ("texto_buscado", "titulo_video_encontrado", "status")


def scrape_catalogue(spark: SparkSession, *, pages: str, output: str) -> JobResult:
    """Follow the index links of the stored pages and save the distinct songs as CSV, if there are any."""
    observation = Observation()
    out = JobOutput(spark, output)
    is_song = col("titulo").isNotNull()
    observed = scraping.group_links_by_song(_read_link_visits(spark, pages)).observe(
        observation,
        count_if(is_song).alias("saved_songs"),
        coalesce(F.sum(when(~is_song, col("links"))), lit(0)).alias("failed_links"),
    )
    songs = materialize(observed).filter(is_song).drop("links")
    out.totals.update(observation.get)
    if out.totals["saved_songs"]:
        _save_catalogue(out, songs)
    return out.result(songs)


def merge_crawled_songs(
    spark: SparkSession, *, pages: str, output: str, catalogue: str | None = None
) -> JobResult:
    """Upsert crawled songs into the saved catalogue, inserting new songs and correcting years.

    Pass ``catalogue`` to initialize the saved table from it, or omit it to update the existing table in ``output``.
    """
    out = JobOutput(spark, output)
    existing = read_table(
        spark, catalogue or out.location("song_catalogue"), schemas.SONG_CATALOGUE
    )
    merged = materialize(
        merge_crawl(
            existing, scraping.get_scraped_songs(_read_link_visits(spark, pages))
        )
    )
    max_row_id = merged.agg(greatest(F.max("row_id"), lit(0))).first()[0]
    row_id = coalesce("row_id", monotonically_increasing_id() + max_row_id + 1)
    totals = {
        action: count_if(col("action") == action)
        for action in ("inserted", "updated", "kept")
    }
    out.save_table("song_catalogue", merged.withColumn("row_id", row_id), **totals)
    return out.result(merged)


def download_catalogue(
    spark: SparkSession, *, catalogue: str, searches: str, fetches: str, output: str
) -> JobResult:
    """Find a video for every catalogue song, and save the status report and a failure log."""
    report_df = downloads.catalogue_report(
        read_table(spark, catalogue, schemas.SONG_CATALOGUE),
        read_table(spark, searches, schemas.VIDEO_SEARCHES),
        read_table(spark, fetches, schemas.FETCH_LOG),
    )
    out = JobOutput(spark, output)
    return out.result(
        _save_report(
            out,
            "download",
            materialize(report_df.drop(*scraping.SONG)),
            "row_id",
            *REPORT_COLUMNS,
        )
    )


def list_playlist_videos(
    spark: SparkSession, *, playlists: str, output: str
) -> JobResult:
    """Flatten the fetched playlists and save their videos as CSV, if there are any."""
    videos = downloads.playlist_videos(read_table(spark, playlists, schemas.PLAYLISTS))
    out = JobOutput(spark, output)
    out.totals["videos"] = 0
    if not videos.isEmpty():
        out.save_csv(
            "playlist_videos",
            videos.select(*schemas.PLAYLIST_VIDEOS.columns),
            videos=count("*"),
        )
    return out.result(videos)


def download_playlists(
    spark: SparkSession, *, videos: str, fetches: str, output: str
) -> JobResult:
    """Resolve the status and file name of every playlist video, and save the report and a failure log.

    ``videos`` is a CSV video list or the table of fetched playlists.
    """
    if locate(spark, videos, schemas.PLAYLIST_VIDEOS)[1] == "csv":
        videos_df = read_table(spark, videos, schemas.PLAYLIST_VIDEOS)
    else:
        videos_df = downloads.playlist_videos(
            read_table(spark, videos, schemas.PLAYLISTS)
        )
    report_df = materialize(
        downloads.playlist_report(
            videos_df, read_table(spark, fetches, schemas.FETCH_LOG)
        )
    )
    out = JobOutput(spark, output)
    return out.result(
        _save_report(
            out,
            "playlist",
            report_df,
            "playlist_url",
            "video_url",
            *REPORT_COLUMNS,
            "file_name",
        )
    )


def clean_up_downloads(
    spark: SparkSession,
    *,
    output: str,
    listing: str | None = None,
    store: str | None = None,
    report: str | None = None,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> JobResult:
    """Mark report rows as verified if their audio exists under a temporary name, and list redundant files.

    Files come from a storage ``listing`` or a scan of the ``store`` folder; none are deleted. Pass ``report``
    to initialize the saved report from it, or omit it to update the existing report in ``output``.
    """
    out = JobOutput(spark, output)
    files = read_listing(spark, listing, store, Folder.CATALOGUE)
    report_df = read_report(spark, report or out.location("download_report"), headers)
    out.save_csv(
        "redundant_files",
        storage.build_cleanup_plan(files).filter("action = 'delete'"),
        redundant=count("*"),
    )
    verified, out.totals["marked_rows"] = materialize_counted(
        storage.verify_report(report_df, files), col("matched")
    )
    if out.totals["marked_rows"]:
        out.save_csv("download_report", verified.drop("matched"))
    return out.result(verified)


def score_matches(
    spark: SparkSession,
    *,
    report: str,
    output: str,
    threshold: int = GOOD_SCORE,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> JobResult:
    """Score the verified downloads by title similarity and save those above ``threshold`` as CSV."""
    good_matches = match_quality.good_matches(
        read_report(spark, report, headers), threshold
    )
    out = JobOutput(spark, output)
    return out.result(out.save_csv("good_matches", good_matches, good=count("*")))


def learn_matches(
    spark: SparkSession,
    *,
    report: str,
    output: str,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> JobResult:
    """Train a video-to-song match classifier on manually labelled rows, then save and evaluate it."""
    examples = materialize(build_match_examples(read_report(spark, report, headers)))
    model = MatchModel.fit(examples)
    predictions = examples.withColumn("probability", model.probability())
    out = JobOutput(spark, output)
    out.save_table("match_model", model.as_table(spark))
    out.totals.update(evaluate_predictions(predictions.filter("split = 'test'")))
    return out.result(
        out.save_table(
            "match_probabilities", predictions.select("row_id", "split", "probability")
        )
    )


def predict_matches(
    spark: SparkSession,
    *,
    model: str,
    report: str,
    output: str,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> JobResult:
    """Apply a saved match model to a report, and save the probability that each row's video matches its song."""
    match_model = MatchModel.from_table(read_table(spark, model, schemas.MATCH_MODEL))
    features = extract_match_features(read_report(spark, report, headers))
    predictions = features.select(
        "row_id", match_model.probability().alias("probability")
    )
    out = JobOutput(spark, output)
    return out.result(
        out.save_table("match_probabilities", predictions, lines=count("*"))
    )


def build_scored_catalogue(
    spark: SparkSession, *, pages: str, searches: str, fetches: str, output: str
) -> JobResult:
    """Run the scraping, download and scoring stages, saving the catalogue, the report and the good matches.

    Completed stages are reused while their inputs are unchanged, so rerunning an interrupted job resumes it.
    """
    pages_df = read_table(spark, pages, schemas.SITE_PAGES)
    logs = read_table(spark, searches, schemas.VIDEO_SEARCHES), read_table(
        spark, fetches, schemas.FETCH_LOG
    )
    out = JobOutput(spark, output)
    pages_fingerprint = identity(spark, pages)
    songs = out.stage(
        "stages/songs",
        lambda: scraping.get_scraped_songs(scraping.resolve_link_outcomes(pages_df)),
        pages_fingerprint,
    )
    if not songs.isEmpty():
        _save_catalogue(out, songs)

    log_fingerprints = identity(spark, searches), identity(spark, fetches)
    report_df = out.stage(
        "stages/report",
        lambda: downloads.catalogue_report(songs, *logs),
        *log_fingerprints,
    )
    _save_report(out, "download", report_df, *REPORT_COLUMNS)

    scoring_input = report_df.select("source_url", "titulo", "autor", *REPORT_COLUMNS)
    scored = out.stage(
        "stages/scored", lambda: match_quality.with_download_verdict(scoring_input)
    )
    out.save_csv("good_matches", scored.filter("good").drop("good"), good=count("*"))
    return out.result(scored.drop("busca_limpa", "titulo_limpo"))


def _read_link_visits(spark: SparkSession, pages: str) -> DataFrame:
    return scraping.resolve_link_outcomes(read_table(spark, pages, schemas.SITE_PAGES))


def _save_catalogue(out: JobOutput, songs: DataFrame) -> None:
    out.save_csv(
        "catalogue",
        songs.select(*scraping.SONG).toDF(*CATALOGUE_HEADER),
        saved_songs=count("*"),
    )


def _save_report(
    out: JobOutput, prefix: str, report_df: DataFrame, *columns: str
) -> DataFrame:
    failures = report_df.filter(col("status") != Status.SUCCESS)
    out.save_csv(
        f"{prefix}_failures",
        failures.select("texto_buscado", "video_url", "status", "problem"),
    )
    return out.save_csv(
        f"{prefix}_report", report_df.select(*columns), **downloads.success_totals()
    )
