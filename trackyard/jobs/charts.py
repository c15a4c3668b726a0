"""Jobs that process the yearly and weekly charts and their audio downloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from trackyard.algorithms.joins import skew_join
from trackyard.conventions import STUDIED_GENRES, Folder
from trackyard.functions.names import full_stem, short_stem
from trackyard.jobs.inputs import read_listing
from trackyard.jobs.outputs import JobOutput, JobResult
from trackyard.operators import (
    chart_files,
    downloads,
    origins,
    storage,
    weekly_charts,
    yearly_charts,
)
from trackyard.sources import schemas
from trackyard.sources.csv_files import read_csv
from trackyard.sources.scratch import materialize
from trackyard.sources.tables import locate, read_table


def enrich_chart(
    spark: SparkSession,
    *,
    chart: str,
    lookups: str,
    output: str,
    market: str | None = None,
) -> JobResult:
    """Enrich each chart row with the country and genre of its artist's first lookup hit, and save as CSV.

    ``market`` is the chart's country, used when the input does not specify one.
    """
    songs = _fill_missing_market(read_table(spark, chart, schemas.YEARLY_CHART), market)
    enriched = origins.enrich_chart(
        songs, read_table(spark, lookups, schemas.ARTIST_LOOKUPS)
    )
    out = JobOutput(spark, output)
    return out.result(out.save_csv("enriched_chart", enriched, chart_rows=count("*")))


def merge_origins(
    spark: SparkSession, *, lookups: str, output: str, chart: str | None = None
) -> JobResult:
    """Backfill unknown countries and genres in the saved chart from new lookups, preserving manual corrections.

    Pass ``chart`` to initialize the saved table from it, or omit it to update the existing table in ``output``.
    """
    out = JobOutput(spark, output)
    existing = read_table(spark, chart or out.location("chart"), schemas.YEARLY_CHART)
    merged = origins.fill_unknown_origins(
        existing, read_table(spark, lookups, schemas.ARTIST_LOOKUPS)
    )
    return out.result(out.save_table("chart", merged, changed_rows=count_if("changed")))


def export_chart(spark: SparkSession, *, chart: str, output: str) -> JobResult:
    """Export the yearly chart losslessly to CSV for downstream jobs."""
    out = JobOutput(spark, output)
    return out.result(
        out.save_csv("chart_csv", read_table(spark, chart, schemas.YEARLY_CHART))
    )


def report_influence(
    spark: SparkSession,
    *,
    chart: str,
    output: str,
    genres: Mapping[str, Sequence[str]] = STUDIED_GENRES,
) -> JobResult:
    """Count chart songs by country of origin and genre, and save yearly, decade and overall tables.

    The three tables are saved together, as the ``grain`` partitions of ``influence_counts``. ``genres`` maps
    each country in the analysis to its list of genres.
    """
    counts = yearly_charts.influence_counts(
        read_table(spark, chart, schemas.YEARLY_CHART), genres
    )
    out = JobOutput(spark, output)
    return out.result(out.save_table("influence_counts", counts, "grain").drop("grain"))


def load_weekly_charts(
    spark: SparkSession,
    *,
    deliveries: str,
    output: str,
    market: str | None = None,
    keep_earlier: bool = False,
) -> JobResult:
    """Load all delivered weekly chart files into one table, and quarantine invalid and duplicate rows.

    ``market`` is the charts' country, used when the input does not specify one. With ``keep_earlier``, new rows are
    merged with the existing rows in ``output`` and deduplicated.
    """
    folder, file_format = locate(spark, deliveries, schemas.WEEKLY_CHART)
    if file_format == "csv":
        incoming = read_csv(
            spark, folder, schemas.WEEKLY_CHART, malformed_column="malformed_line"
        )
    else:
        null_string = lit(None).cast("string")
        incoming = read_table(spark, deliveries, schemas.WEEKLY_CHART).withColumn(
            "malformed_line", null_string
        )
    validated = weekly_charts.validate_rows(
        _fill_missing_market(incoming, market), isnotnull("malformed_line")
    )
    flagged = materialize(
        validated.withColumn("loaded", col("verdict") == weekly_charts.LOADED),
        split_on="loaded",
    )
    rejected = flagged.filter("NOT loaded").drop("loaded")

    out = JobOutput(spark, output)
    accepted = flagged.filter("loaded").select(*schemas.WEEKLY_CHART.columns)
    if keep_earlier and out.version("weekly_chart"):
        accepted = accepted.unionByName(out.read_table("weekly_chart")).distinct()
    out.save_table("weekly_chart", accepted, loaded=count("*"))
    out.save_table(
        "quarantine", rejected, rejected=coalesce(F.sum("row_count"), lit(0))
    )
    return out.result(
        flagged.groupBy("chart_id", "verdict").agg(
            F.sum("row_count").alias("row_count")
        )
    )


def fetch_chart_audio(
    spark: SparkSession, *, chart: str, searches: str, fetches: str, output: str
) -> JobResult:
    """Find the video for every chart song, and save its download outcome and audio file name."""
    outcomes = downloads.fetch_outcomes(
        downloads.chart_song_keys(read_table(spark, chart, schemas.YEARLY_CHART)),
        read_table(spark, searches, schemas.VIDEO_SEARCHES),
        read_table(spark, fetches, schemas.FETCH_LOG),
    )
    totals = {
        outcome: count_if(col("outcome") == outcome)
        for outcome in (downloads.DOWNLOADED, downloads.FAILED, downloads.NOT_FOUND)
    }
    out = JobOutput(spark, output)
    return out.result(out.save_table("fetch_outcomes", outcomes, **totals))


def list_chart_files(
    spark: SparkSession,
    *,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
) -> JobResult:
    """Save the file names of the chart downloads as CSV, from a storage ``listing`` or a scan of ``folder``."""
    files = storage.filter_files_in_folders(
        read_listing(spark, listing, folder), Folder.CHART_AUDIO if listing else ""
    )
    files = files.select("file_id", col("file_name").alias("filename"))
    out = JobOutput(spark, output)
    out.save_csv("file_list", files.select("filename"), files=count("*"))
    return out.result(files)


def find_missing_songs(
    spark: SparkSession,
    *,
    chart: str,
    files: str,
    output: str,
    whole_names: bool = False,
) -> JobResult:
    """Save the chart entries that have no audio file as CSV.

    ``files`` is a CSV file list or a storage listing. With ``whole_names``, file stems are not truncated at a dot.
    """
    missing = chart_files.missing_songs(
        read_table(spark, chart, schemas.YEARLY_CHART),
        _read_chart_downloads(spark, files),
        full_stem if whole_names else short_stem,
    )
    out = JobOutput(spark, output)
    return out.result(
        out.save_csv("missing_songs", missing, missing_entries=count("*"))
    )


def retry_missing_songs(
    spark: SparkSession,
    *,
    chart: str,
    searches: str,
    fetches: str,
    output: str,
    files: str | None = None,
) -> JobResult:
    """Retry the downloads of missing songs, and save the updated lists of files and missing songs.

    Pass ``files`` to initialize the saved file list from it, or omit it to update the existing list in ``output``.
    """
    out = JobOutput(spark, output)
    songs = read_table(spark, chart, schemas.YEARLY_CHART)
    existing_files = _read_chart_downloads(spark, files or out.location("file_list"))
    missing = materialize(chart_files.missing_songs(songs, existing_files))
    retried = materialize(
        chart_files.retry_missing(
            missing,
            songs,
            read_table(spark, searches, schemas.VIDEO_SEARCHES),
            read_table(spark, fetches, schemas.FETCH_LOG),
        )
    )
    recovered = retried.filter("NOT still_missing")
    out.save_csv(
        "file_list",
        existing_files.union(recovered.select("file_name")).toDF("filename"),
        files=count("*"),
    )
    still_missing = skew_join(missing, recovered, "name_song", "left_anti").select(
        missing.columns
    )
    out.save_csv("missing_songs", still_missing, missing_entries=count("*"))
    return out.result(retried.drop("file_name"))


def _fill_missing_market(chart: DataFrame, market: str | None) -> DataFrame:
    return chart.fillna({"market": market}) if market else chart


def _read_chart_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read the file names of the chart downloads from a CSV file list or a storage listing."""
    if locate(spark, location, schemas.FILE_LIST)[1] == "csv":
        return read_table(spark, location, schemas.FILE_LIST).toDF("file_name")
    listing = read_table(spark, location, schemas.STORED_FILES)
    return storage.filter_files_in_folders(listing, Folder.CHART_AUDIO).select(
        "file_name"
    )
