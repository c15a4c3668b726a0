"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.plans.match_quality import scores_sql
from trackyard.plans.sql_parts import FIRST_LINK, FRAMES, LATEST_LOOKUPS
from trackyard.sources.schemas import (
    ARTIST_LOOKUPS,
    DOWNLOAD_REPORT,
    FETCH_LOG,
    ONSET_FRAMES,
    VIDEO_SEARCHES,
    WEEKLY_CHART,
)
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import table_path
from trackyard.streaming import charts, downloads, segments


def stream_weekly_chart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all weekly chart entries and corrections, and return the current charts."""
    weekly_path = table_path(data_dir, WEEKLY_CHART)
    return charts.upsert_weekly_charts(
        spark, weekly=weekly_path, output=scratch_path(spark, "weekly-upsert")
    ).rows


STREAM_WEEKLY_CHART_UPSERT_SQL = """
SELECT * EXCLUDE (market) FROM weekly_chart WHERE chart_date IS NOT NULL AND chart_rank BETWEEN 1 AND 100
QUALIFY row_number() OVER (
    PARTITION BY chart_id, chart_date, chart_rank
    ORDER BY received_at DESC, weeks_on_board DESC NULLS LAST, song DESC NULLS LAST, artist DESC NULLS LAST
) = 1
"""


def stream_origin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of weekly chart rows by market, year and artist country."""
    return charts.count_origins(
        spark,
        weekly=table_path(data_dir, WEEKLY_CHART),
        lookups=table_path(data_dir, ARTIST_LOOKUPS),
        output=scratch_path(spark, "origin-counts"),
    ).rows


STREAM_ORIGIN_COUNTS_SQL = f"""
SELECT market, year(chart_date)::INT AS chart_year, coalesce(hits[1].area.name, 'Unknown') AS country,
       count(*) AS entries
FROM (SELECT DISTINCT * FROM weekly_chart) LEFT JOIN {LATEST_LOOKUPS} USING (artist)
WHERE chart_date IS NOT NULL GROUP BY ALL
"""


def stream_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count download attempts by hour and outcome."""
    fetches_path = table_path(data_dir, FETCH_LOG)
    return downloads.monitor_fetches(
        spark, fetches=fetches_path, output=scratch_path(spark, "fetch-outcomes")
    ).rows


STREAM_FETCH_OUTCOMES_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour_start,
       CASE WHEN error_text IS NOT NULL THEN 'error'
            WHEN size_bytes IS NULL OR duration_s IS NULL OR NOT isfinite(duration_s) THEN 'incomplete'
            WHEN size_bytes > 52428800 THEN 'too_large' WHEN duration_s <= 0 THEN 'empty' ELSE 'ok' END AS outcome,
       count(*) AS attempts, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY ALL
"""


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each video's download attempts into session windows and report each session's final outcome."""
    fetches_path = table_path(data_dir, FETCH_LOG)
    return downloads.find_retry_bursts(
        spark, fetches=fetches_path, output=scratch_path(spark, "retry-bursts")
    ).rows


STREAM_RETRY_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY video_url ORDER BY fetched_at) AS gap
    FROM (SELECT DISTINCT * FROM fetch_log)
), bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY video_url ORDER BY fetched_at) AS burst
    FROM gaps
)
SELECT video_url, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS attempts,
       count(error_text) AS errors, last(error_text ORDER BY fetched_at, fetch_id) AS last_error
FROM bursts GROUP BY video_url, burst
"""


def stream_search_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts to fetch each search's video in the ten minutes after the search."""
    return downloads.follow_searches(
        spark,
        searches=table_path(data_dir, VIDEO_SEARCHES),
        fetches=table_path(data_dir, FETCH_LOG),
        output=scratch_path(spark, "search-to-fetch"),
    ).rows


STREAM_SEARCH_TO_FETCH_SQL = f"""
SELECT search_id, link AS video_url, count(DISTINCT fetch_id) AS attempts, min(fetched_at) AS first_fetch_at
FROM (SELECT *, {FIRST_LINK} AS link FROM video_searches)
LEFT JOIN fetch_log
  ON fetch_log.video_url = link AND fetched_at BETWEEN searched_at AND searched_at + INTERVAL 10 MINUTE
WHERE link IS NOT NULL GROUP BY search_id, link
"""


def stream_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert report rows and return each song's latest download status and match score."""
    report_path = table_path(data_dir, DOWNLOAD_REPORT)
    return downloads.upsert_statuses(
        spark, report=report_path, output=scratch_path(spark, "report-upsert")
    ).rows


_LATEST_REPORT_ROWS = """(
    SELECT *, count(*) OVER (PARTITION BY texto_buscado) AS reports FROM download_report WHERE texto_buscado IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY texto_buscado ORDER BY logged_at DESC, row_id DESC) = 1
)"""
STREAM_REPORT_UPSERT_SQL = f"""
SELECT texto_buscado, row_id, status, similaridade, reports FROM {scores_sql(_LATEST_REPORT_ROWS)}
"""


def stream_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming onset frames into 10-second segments per track."""
    onsets_path = table_path(data_dir, ONSET_FRAMES)
    return segments.summarise_segments(
        spark, onsets=onsets_path, output=scratch_path(spark, "track-segments")
    ).rows


STREAM_TRACK_SEGMENTS_SQL = f"""
SELECT track_id, floor(t / 10)::BIGINT AS clip_no, count(*) AS frames, avg(strength) AS mean_strength,
       max(strength) AS peak_strength, first(t ORDER BY strength DESC, t) AS peak_t
FROM {FRAMES} GROUP BY ALL
"""
