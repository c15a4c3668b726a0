"""Queries on the song catalogue, the playlists and their downloads."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.conventions import Status
from trackyard.jobs import catalogue as jobs
from trackyard.operators import catalogue, downloads
from trackyard.plans.sql_parts import (
    SUCCESSFUL_FETCHES,
    LATEST_SEARCHES,
    mp3_name,
    trim_sql,
)
from trackyard.sources.schemas import (
    DOWNLOAD_REPORT,
    FETCH_LOG,
    PLAYLISTS,
    SONG_CATALOGUE,
    VIDEO_SEARCHES,
)
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path


def catalogue_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the song catalogue."""
    return catalogue.deduplicate_songs(load(spark, data_dir, SONG_CATALOGUE))


CATALOGUE_DEDUPE_SQL = """
SELECT min(row_id) AS row_id, titulo, autor, ano, count(*) AS copies FROM song_catalogue GROUP BY ALL
"""


def author_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs searchable with an author and those searchable by title only."""
    return catalogue.author_status_counts(load(spark, data_dir, SONG_CATALOGUE))


AUTHOR_STATUS_COUNTS_SQL = f"""
SELECT if({trim_sql("autor")} = '', 'Busca por título', 'Busca completa') AS author_status, count(*) AS songs
FROM song_catalogue GROUP BY ALL
"""


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search text, target folder and sanitized file name for each catalogue song."""
    requests_df = downloads.with_search_request(load(spark, data_dir, SONG_CATALOGUE))
    return requests_df.select("row_id", "texto_buscado", "folder", "file_name")


SEARCH_REQUESTS_SQL = f"""
WITH songs AS (
    SELECT row_id, {trim_sql("titulo")} AS title, {trim_sql("autor")} AS author,
           {trim_sql("split_part(autor, '/', 1)")} AS main
    FROM song_catalogue
)
SELECT row_id, title AS texto_buscado, 'busca_por_titulo' AS folder, {mp3_name("title")} AS file_name
FROM songs WHERE title <> '' AND author = ''
UNION ALL
SELECT row_id, title || ' ' || main, 'busca_completa', {mp3_name("title || ' - ' || main")}
FROM songs WHERE title <> '' AND author <> ''
UNION ALL
SELECT row_id, 'Título Vazio', NULL, NULL FROM songs WHERE title = ''
"""


def catalogue_download_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue download report with each song's search text, matched video title and status."""
    return jobs.download_catalogue(
        spark,
        catalogue=table_path(data_dir, SONG_CATALOGUE),
        searches=table_path(data_dir, VIDEO_SEARCHES),
        fetches=table_path(data_dir, FETCH_LOG),
        output=scratch_path(spark, "catalogue-download"),
    ).rows


CATALOGUE_DOWNLOAD_JOB_SQL = f"""
WITH answered AS (
    SELECT requests.*, if(audio.search_id IS NULL OR len(audio.hits) = 0, plain.hits[1], audio.hits[1]) AS hit
    FROM ({SEARCH_REQUESTS_SQL}) requests
    LEFT JOIN {LATEST_SEARCHES} audio ON audio.search_text = texto_buscado || ' audio'
    LEFT JOIN {LATEST_SEARCHES} plain ON plain.search_text = texto_buscado
)
SELECT row_id, texto_buscado, if(folder IS NOT NULL AND hit.link <> '', hit.title, NULL) AS titulo_video_encontrado,
       CASE WHEN folder IS NULL THEN 'Falha'
            WHEN coalesce(hit.link, '') = '' THEN 'Falha (vídeo não encontrado)'
            WHEN hit.link IN (SELECT video_url FROM {SUCCESSFUL_FETCHES}) THEN 'Sucesso'
            ELSE 'Falha (erro no download)' END AS status
FROM answered
"""


def playlist_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all fetched playlists into one row per video entry."""
    playlists_path = table_path(data_dir, PLAYLISTS)
    return jobs.list_playlist_videos(
        spark, playlists=playlists_path, output=scratch_path(spark, "playlists")
    ).rows


PLAYLIST_LISTING_JOB_SQL = """
SELECT playlist_url, n::INT AS entry_no, entry.url AS url, entry.title AS title
FROM (SELECT playlist_url, unnest(entries) AS entry, generate_subscripts(entries, 1) AS n FROM playlists)
WHERE entry IS NOT NULL
"""


def playlist_download_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download status and file name of each playlist video."""
    return jobs.download_playlists(
        spark,
        videos=table_path(data_dir, PLAYLISTS),
        fetches=table_path(data_dir, FETCH_LOG),
        output=scratch_path(spark, "playlist-download"),
    ).rows


PLAYLIST_DOWNLOAD_JOB_SQL = f"""
WITH videos AS (
    SELECT playlist_url, {trim_sql("url")} AS link, {trim_sql("title")} AS name FROM ({PLAYLIST_LISTING_JOB_SQL})
)
SELECT playlist_url, link AS video_url, if(name = '', 'Título Vazio', name) AS texto_buscado,
       name AS titulo_video_encontrado,
       CASE WHEN link = '' OR name = '' THEN 'Falha (URL ou Título vazio no CSV)'
            WHEN good.video_url IS NOT NULL THEN 'Sucesso' ELSE 'Falha (erro no download)' END AS status,
       if(status = 'Sucesso', {mp3_name("name")}, NULL) AS file_name
FROM videos LEFT JOIN (SELECT DISTINCT video_url FROM {SUCCESSFUL_FETCHES}) good ON good.video_url = link
"""


def failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows with a download error or no video found, for manual review."""
    return downloads.filter_by_status(
        load(spark, data_dir, DOWNLOAD_REPORT), Status.DOWNLOAD_ERROR, Status.NOT_FOUND
    )


FAILED_DOWNLOADS_SQL = """
SELECT row_id, texto_buscado, titulo_video_encontrado, status FROM download_report
WHERE status IN ('Falha (erro no download)', 'Falha (vídeo não encontrado)')
"""


def daily_download_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed downloads per day."""
    return downloads.daily_totals(load(spark, data_dir, DOWNLOAD_REPORT))


DAILY_DOWNLOAD_TOTALS_SQL = """
SELECT logged_at::DATE AS report_day, count(*) FILTER (status LIKE 'Sucesso%') AS successes,
       count(*) - successes AS failures
FROM download_report GROUP BY 1
"""


def approx_fetch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of audio size and duration, to help evaluate the size limit and trim length."""
    return downloads.daily_fetch_quantiles(load(spark, data_dir, FETCH_LOG))
