"""Queries that run end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.conventions import KNOWN_GENRES, Folder
from trackyard.jobs import workflows as jobs
from trackyard.plans.chart_files import (
    CHART_ENTRIES,
    DOTTED_NAME_RECOVERY_SQL,
    MISSING_SONGS_RETRY_JOB_SQL,
)
from trackyard.plans.downloads import PLAYLIST_DOWNLOAD_JOB_SQL
from trackyard.plans.match_quality import MATCH_QUALITY_JOB_SQL
from trackyard.plans.origins import (
    AREA_COUNTRY_RESOLUTION_SQL,
    CHART_ORIGIN_MERGE_SQL,
    GENRE_TAG_REPAIR_SQL,
)
from trackyard.plans.rhythm import TRACK_TEMPO_SQL
from trackyard.plans.sql_parts import trim_sql
from trackyard.plans.storage import DOWNLOAD_CLEANUP_JOB_SQL
from trackyard.plans.streams import STREAM_WEEKLY_CHART_UPSERT_SQL
from trackyard.plans.weekly_charts import YEAR_END_CHART_SQL
from trackyard.plans.yearly_charts import DUPLICATE_CHART_ROWS_SQL
from trackyard.sources import schemas
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import table_path


def chart_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the chart, resolve cities to countries and normalise genres to the known set."""
    return jobs.clean_chart(
        spark,
        chart=table_path(data_dir, schemas.YEARLY_CHART),
        lookups=table_path(data_dir, schemas.ARTIST_LOOKUPS),
        output=scratch_path(spark, "chart-cleaning"),
    ).rows


CHART_CLEANING_JOB_SQL = f"""
WITH cleaned AS (
    SELECT chart.*, {trim_sql("replace(lower(chart.genre), '-', ' ')")} AS plain,
           coalesce(if(areas.area IS NULL, merged.country, areas.country), 'Unknown') AS new_country,
           if(plain IN {KNOWN_GENRES}, plain, coalesce(tags.genre, 'Unknown')) AS new_genre
    FROM yearly_chart chart JOIN ({CHART_ORIGIN_MERGE_SQL}) merged USING (row_id)
    LEFT JOIN ({AREA_COUNTRY_RESOLUTION_SQL}) areas ON areas.area = merged.country
    LEFT JOIN ({GENRE_TAG_REPAIR_SQL}) tags ON tags.artist = chart.artist
    WHERE row_id NOT IN (SELECT row_id FROM ({DUPLICATE_CHART_ROWS_SQL}))
)
SELECT row_id, chart_id, market, chart_year, chart_pos, song, artist, new_country AS country, new_genre AS genre,
       new_country IS DISTINCT FROM cleaned.country OR new_genre IS DISTINCT FROM cleaned.genre AS changed
FROM cleaned
"""


def weekly_to_yearly_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each chart's yearly top 100 from validated, corrected weekly data, enriched with country and genre."""
    return jobs.study_weekly_charts(
        spark,
        weekly=table_path(data_dir, schemas.WEEKLY_CHART),
        lookups=table_path(data_dir, schemas.ARTIST_LOOKUPS),
        output=scratch_path(spark, "weekly-study"),
    ).rows


WEEKLY_TO_YEARLY_STUDY_JOB_SQL = f"""
WITH loaded AS (
    SELECT DISTINCT * FROM weekly_chart
    WHERE chart_date IS NOT NULL AND chart_rank BETWEEN 1 AND 100
      AND {trim_sql("song")} <> '' AND {trim_sql("artist")} <> ''
), markets AS (
    SELECT chart_id, market FROM loaded GROUP BY chart_id, market
    QUALIFY row_number() OVER (PARTITION BY chart_id ORDER BY count(*) DESC, market) = 1
), winners AS ({STREAM_WEEKLY_CHART_UPSERT_SQL.replace("weekly_chart", "loaded")}
), ranked AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, 'Unknown' AS country, 'Unknown' AS genre
    FROM ({YEAR_END_CHART_SQL.replace("weekly_chart", "winners")}) JOIN markets USING (chart_id)
)
SELECT finished.* EXCLUDE (row_id, changed), points, weeks
FROM ({CHART_CLEANING_JOB_SQL.replace("yearly_chart", "ranked")}) finished JOIN ranked USING (row_id)
"""


def chart_audio_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chart year's entries by the pass that downloaded them and list the songs still missing."""
    return jobs.collect_chart_audio(
        spark,
        chart=table_path(data_dir, schemas.YEARLY_CHART),
        listing=table_path(data_dir, schemas.STORED_FILES),
        searches=table_path(data_dir, schemas.VIDEO_SEARCHES),
        fetches=table_path(data_dir, schemas.FETCH_LOG),
        output=scratch_path(spark, "chart-audio-collection"),
    ).rows


CHART_AUDIO_COLLECTION_JOB_SQL = f"""
SELECT chart_id, chart_year, count(*) AS entries, count(*) FILTER (still_missing IS NULL) AS first_pass,
       count(*) FILTER (NOT still_missing) AS recovered, count(*) FILTER (still_missing) AS missing,
       count(dotted.file_name) FILTER (still_missing) AS misreported,
       (first_pass + recovered) / entries AS obtained_share,
       coalesce(list(name_song ORDER BY chart_pos NULLS LAST, name_song) FILTER (still_missing), []) AS missing_songs
FROM {CHART_ENTRIES} LEFT JOIN ({MISSING_SONGS_RETRY_JOB_SQL}) USING (name_song)
LEFT JOIN ({DOTTED_NAME_RECOVERY_SQL}) dotted USING (name_song)
WHERE chart_year IS NOT NULL GROUP BY chart_id, chart_year
"""


def playlists_to_beats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-playlist counts of videos, downloads, stored and analysed files and beats, plus median tempo."""
    return jobs.analyse_playlists(
        spark,
        fetched=table_path(data_dir, schemas.PLAYLISTS),
        fetches=table_path(data_dir, schemas.FETCH_LOG),
        listing=table_path(data_dir, schemas.STORED_FILES),
        onsets=table_path(data_dir, schemas.ONSET_FRAMES),
        output=scratch_path(spark, "playlist-beats"),
    ).rows


PLAYLISTS_TO_BEATS_JOB_SQL = f"""
WITH report AS MATERIALIZED ({PLAYLIST_DOWNLOAD_JOB_SQL}), tracks AS (
    SELECT file_name, min(file_id) AS track_id FROM stored_files
    WHERE folder = '{Folder.PLAYLIST_AUDIO}' AND NOT is_dir GROUP BY file_name
), lists AS (
    SELECT playlist_url, count(DISTINCT nullif(video_url, '')) AS videos
    FROM (SELECT DISTINCT playlist_url FROM playlists) LEFT JOIN report USING (playlist_url) GROUP BY playlist_url
)
SELECT playlist_url, videos, count(file_name) AS downloads, count(track_id) AS stored, count(tempo.beats) AS analysed,
       coalesce(sum(tempo.beats), 0)::BIGINT AS beats, median(bpm) AS median_bpm,
       analysed / nullif(count(track_id), 0) AS coverage
FROM lists LEFT JOIN (SELECT DISTINCT playlist_url, file_name FROM report) USING (playlist_url)
LEFT JOIN tracks USING (file_name) LEFT JOIN ({TRACK_TEMPO_SQL}) tempo USING (track_id)
GROUP BY playlist_url, videos
"""


def downloads_to_beats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-matched song with its selected file and beat metrics, or the reason they are missing."""
    return jobs.analyse_downloads(
        spark,
        report=table_path(data_dir, schemas.DOWNLOAD_REPORT),
        listing=table_path(data_dir, schemas.STORED_FILES),
        onsets=table_path(data_dir, schemas.ONSET_FRAMES),
        output=scratch_path(spark, "download-beats"),
    ).rows


DOWNLOADS_TO_BEATS_JOB_SQL = rf"""
WITH verified_report AS (
    SELECT marked.*, titulo_video_encontrado
    FROM ({DOWNLOAD_CLEANUP_JOB_SQL}) marked JOIN download_report USING (row_id)
), songs AS (
    SELECT texto_buscado, max(similaridade) AS similaridade
    FROM ({MATCH_QUALITY_JOB_SQL.replace("download_report", "verified_report")}) GROUP BY texto_buscado
), files AS (
    SELECT file_id, regexp_replace(file_name, '\.(mp3|wav|ogg|flac)$', '') AS stem,
           replace(replace(stem, 'temp_', ''), ' - ', ' ') AS texto_buscado
    FROM stored_files
    WHERE (folder IN {Folder.CATALOGUE} OR folder GLOB '{Folder.SELECTED}') AND NOT is_dir AND stem <> file_name
)
SELECT texto_buscado, similaridade,
       CASE WHEN file_id IS NULL THEN 'no_audio' WHEN beats IS NULL THEN 'no_signal' ELSE 'analysed' END AS beat_state,
       file_id, beats, bpm
FROM songs LEFT JOIN files USING (texto_buscado) LEFT JOIN ({TRACK_TEMPO_SQL}) ON track_id = file_id
QUALIFY row_number() OVER (PARTITION BY texto_buscado ORDER BY beats IS NULL, file_id) = 1
"""


def audio_to_latents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clip of the well-matched recordings with its checksum and latent vector.

    If a clip has no latent vector, ``problem`` gives the reason.
    """
    result = jobs.prepare_latents(
        spark,
        listing=table_path(data_dir, schemas.STORED_FILES),
        report=table_path(data_dir, schemas.DOWNLOAD_REPORT),
        output=scratch_path(spark, "audio-latents"),
    )
    return result.rows.select(
        "track_name",
        "clip_no",
        "file_id",
        "similaridade",
        "pcm_sha256",
        "npy_name",
        "clip_id",
        "latent",
        "problem",
    )
