"""Queries on audio file coverage for chart songs."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.conventions import Folder
from trackyard.functions.names import full_stem
from trackyard.jobs import charts as jobs
from trackyard.operators import chart_files
from trackyard.operators.storage import filter_files_in_folders
from trackyard.plans.sql_parts import (
    FIRST_LINK,
    SUCCESSFUL_FETCHES,
    LATEST_SEARCHES,
    SONG_KEY,
)
from trackyard.sources.schemas import (
    FETCH_LOG,
    STORED_FILES,
    VIDEO_SEARCHES,
    YEARLY_CHART,
)
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path

_CHART = """(
    SELECT *, replace(coalesce(song, 'nan') || '-' || coalesce(artist, 'nan'), ' ', '') AS name_song FROM yearly_chart
)"""
_FILES = r"""(
    SELECT file_id, file_name, split_part(file_name, '.', 1) AS stem,
           regexp_replace(file_name, '(?s)^(.+)\.[^.]*$', '\1') AS full_stem
    FROM stored_files WHERE folder = 'downloaded_audios' AND NOT is_dir
)"""
CHART_ENTRIES = f"(SELECT DISTINCT chart_id, chart_year, chart_pos, country, genre, name_song FROM {_CHART})"


def _load_chart_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, YEARLY_CHART), filter_files_in_folders(
        load(spark, data_dir, STORED_FILES), Folder.CHART_AUDIO
    )


def chart_audio_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart song's video URL, download outcome and output file name."""
    return jobs.fetch_chart_audio(
        spark,
        chart=table_path(data_dir, YEARLY_CHART),
        searches=table_path(data_dir, VIDEO_SEARCHES),
        fetches=table_path(data_dir, FETCH_LOG),
        output=scratch_path(spark, "chart-audio"),
    ).rows


CHART_AUDIO_FETCH_JOB_SQL = f"""
WITH found AS (
    SELECT song_key, {FIRST_LINK} AS video_url
    FROM (SELECT DISTINCT {SONG_KEY} AS song_key FROM yearly_chart)
    LEFT JOIN {LATEST_SEARCHES} ON search_text = song_key
    WHERE song_key IS NOT NULL
), obtained AS (
    SELECT video_url, least(40, arg_max(duration_s, fetch_id)) AS kept_s FROM {SUCCESSFUL_FETCHES} GROUP BY video_url
)
SELECT song_key, video_url,
       CASE WHEN video_url IS NULL THEN 'not_found' WHEN kept_s IS NULL THEN 'failed' ELSE 'downloaded' END AS outcome,
       if(outcome = 'downloaded', song_key || '.mp3', NULL) AS file_name, kept_s
FROM found LEFT JOIN obtained USING (video_url)
"""


def file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regular files in the chart download folder."""
    listing_path = table_path(data_dir, STORED_FILES)
    return jobs.list_chart_files(
        spark, listing=listing_path, output=scratch_path(spark, "inventory")
    ).rows


FILE_INVENTORY_JOB_SQL = f"SELECT file_id, file_name AS filename FROM {_FILES}"


def missing_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart entries with no matching audio file."""
    return jobs.find_missing_songs(
        spark,
        chart=table_path(data_dir, YEARLY_CHART),
        files=table_path(data_dir, STORED_FILES),
        output=scratch_path(spark, "missing-songs"),
    ).rows


MISSING_SONGS_JOB_SQL = (
    f"SELECT * FROM {CHART_ENTRIES} ANTI JOIN {_FILES} ON name_song = stem"
)


def missing_songs_by_whole_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart entries with no audio file, joining on the full stem so names containing dots can match."""
    return chart_files.missing_songs(
        *_load_chart_and_files(spark, data_dir), stem=full_stem
    )


MISSING_SONGS_BY_WHOLE_NAME_SQL = (
    f"SELECT * FROM {CHART_ENTRIES} ANTI JOIN {_FILES} ON name_song = full_stem"
)


def missing_number_ones(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    position: int | None = 1,
) -> DataFrame:
    """Return the number-one hits with no full-stem file match, which have priority for manual download.

    Use ``year`` and ``position`` to select other missing entries. ``position=None`` includes all positions.
    """
    return chart_files.filter_entries(
        missing_songs_by_whole_name(spark, data_dir), year, position
    )


MISSING_NUMBER_ONES_SQL = f"{MISSING_SONGS_BY_WHOLE_NAME_SQL} WHERE chart_pos = 1"


def missing_songs_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download retry outcome for each missing song."""
    return jobs.retry_missing_songs(
        spark,
        chart=table_path(data_dir, YEARLY_CHART),
        files=table_path(data_dir, STORED_FILES),
        searches=table_path(data_dir, VIDEO_SEARCHES),
        fetches=table_path(data_dir, FETCH_LOG),
        output=scratch_path(spark, "missing-retry"),
    ).rows


MISSING_SONGS_RETRY_JOB_SQL = f"""
SELECT name_song, count(*) AS chart_rows, coalesce(fetched.outcome, 'not_found') AS outcome,
       fetched.outcome IS DISTINCT FROM 'downloaded' OR regexp_matches(name_song, '[./]') AS still_missing
FROM ({MISSING_SONGS_JOB_SQL}) LEFT JOIN ({CHART_AUDIO_FETCH_JOB_SQL}) fetched ON song_key = name_song GROUP BY ALL
"""


def matched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each chart row to its matching audio files."""
    return chart_files.match_songs_to_files(*_load_chart_and_files(spark, data_dir))


MATCHED_SONGS_SQL = f"""
SELECT row_id, file_id, name_song, chart_year, chart_pos, file_name FROM {_CHART} JOIN {_FILES} ON name_song = stem
"""


def matched_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song-to-file matches per year, flagging years with no matches and those with the lowest nonzero count."""
    return chart_files.matches_per_year(*_load_chart_and_files(spark, data_dir))


MATCHED_PER_YEAR_SQL = f"""
WITH years AS (
    SELECT chart_year, count(row_id) AS matches
    FROM (SELECT range::INT AS chart_year FROM range(1960, 2024)) FULL JOIN ({MATCHED_SONGS_SQL}) USING (chart_year)
    WHERE chart_year IS NOT NULL GROUP BY ALL
)
SELECT *, matches = 0 AS is_absent,
       matches IS NOT DISTINCT FROM (SELECT min(matches) FROM years WHERE matches > 0) AS is_fewest
FROM years
"""


def missing_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing song counts and audio coverage by year and for each of the top ten positions."""
    return chart_files.missing_counts(*_load_chart_and_files(spark, data_dir))


MISSING_SONG_COUNTS_SQL = f"""
WITH entries AS (SELECT *, name_song NOT IN (SELECT stem FROM {_FILES}) AS lacking FROM {CHART_ENTRIES}), buckets AS (
    SELECT 'year' AS breakdown, chart_year AS bucket, lacking FROM entries WHERE chart_year IS NOT NULL
    UNION ALL SELECT 'position', range::INT, lacking FROM range(1, 11) LEFT JOIN entries ON chart_pos = range
)
SELECT breakdown, bucket, count(lacking) AS entries, count(*) FILTER (lacking) AS missing,
       avg((NOT lacking)::INT) AS obtained_share
FROM buckets GROUP BY breakdown, bucket
"""


def dotted_name_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs reported as missing only because their name contains a dot."""
    return chart_files.find_dotted_key_matches(*_load_chart_and_files(spark, data_dir))


DOTTED_NAME_RECOVERY_SQL = f"""
SELECT name_song, count(DISTINCT row_id) AS chart_rows, count(DISTINCT file_id) AS files, min(file_name) AS file_name
FROM {_CHART} JOIN {_FILES} ON name_song = full_stem WHERE contains(name_song, '.') GROUP BY name_song
"""


def fuzzy_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the names of unmatched files against the keys of missing songs."""
    return chart_files.find_fuzzy_matches(*_load_chart_and_files(spark, data_dir))
