"""Queries on the files written to storage by catalogue downloads."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.conventions import Folder
from trackyard.jobs import catalogue as jobs
from trackyard.operators import storage
from trackyard.plans.downloads import SEARCH_REQUESTS_SQL
from trackyard.sources.schemas import DOWNLOAD_REPORT, SONG_CATALOGUE, STORED_FILES
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path

_TEMPORARY_FILES = r"""(
    SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS stem, ends_with(file_name, '.mp3') AS is_mp3
    FROM stored_files
    WHERE NOT is_dir AND folder IN ('busca_completa', 'busca_por_titulo') AND starts_with(file_name, 'temp_')
)"""


def catalogue_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the playable audio files in both catalogue folders."""
    files_df = storage.filter_audio_files(
        load(spark, data_dir, STORED_FILES), *Folder.CATALOGUE
    )
    return files_df.select("file_id", "folder", "file_name", "size_bytes")


CATALOGUE_AUDIO_FILES_SQL = r"""
SELECT file_id, folder, file_name, size_bytes FROM stored_files
WHERE NOT is_dir AND folder IN ('busca_completa', 'busca_por_titulo')
  AND regexp_matches(file_name, '\.(mp3|wav|ogg|flac)$')
"""


def temp_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file extensions and total size of each temporary download."""
    return storage.group_temporary_files(load(spark, data_dir, STORED_FILES))


TEMP_FILE_GROUPS_SQL = f"""
SELECT folder, stem, list_sort(list(DISTINCT substr(file_name, length(stem) + 1))) AS extensions,
       sum(size_bytes)::BIGINT AS total_bytes
FROM {_TEMPORARY_FILES} GROUP BY folder, stem
"""


def temp_file_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan temporary file cleanup: keep MP3s, delete their copies in other formats, and leave the rest."""
    return storage.build_cleanup_plan(load(spark, data_dir, STORED_FILES))


TEMP_FILE_CLEANUP_PLAN_SQL = f"""
SELECT file_id, folder, file_name, stem, count(*) OVER same AS group_size,
       CASE WHEN is_mp3 THEN 'keep' WHEN bool_or(is_mp3) OVER same THEN 'delete' ELSE 'leave' END AS action
FROM {_TEMPORARY_FILES} WINDOW same AS (PARTITION BY folder, stem)
"""


def download_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download report after marking rows that match a temporary MP3 file as verified."""
    result = jobs.clean_up_downloads(
        spark,
        listing=table_path(data_dir, STORED_FILES),
        report=table_path(data_dir, DOWNLOAD_REPORT),
        output=scratch_path(spark, "download-cleanup"),
    )
    return result.rows.select("row_id", "texto_buscado", "status", "matched")


DOWNLOAD_CLEANUP_JOB_SQL = f"""
SELECT row_id, texto_buscado, if(searched IS NULL, status, 'Sucesso (Verificado)') AS status,
       searched IS NOT NULL AS matched
FROM download_report LEFT JOIN (
    SELECT DISTINCT replace(replace(stem, 'temp_', ''), ' - ', ' ') AS searched FROM {_TEMPORARY_FILES} WHERE is_mp3
) ON searched = texto_buscado
"""


def catalogue_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each catalogue song's file exists and whether its path collides with another song's."""
    return storage.check_catalogue_files(
        load(spark, data_dir, SONG_CATALOGUE), load(spark, data_dir, STORED_FILES)
    )


CATALOGUE_FILE_CHECK_SQL = f"""
WITH files AS (SELECT folder, file_name, min(file_id) AS id FROM stored_files WHERE NOT is_dir GROUP BY ALL)
SELECT row_id, song.folder, song.file_name,
       CASE WHEN done.id IS NOT NULL THEN 'final' WHEN draft.id IS NOT NULL THEN 'temporary' ELSE 'absent' END
           AS file_state,
       coalesce(done.id, draft.id) AS file_id,
       count(DISTINCT texto_buscado) OVER (PARTITION BY song.folder, song.file_name) AS claimants
FROM ({SEARCH_REQUESTS_SQL}) song
LEFT JOIN files done ON done.folder = song.folder AND done.file_name = song.file_name
LEFT JOIN files draft ON draft.folder = song.folder AND draft.file_name = 'temp_' || song.file_name
WHERE song.file_name IS NOT NULL
"""
