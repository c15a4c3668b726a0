"""Queries on clips and their latent vectors."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.jobs import latents as jobs
from trackyard.operators import clips, latent_models, sound_similarity
from trackyard.plans.downloads import SEARCH_REQUESTS_SQL
from trackyard.plans.match_quality import MATCH_QUALITY_JOB_SQL
from trackyard.plans.sql_parts import SONG_KEY, USABLE_LATENT
from trackyard.sources.schemas import (
    CLIP_LATENTS,
    DOWNLOAD_REPORT,
    SONG_CATALOGUE,
    STORED_FILES,
    YEARLY_CHART,
)
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path

_CLIP_SUFFIX_PATTERN = r"'_parte_[0-9]+\.mp3$'"
_CLIP_SEARCH_TEXT = (
    f"replace(regexp_replace(new_name, {_CLIP_SUFFIX_PATTERN}, ''), ' - ', ' ')"
)
_IS_ENCODED = f"file_id IN (SELECT clip_id FROM clip_latents WHERE {USABLE_LATENT})"


def clip_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clips of well-matched songs and strip the temporary prefix from their names."""
    result = jobs.select_clips(
        spark,
        listing=table_path(data_dir, STORED_FILES),
        report=table_path(data_dir, DOWNLOAD_REPORT),
        output=scratch_path(spark, "clip-selection"),
    )
    return result.rows.drop("old_name")


CLIP_SELECTION_JOB_SQL = f"""
WITH clips AS (
    SELECT *, regexp_replace(file_name, '^temp_', '') AS new_name FROM stored_files
    WHERE regexp_full_match(folder, 'busca_(completa|por_titulo)/[^/]*_divididas')
      AND NOT is_dir AND regexp_matches(file_name, {_CLIP_SUFFIX_PATTERN})
)
SELECT new_name, min(file_id) AS file_id, arg_min(folder, file_id) AS folder, count(*) AS copies
FROM clips WHERE {_CLIP_SEARCH_TEXT} IN (SELECT texto_buscado FROM ({MATCH_QUALITY_JOB_SQL})) GROUP BY new_name
"""


def latent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's encoding coverage and its clips with no usable latent vector."""
    return clips.latent_coverage(
        load(spark, data_dir, STORED_FILES), load(spark, data_dir, CLIP_LATENTS)
    )


LATENT_COVERAGE_SQL = f"""
SELECT folder, regexp_replace(file_name, {_CLIP_SUFFIX_PATTERN}, '') AS track, count(*) AS clips,
       count(*) FILTER (has_latent) AS encoded, encoded / clips AS coverage,
       coalesce(list(file_name ORDER BY file_name) FILTER (NOT has_latent), []) AS missing_clips
FROM (SELECT *, {_IS_ENCODED} AS has_latent FROM stored_files)
WHERE NOT is_dir AND folder GLOB '*/*_divididas' AND regexp_matches(file_name, {_CLIP_SUFFIX_PATTERN})
GROUP BY 1, 2
"""


def unencoded_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored clip with no usable latent vector."""
    return clips.unencoded_clips(
        load(spark, data_dir, STORED_FILES), load(spark, data_dir, CLIP_LATENTS)
    )


UNENCODED_CLIPS_SQL = f"""
SELECT file_id, folder, file_name FROM stored_files
WHERE NOT is_dir AND folder GLOB '*/*_divididas' AND regexp_matches(file_name, {_CLIP_SUFFIX_PATTERN})
  AND NOT {_IS_ENCODED}
"""


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue songs that pass each pipeline stage, from search to latent encoding."""
    tables = (SONG_CATALOGUE, DOWNLOAD_REPORT, STORED_FILES, CLIP_LATENTS)
    return clips.acquisition_funnel(*(load(spark, data_dir, table) for table in tables))


ACQUISITION_FUNNEL_SQL = f"""
WITH selected AS MATERIALIZED (
    SELECT {_CLIP_SEARCH_TEXT} AS searched, {_IS_ENCODED} AS has_latent FROM ({CLIP_SELECTION_JOB_SQL})
), stages AS (
    SELECT folder,
           song IN (SELECT texto_buscado FROM download_report) AS a,
           song IN (SELECT texto_buscado FROM download_report WHERE titulo_video_encontrado IS NOT NULL) AS b,
           song IN (SELECT texto_buscado FROM ({MATCH_QUALITY_JOB_SQL})) AS c,
           song IN (SELECT searched FROM selected) AS d,
           song IN (SELECT searched FROM selected WHERE has_latent) AS e
    FROM (SELECT DISTINCT folder, texto_buscado AS song FROM ({SEARCH_REQUESTS_SQL}) WHERE folder IS NOT NULL)
)
SELECT folder, count(*) AS songs, count(*) FILTER (a) AS reported, count(*) FILTER (a AND b) AS found,
       count(*) FILTER (a AND b AND c) AS well_matched, count(*) FILTER (a AND b AND c AND d) AS clipped,
       count(*) FILTER (a AND b AND c AND d AND e) AS encoded
FROM stages GROUP BY folder
"""


def latent_array_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latent vectors as named ``.npy`` arrays and read them back."""
    latents_path = table_path(data_dir, CLIP_LATENTS)
    return jobs.export_latents(
        spark, latents=latents_path, output=scratch_path(spark, "latent-export")
    ).rows


LATENT_ARRAY_EXPORT_SQL = f"""
SELECT track_name || printf('_parte_%03d.npy', clip_no) AS npy_name, clip_id, latent
FROM clip_latents WHERE {USABLE_LATENT} QUALIFY clip_id = min(clip_id) OVER (PARTITION BY npy_name)
"""


def latent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clip to one of twelve clusters based on its latent vector."""
    latents_path = table_path(data_dir, CLIP_LATENTS)
    return jobs.cluster_clips(
        spark, latents=latents_path, output=scratch_path(spark, "clusters")
    ).rows


def approx_similar_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each clip's five approximate nearest neighbours among the clips of other tracks."""
    return sound_similarity.find_similar_clips(load(spark, data_dir, CLIP_LATENTS))


def sound_alike_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Brazilian chart song, the recent United States hit that sounds most like it."""
    chart_df = load(spark, data_dir, YEARLY_CHART)
    latents_df = load(spark, data_dir, CLIP_LATENTS)
    return sound_similarity.find_similar_predecessors(chart_df, latents_df)


def imported_sound_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each United States song abroad, how much the market's own hits sounded like it before and after."""
    chart_df = load(spark, data_dir, YEARLY_CHART)
    latents_df = load(spark, data_dir, CLIP_LATENTS)
    return sound_similarity.compute_imported_influence(chart_df, latents_df)


IMPORTED_SOUND_INFLUENCE_SQL = f"""
WITH means AS (
    SELECT track_name, place, avg(value::DOUBLE) AS mean
    FROM (SELECT *, unnest(latent) AS value, unnest(range(64)) AS place FROM clip_latents WHERE {USABLE_LATENT})
    GROUP BY ALL
), sounds AS (
    SELECT track_name AS song_key, list(mean ORDER BY place) AS sound FROM means GROUP BY 1 HAVING bool_or(mean <> 0)
), entries AS (
    SELECT * FROM sounds JOIN (
        SELECT DISTINCT market, country, {SONG_KEY} AS song_key, chart_year FROM yearly_chart
        WHERE chart_year IS NOT NULL AND market <> 'United States'
    ) USING (song_key)
), pairs AS (
    SELECT import.market, import.song_key, arrival_year, hit.chart_year > arrival_year AS is_after,
           list_cosine_similarity(import.sound, hit.sound) AS cosine
    FROM (
        SELECT market, song_key, sound, min(chart_year) AS arrival_year FROM entries
        WHERE country = 'United States' GROUP BY ALL
    ) import
    LEFT JOIN (SELECT * FROM entries WHERE country = market) hit
      ON hit.market = import.market AND abs(hit.chart_year::BIGINT - arrival_year) BETWEEN 1 AND 5
)
SELECT market, song_key, arrival_year, count(*) FILTER (NOT is_after) AS hits_before,
       count(*) FILTER (is_after) AS hits_after, avg(cosine) FILTER (NOT is_after) AS similarity_before,
       avg(cosine) FILTER (is_after) AS similarity_after
FROM pairs GROUP BY ALL
"""


def genre_from_latents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's genre from its latent vectors and return it alongside the known label."""
    return jobs.learn_genres(
        spark,
        chart=table_path(data_dir, YEARLY_CHART),
        latents=table_path(data_dir, CLIP_LATENTS),
        output=scratch_path(spark, "genre-model"),
    ).rows


def latent_principal_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top eight principal components of the clip latent vectors."""
    return latent_models.principal_axes(load(spark, data_dir, CLIP_LATENTS))


def next_clip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear baseline that predicts the latent vector of a track's next clip from the current one."""
    return latent_models.fit_next_clip_model(load(spark, data_dir, CLIP_LATENTS))
