"""Queries on the origins and genres of artists."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.jobs import charts as jobs
from trackyard.operators import origins
from trackyard.plans.sql_parts import LATEST_LOOKUPS, trim_sql
from trackyard.sources.schemas import ARTIST_LOOKUPS, YEARLY_CHART
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path

_LATEST_HITS = """(
    SELECT artist, hits[1] AS hit FROM artist_lookups WHERE len(hits) > 0
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY artist)
)"""


def chart_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the chart with the country and genre from each artist's first lookup hit."""
    result = jobs.enrich_chart(
        spark,
        chart=table_path(data_dir, YEARLY_CHART),
        lookups=table_path(data_dir, ARTIST_LOOKUPS),
        output=scratch_path(spark, "chart-enrich"),
    )
    return result.rows.drop("chart_id", "market")


CHART_ENRICH_JOB_SQL = f"""
SELECT row_id, chart_year, chart_pos, song, artist,
       coalesce(hits[1].area.name, 'Unknown') AS country, coalesce(hits[1].tags[1].name, 'Unknown') AS genre
FROM yearly_chart LEFT JOIN {LATEST_LOOKUPS} USING (artist)
"""


def chart_origin_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the chart's unknown countries and genres from artist lookups."""
    result = jobs.merge_origins(
        spark,
        chart=table_path(data_dir, YEARLY_CHART),
        lookups=table_path(data_dir, ARTIST_LOOKUPS),
        output=scratch_path(spark, "origin-merge"),
    )
    return result.rows.select("row_id", "artist", "country", "genre", "changed")


CHART_ORIGIN_MERGE_SQL = f"""
WITH merged AS (
    SELECT *,
           if(coalesce(country, 'Unknown') = 'Unknown', coalesce(hit.area.name, country), country) AS new_country,
           if(coalesce(genre, 'Unknown') = 'Unknown', coalesce(hit.tags[1].name, genre), genre) AS new_genre
    FROM yearly_chart LEFT JOIN {_LATEST_HITS} USING (artist)
)
SELECT row_id, artist, new_country AS country, new_genre AS genre,
       new_country IS DISTINCT FROM merged.country OR new_genre IS DISTINCT FROM merged.genre AS changed
FROM merged
"""


def genre_tag_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's first tag that matches a known genre."""
    return origins.repair_genre_tags(load(spark, data_dir, ARTIST_LOOKUPS))


GENRE_TAG_REPAIR_SQL = f"""
WITH tags AS (
    SELECT artist, unnest(hit.tags).name AS tag, generate_subscripts(hit.tags, 1) AS n FROM {_LATEST_HITS}
), checked AS (
    SELECT *, {trim_sql("replace(lower(tag), '-', ' ')")} AS plain,
           plain IN ('pop', 'folk', 'rock', 'hip hop', 'jazz', 'rap', 'samba', 'sertanejo', 'funk') AS is_genre
    FROM tags
)
SELECT artist, min(tag) FILTER (n = 1) AS first_tag, coalesce(arg_min(plain, n) FILTER (is_genre), 'Unknown') AS genre,
       (min(n) FILTER (is_genre))::INT AS tag_no
FROM (SELECT DISTINCT artist FROM artist_lookups) LEFT JOIN checked USING (artist) GROUP BY artist
"""


def area_country_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city or region of origin in the artist lookups to its country."""
    return origins.resolve_area_countries(load(spark, data_dir, ARTIST_LOOKUPS))


AREA_COUNTRY_RESOLUTION_SQL = """
WITH RECURSIVE named AS (
    SELECT hit.area.name AS area, hit.area.parent AS parent FROM (SELECT unnest(hits) AS hit FROM artist_lookups)
    WHERE hit.area.name IS NOT NULL
), parents AS (
    SELECT area, parent FROM named WHERE parent IS NOT NULL GROUP BY area, parent
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, parent) = 1
), descent AS (
    SELECT area, area AS country, 0 AS hops
    FROM ((SELECT area FROM named UNION SELECT parent FROM parents) EXCEPT SELECT area FROM parents)
    UNION ALL
    SELECT parents.area, country, hops + 1 FROM descent JOIN parents ON parents.parent = descent.area
)
SELECT area, count(*) AS mentions, country, hops FROM named LEFT JOIN descent USING (area) GROUP BY ALL
"""
