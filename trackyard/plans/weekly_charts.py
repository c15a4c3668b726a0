"""Queries on the weekly charts."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.operators import weekly_charts
from trackyard.plans.sql_parts import SONG_KEY
from trackyard.sources.schemas import WEEKLY_CHART, YEARLY_CHART
from trackyard.sources.tables import load

_TOP_TEN = """
SELECT market, (row_number() OVER (PARTITION BY market ORDER BY count(song) DESC, {0}))::INT AS place, {0},
       count(song) AS appearances
FROM weekly_chart WHERE {0} IS NOT NULL GROUP BY market, {0} QUALIFY place <= 10
"""
_SONG_WEEKS = """(
    SELECT chart_id, song, artist, chart_date, min(chart_rank) AS chart_rank FROM weekly_chart
    WHERE song IS NOT NULL AND artist IS NOT NULL AND chart_date IS NOT NULL AND chart_rank BETWEEN 1 AND 100
    GROUP BY ALL
)"""


def weekly_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten artists with the most chart appearances in each market."""
    return weekly_charts.top_values_by_market(
        load(spark, data_dir, WEEKLY_CHART), "artist"
    )


WEEKLY_TOP_ARTISTS_SQL = _TOP_TEN.format("artist")


def weekly_top_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent ``weeks_on_board`` values in each market."""
    return weekly_charts.top_values_by_market(
        load(spark, data_dir, WEEKLY_CHART), "weeks_on_board"
    )


WEEKLY_TOP_STAYS_SQL = _TOP_TEN.format("weeks_on_board")


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's runs of consecutive weeks on a chart."""
    return weekly_charts.chart_runs(load(spark, data_dir, WEEKLY_CHART))


CHART_RUNS_SQL = f"""
WITH gaps AS (
    SELECT *, chart_date - lag(chart_date) OVER (PARTITION BY chart_id, song, artist ORDER BY chart_date) AS gap
    FROM {_SONG_WEEKS}
), runs AS (
    SELECT *, 1 + count(*) FILTER (gap > 7) OVER (PARTITION BY chart_id, song, artist ORDER BY chart_date) AS n
    FROM gaps
)
SELECT chart_id, song, artist, n::INT AS run_no, min(chart_date) AS first_date, max(chart_date) AS last_date,
       count(*) AS weeks, min(chart_rank) AS best_rank
FROM runs GROUP BY ALL
"""


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's survival curve: how many songs chart for at least a given number of weeks."""
    return weekly_charts.compute_survival(load(spark, data_dir, WEEKLY_CHART))


CHART_SURVIVAL_SQL = """
WITH stays AS (
    SELECT market, max(weeks_on_board) AS length FROM weekly_chart
    WHERE song IS NOT NULL AND artist IS NOT NULL AND weeks_on_board >= 1 GROUP BY market, chart_id, song, artist
)
SELECT market, weeks, count(*) FILTER (length = weeks) AS ended, count(*) FILTER (length >= weeks) AS reached,
       reached / count(*) AS reached_share
FROM (SELECT DISTINCT market, length AS weeks FROM stays) JOIN stays USING (market) GROUP BY market, weeks
"""


def year_end_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the weekly charts into yearly top 100 rankings."""
    return weekly_charts.year_end_chart(load(spark, data_dir, WEEKLY_CHART))


YEAR_END_CHART_SQL = f"""
WITH totals AS (
    SELECT chart_id, year(chart_date)::INT AS chart_year, song, artist,
           sum(101 - chart_rank)::BIGINT AS points, count(*) AS weeks
    FROM {_SONG_WEEKS} GROUP BY ALL
)
SELECT chart_id, chart_year,
       (row_number() OVER (PARTITION BY chart_id, chart_year ORDER BY points DESC, song, artist))::INT AS chart_pos,
       song, artist, points, weeks
FROM totals QUALIFY chart_pos <= 100
"""


def exported_vs_local_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which weekly hits of the United States reached Brazil's yearly chart."""
    return weekly_charts.flag_exported_hits(
        load(spark, data_dir, WEEKLY_CHART), load(spark, data_dir, YEARLY_CHART)
    )


EXPORTED_VS_LOCAL_HITS_SQL = f"""
WITH home AS (
    SELECT lower({SONG_KEY}) AS song_key, count(DISTINCT chart_date) AS us_weeks,
           min(chart_rank) AS us_best_rank, min(chart_date) AS us_first_date
    FROM weekly_chart
    WHERE market = 'United States' AND chart_date IS NOT NULL AND chart_rank BETWEEN 1 AND 100 GROUP BY 1
), abroad AS (SELECT lower({SONG_KEY}) AS song_key, * FROM yearly_chart WHERE market = 'Brazil')
SELECT home.*, count(row_id) > 0 AS exported, min(chart_year) AS brazil_first_year, min(chart_pos) AS brazil_best_pos
FROM home LEFT JOIN abroad USING (song_key) WHERE song_key IS NOT NULL GROUP BY ALL
"""


def crossover_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag in days between a song's chart debuts for each pair of markets."""
    return weekly_charts.crossover_lag(load(spark, data_dir, WEEKLY_CHART))


CROSSOVER_LAG_SQL = f"""
WITH debuts AS (SELECT lower({SONG_KEY}) AS song_key, market, min(chart_date) AS debut FROM weekly_chart GROUP BY ALL)
SELECT a.market AS from_market, b.market AS to_market, count(*) AS songs,
       median((b.debut - a.debut)::DOUBLE) AS median_days, max(b.debut - a.debut)::INT AS max_days
FROM debuts a JOIN debuts b ON a.song_key = b.song_key AND a.debut < b.debut GROUP BY ALL
"""


def approx_chart_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of charting songs and artists per market."""
    return weekly_charts.estimate_distinct_counts(load(spark, data_dir, WEEKLY_CHART))
