"""Queries on the yearly charts."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.conventions import STUDIED_GENRES, UNITED_STATES
from trackyard.jobs import charts as jobs
from trackyard.operators import yearly_charts
from trackyard.operators.turning_points import find_turning_points
from trackyard.sources.schemas import YEARLY_CHART
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path


def chart_influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs from the United States and from Brazil per market and genre, by year, by decade and overall."""
    chart_path = table_path(data_dir, YEARLY_CHART)
    return jobs.report_influence(
        spark, chart=chart_path, output=scratch_path(spark, "influence")
    ).rows


CHART_INFLUENCE_REPORT_SQL = """
WITH studied AS (
    SELECT * FROM yearly_chart WHERE chart_year IS NOT NULL AND country IN ('United States', 'Brazil')
), by_genre AS (
    SELECT * REPLACE ('all' AS genre) FROM studied
    UNION ALL
    SELECT * FROM studied
    WHERE country = 'United States' AND genre IN ('pop', 'folk', 'rock', 'hip hop', 'jazz', 'rap')
       OR country = 'Brazil' AND genre IN ('pop', 'samba', 'rock', 'sertanejo', 'funk', 'rap')
), by_period AS (
    SELECT *, chart_year::VARCHAR AS period FROM by_genre
    UNION ALL SELECT *, (chart_year // 10) || '0s' FROM by_genre WHERE chart_year BETWEEN 1960 AND 2029
    UNION ALL SELECT *, 'all' FROM by_genre
)
SELECT market, country, genre, period, count(chart_pos) AS songs FROM by_period GROUP BY ALL
"""


def chart_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly chart to CSV and read it back."""
    chart_path = table_path(data_dir, YEARLY_CHART)
    return jobs.export_chart(
        spark, chart=chart_path, output=scratch_path(spark, "chart-export")
    ).rows


CHART_CSV_ROUND_TRIP_SQL = "SELECT * FROM yearly_chart"


def artist_chart_history(
    spark: SparkSession, data_dir: str, artist: str = "Banda Zuvelimbra"
) -> DataFrame:
    """Return all yearly chart entries for an artist."""
    return yearly_charts.get_artist_history(load(spark, data_dir, YEARLY_CHART), artist)


ARTIST_CHART_HISTORY_SQL = """
SELECT row_id, market, chart_year, chart_pos, song, country, genre
FROM yearly_chart WHERE artist = 'Banda Zuvelimbra'
"""


def decade_entries(
    spark: SparkSession, data_dir: str, country: str = UNITED_STATES, decade: int = 2010
) -> DataFrame:
    """Return the chart entries for a country and decade, filtered to that country's studied genres."""
    return yearly_charts.get_decade_entries(
        load(spark, data_dir, YEARLY_CHART), country, decade, STUDIED_GENRES[country]
    )


DECADE_ENTRIES_SQL = """
SELECT row_id, market, chart_year, chart_pos, song, artist, genre FROM yearly_chart
WHERE country = 'United States' AND chart_year BETWEEN 2010 AND 2019
  AND genre IN ('pop', 'folk', 'rock', 'hip hop', 'jazz', 'rap')
"""


def country_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chart rows and non-null values per country of origin and year."""
    return yearly_charts.count_by_country_and_year(load(spark, data_dir, YEARLY_CHART))


COUNTRY_YEAR_COUNTS_SQL = """
SELECT country, chart_year, (floor(chart_year / 10) * 10)::INT AS decade, count(*) AS row_count,
       count(chart_pos) AS positions, count(song) AS songs, count(artist) AS artists, count(genre) AS genres
FROM yearly_chart WHERE country IS NOT NULL AND chart_year IS NOT NULL GROUP BY ALL
"""


def genre_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled, zero-filled time series of yearly counts per tracked genre, for plotting."""
    return yearly_charts.build_genre_series(load(spark, data_dir, YEARLY_CHART))


GENRE_YEAR_SERIES_SQL = """
WITH series AS (
    SELECT 'United States' AS country, unnest(['pop', 'folk', 'rock', 'hip hop', 'jazz', 'rap']) AS genre
    UNION ALL SELECT 'Brazil', unnest(['pop', 'rock', 'funk', 'rap'])
), grid AS (SELECT *, unnest(range(1960, 2024))::INT AS chart_year FROM series)
SELECT country, genre, chart_year, count(chart_pos) AS songs,
       upper(genre[1]) || genre[2:] AS genre_label, (chart_year // 10) || '0s' AS decade_label
FROM grid LEFT JOIN yearly_chart USING (country, genre, chart_year) GROUP BY ALL
"""


def year_top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country of origin with the most entries per market and year."""
    return yearly_charts.find_top_countries(load(spark, data_dir, YEARLY_CHART))


YEAR_TOP_COUNTRY_SQL = """
WITH counts AS (
    SELECT market, chart_year, country, count(*) AS n FROM yearly_chart
    WHERE chart_year IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT market, chart_year, max(n) AS songs, first(country ORDER BY n DESC, country) AS top_country,
       max(country) AS max_country
FROM counts GROUP BY ALL
"""


def duplicate_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chart rows that duplicate an earlier row."""
    return yearly_charts.find_duplicate_rows(load(spark, data_dir, YEARLY_CHART))


DUPLICATE_CHART_ROWS_SQL = """
SELECT row_id, min(row_id) OVER copies AS first_row_id, row_number() OVER copies AS copy_no
FROM yearly_chart
WINDOW copies AS (PARTITION BY chart_id, market, chart_year, chart_pos, song, artist, country, genre ORDER BY row_id)
QUALIFY copy_no > 1
"""


def market_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic and United States shares of each market's charts, decade by decade."""
    return yearly_charts.market_influence(load(spark, data_dir, YEARLY_CHART))


MARKET_INFLUENCE_SQL = """
WITH shares AS (
    SELECT market, (floor(chart_year / 10) * 10)::INT AS decade, count(*) AS entries,
           count(*) FILTER (country <> 'Unknown') AS known,
           count(*) FILTER (country = 'United States') / nullif(known, 0) AS us_share,
           count(*) FILTER (country = market AND country <> 'Unknown') / nullif(known, 0) AS domestic_share
    FROM yearly_chart WHERE chart_year IS NOT NULL GROUP BY 1, 2
)
SELECT *, if(known > 0, rank() OVER (PARTITION BY decade ORDER BY us_share DESC NULLS LAST), NULL)::INT AS us_place
FROM shares
"""


def national_vs_us_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a market's own music rises as that of the United States falls."""
    return yearly_charts.compute_domestic_trend(load(spark, data_dir, YEARLY_CHART))


NATIONAL_VS_US_TREND_SQL = """
WITH yearly AS (
    SELECT market, chart_year, count(chart_pos) FILTER (country = 'United States') AS us,
           count(chart_pos) FILTER (country = market) AS domestic
    FROM yearly_chart WHERE chart_year IS NOT NULL GROUP BY 1, 2
)
SELECT market, count(*) AS years,
       if(count(*) > 1, regr_slope(us, chart_year), NULL) AS us_slope,
       if(count(*) > 1, regr_slope(domestic, chart_year), NULL) AS domestic_slope,
       if(min(us) < max(us) AND min(domestic) < max(domestic), corr(us, domestic), NULL) AS correlation
FROM yearly GROUP BY market
"""


def export_genres_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres that each market takes from the United States, and which it favours more than others do."""
    return yearly_charts.exported_genres(load(spark, data_dir, YEARLY_CHART))


EXPORT_GENRES_BY_MARKET_SQL = """
WITH counts AS (
    SELECT market, genre, count(*) AS songs FROM yearly_chart
    WHERE country = 'United States' AND market <> country AND genre <> 'Unknown' GROUP BY ALL
)
SELECT *, songs / sum(songs) OVER (PARTITION BY market) AS share,
       share / (sum(songs) OVER (PARTITION BY genre) / sum(songs) OVER ()) AS lift,
       (row_number() OVER (PARTITION BY market ORDER BY songs DESC, genre))::INT AS place
FROM counts
"""


def influence_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each market's share of domestic, and of United States songs, changed most, with its test."""
    return find_turning_points(load(spark, data_dir, YEARLY_CHART))


INFLUENCE_TURNING_POINTS_SQL = """
WITH entries AS (
    SELECT market, chart_year, origin, coalesce(country, 'Unknown') <> 'Unknown' AS known,
           known AND country = if(origin = 'us', 'United States', market) AS hit
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM yearly_chart), (VALUES ('us'), ('domestic')) origins(origin)
    WHERE chart_year IS NOT NULL
), candidates AS (
    SELECT market, chart_year AS split FROM entries WHERE known GROUP BY market, chart_year
    QUALIFY chart_year > min(chart_year) OVER (PARTITION BY market)
), counted AS (
    SELECT market, origin, split,
           count(*) FILTER (chart_year < split AND hit) AS a, count(*) FILTER (chart_year < split AND known) - a AS b,
           count(*) FILTER (chart_year >= split AND hit) AS c, count(*) FILTER (chart_year >= split AND known) - c AS d,
           count(*) FILTER (chart_year < split) AS early, count(*) FILTER (chart_year >= split) AS late
    FROM entries JOIN candidates USING (market) GROUP BY market, origin, split
), best AS (
    SELECT *, count(*) OVER (PARTITION BY market, origin) AS tried,
           coalesce((a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0) AS chi
    FROM counted QUALIFY row_number() OVER (PARTITION BY market, origin ORDER BY chi DESC, split) = 1
)
SELECT market, origin, split AS turning_year, chi AS chi_square,
       a / (a + b) AS share_before, c / (c + d) AS share_after,
       list_sum([exp(-((sqrt(chi) + (step + 0.5) / 1000) ** 2) / 2) FOR step IN range(10000)])
           * sqrt(2 / pi()) / 1000 * tried < 0.05 AS significant,
       c * early > (early - b) * late OR a * late > (late - d) * early AS robust
FROM best
"""
