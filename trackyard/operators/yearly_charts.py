"""Year-end chart analytics: breakdowns by country of origin and genre, and their trends over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    desc_nulls_last,
    explode,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    regr_slope,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.ordering import with_row_number
from trackyard.conventions import (
    FIRST_YEAR,
    LAST_YEAR,
    SERIES_GENRES,
    STUDIED_GENRES,
    UNITED_STATES,
    UNKNOWN,
)
from trackyard.functions.nulls import all_not_null
from trackyard.functions.numbers import decade_label, year_to_decade
from trackyard.functions.text import sentence_case

ALL = "all"


def get_artist_history(chart_df: DataFrame, artist: str) -> DataFrame:
    """Return the chart entries whose artist exactly matches ``artist``."""
    return chart_df.filter(col("artist") == artist).select(
        "row_id", "market", "chart_year", "chart_pos", "song", "country", "genre"
    )


def get_decade_entries(
    chart_df: DataFrame, country: str, decade: int, genres: Sequence[str]
) -> DataFrame:
    """Return a country's entries in the given decade and genres, to drill down into the decade counts."""
    in_decade = col("chart_year").between(decade, decade + 9)
    condition = (col("country") == country) & in_decade & col("genre").isin(*genres)
    return chart_df.filter(condition).select(
        "row_id", "market", "chart_year", "chart_pos", "song", "artist", "genre"
    )


def count_by_country_and_year(chart_df: DataFrame) -> DataFrame:
    """Count rows and non-null column values per country of origin and year."""
    return (
        chart_df.filter(all_not_null("country", "chart_year"))
        .groupBy("country", "chart_year")
        .agg(
            year_to_decade(col("chart_year")).alias("decade"),
            count("*").alias("row_count"),
            count("chart_pos").alias("positions"),
            count("song").alias("songs"),
            count("artist").alias("artists"),
            count("genre").alias("genres"),
        )
    )


def influence_counts(
    chart_df: DataFrame, country_genres: Mapping[str, Sequence[str]] = STUDIED_GENRES
) -> DataFrame:
    """Count ranked songs per market, country, genre and period for the countries and genres in ``country_genres``.

    ``grain`` indicates whether ``period`` is a year, a decade in the study range, or overall. The genre ``all``
    includes unlisted genres too. The chart is scanned once, and its yearly counts are rolled up to coarser grains.
    """
    year = col("chart_year")
    studied_genre = when(
        array_contains(
            _genres_by_country(country_genres)[col("country")], col("genre")
        ),
        col("genre"),
    )
    yearly_counts_df = (
        chart_df.filter(year.isNotNull() & col("country").isin(*country_genres))
        .groupBy("market", "country", studied_genre.alias("studied"), "chart_year")
        .agg(count("chart_pos").alias("songs"))
    )
    in_study_range = year_to_decade(year).between(FIRST_YEAR // 10 * 10, LAST_YEAR)
    period_by_grain = map_from_arrays(
        lit(["yearly", "decade", "overall"]),
        array(year.cast("string"), when(in_study_range, decade_label(year)), lit(ALL)),
    )
    return (
        yearly_counts_df.select("*", explode(period_by_grain).alias("grain", "period"))
        .withColumn("genre", explode(array("studied", lit(ALL))))
        .filter(all_not_null("genre", "period"))
        .groupBy("market", "country", "genre", "grain", "period")
        .agg(F.sum("songs").alias("songs"))
    )


def build_genre_series(
    chart_df: DataFrame,
    country_genres: Mapping[str, Sequence[str]] = SERIES_GENRES,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build a labelled, zero-filled time series of ranked song counts per country, genre and year."""
    year = col("chart_year")
    grid_df = (
        chart_df.sparkSession.range(first_year, last_year + 1, numPartitions=1)
        .select(col("id").cast("int"), explode(_genres_by_country(country_genres)))
        .select("key", explode("value"), "id")
        .toDF("country", "genre", "chart_year")
    )
    all_genres = sorted(
        {genre for genres in country_genres.values() for genre in genres}
    )
    counts_df = (
        chart_df.filter(
            col("country").isin(*country_genres) & col("genre").isin(all_genres)
        )
        .filter(year.between(first_year, last_year))
        .groupBy(grid_df.columns)
        .agg(count("chart_pos").alias("songs"))
    )
    # Safe to broadcast: the counts have at most one row per requested country, genre and year.
    return grid_df.join(broadcast(counts_df), grid_df.columns, "left").select(
        *grid_df.columns,
        coalesce("songs", lit(0)).alias("songs"),
        sentence_case(col("genre")).alias("genre_label"),
        decade_label(year).alias("decade_label"),
    )


def find_top_countries(chart_df: DataFrame) -> DataFrame:
    """Return the country with the most entries and the alphabetically last country per market and year.

    The two differ whenever taking the maximum of name and count independently would report the wrong country.
    """
    counts_df = (
        chart_df.filter(all_not_null("chart_year", "country"))
        .groupBy("market", "chart_year", "country")
        .count()
    )
    return counts_df.groupBy("market", "chart_year").agg(
        F.max("count").alias("songs"),
        min_by("country", struct(-col("count"), "country")).alias("top_country"),
        F.max("country").alias("max_country"),
    )


def find_duplicate_rows(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Return each duplicate row's ID, first occurrence ID and copy number, comparing all columns but ``id_col``."""
    first_id_col = f"first_{id_col}"
    keyed_df = df.select(
        id_col,
        struct(*(name for name in df.columns if name != id_col)).alias("content"),
    )
    duplicate_keys_df = (
        keyed_df.groupBy("content")
        .agg(F.min(id_col).alias(first_id_col), count("*").alias("copies"))
        .filter("copies > 1")
    )
    occurrences_df = skew_join(keyed_df, duplicate_keys_df, "content", "inner").select(
        id_col, first_id_col
    )
    return with_row_number(occurrences_df, [first_id_col], [id_col], "copy_no").filter(
        "copy_no > 1"
    )


def market_influence(chart_df: DataFrame) -> DataFrame:
    """Per market and decade, the domestic and the United States share of the entries of known origin."""
    country = nullif("country", lit(UNKNOWN))
    known_count = count(country)
    shares_df = (
        chart_df.filter(all_not_null("chart_year"))
        .groupBy("market", year_to_decade(col("chart_year")).alias("decade"))
        .agg(
            count("*").alias("entries"),
            known_count.alias("known"),
            try_divide(count_if(country == UNITED_STATES), known_count).alias(
                "us_share"
            ),
            try_divide(count_if(country == col("market")), known_count).alias(
                "domestic_share"
            ),
        )
    )
    us_share_rank = F.rank().over(
        Window.partitionBy("decade").orderBy(desc_nulls_last("us_share"))
    )
    return shares_df.withColumn("us_place", when(col("known") > 0, us_share_rank))


def compute_domestic_trend(chart_df: DataFrame) -> DataFrame:
    """Per market, the yearly slopes of United States and of domestic songs, and how the two move together."""
    has_position = col("chart_pos").isNotNull()
    country = col("country")
    yearly_counts_df = (
        chart_df.filter(all_not_null("chart_year"))
        .groupBy("market", "chart_year")
        .agg(
            count_if(has_position & (country == UNITED_STATES)).alias("us"),
            count_if(has_position & (country == col("market"))).alias("domestic"),
        )
    )
    stddev_product = sqrt(var_pop("us") * var_pop("domestic"))
    return yearly_counts_df.groupBy("market").agg(
        count("*").alias("years"),
        regr_slope("us", "chart_year").alias("us_slope"),
        regr_slope("domestic", "chart_year").alias("domestic_slope"),
        try_divide(covar_pop("us", "domestic"), stddev_product).alias("correlation"),
    )


def exported_genres(
    chart_df: DataFrame, origin_country: str = UNITED_STATES
) -> DataFrame:
    """Compute genre shares of songs from ``origin_country`` per foreign market, and lift over the pooled share.

    The windows run over one aggregated row per market and genre, regardless of input size.
    """
    is_export = (col("country") == origin_country) & (col("market") != origin_country)
    exports_df = chart_df.filter(is_export & (col("genre") != UNKNOWN))
    counts_df = exports_df.groupBy("market", "genre").agg(count("*").alias("songs"))
    market_window = Window.partitionBy("market")
    share = col("songs") / F.sum("songs").over(market_window)
    overall_share = (
        F.sum("songs").over(Window.partitionBy("genre"))
        / counts_df.agg(F.sum("songs")).scalar()
    )
    rank = row_number().over(market_window.orderBy(desc("songs"), "genre"))
    return counts_df.select(
        "*",
        share.alias("share"),
        (share / overall_share).alias("lift"),
        rank.alias("place"),
    )


def _genres_by_country(country_genres: Mapping[str, Sequence[str]]) -> Column:
    genre_arrays = (
        lit(list(dict.fromkeys(genres))).cast("array<string>")
        for genres in country_genres.values()
    )
    return map_from_arrays(lit(list(country_genres)), array(*genre_arrays))
