"""Weekly chart transformations: validation, rankings, song longevity and crossover between markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    lag,
    lit,
    lower,
    median,
    min_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from trackyard.algorithms.ordering import top_per_group, with_row_number
from trackyard.conventions import BRAZIL, CHART_DEPTH, UNITED_STATES
from trackyard.functions.names import song_key
from trackyard.functions.nulls import all_not_null
from trackyard.functions.text import is_blank
from trackyard.sources.scratch import materialize

LOADED = "loaded"
DUPLICATE = "repeat"

# A theta sketch of 2^14 entries has a standard error of 0.8%, and its estimate does not depend on row order.
_SKETCH_BITS = 14


def slot_rejection_reason() -> Column:
    """Return the rejection reason for a missing date or an invalid rank, or null if both are valid."""
    has_valid_rank = coalesce(col("chart_rank").between(1, CHART_DEPTH), lit(False))
    return when(col("chart_date").isNull(), "no_date").when(~has_valid_rank, "bad_rank")


def validate_rows(
    weekly_df: DataFrame, is_malformed: Column | None = None
) -> DataFrame:
    """Validate each distinct row, adding its ``verdict`` and the ``row_count`` for that verdict.

    Among identical valid rows, one counts as ``loaded`` and the rest as ``repeat``. Rows matching
    ``is_malformed`` are marked ``malformed``.
    """
    rejection_reason = coalesce(
        when(lit(False) if is_malformed is None else is_malformed, "malformed"),
        slot_rejection_reason(),
        when(is_blank(col("song")) | is_blank(col("artist")), "no_name"),
    )
    row_count = col("count")
    verdict_counts = when(
        rejection_reason.isNotNull(), create_map(rejection_reason, row_count)
    ).otherwise(create_map(lit(LOADED), lit(1), lit(DUPLICATE), row_count - 1))
    distinct_df = weekly_df.groupBy(weekly_df.columns).count()
    return distinct_df.select(
        *weekly_df.columns, explode(verdict_counts).alias("verdict", "row_count")
    ).filter("row_count > 0")


def apply_corrections(weekly_df: DataFrame) -> DataFrame:
    """Keep the latest row per chart, date and rank, breaking ties by weeks on chart, song and artist, descending."""
    key_cols = ["chart_id", "chart_date", "chart_rank"]
    latest_entry = F.max(struct("received_at", "weeks_on_board", "song", "artist"))
    return (
        weekly_df.groupBy(key_cols)
        .agg(latest_entry.alias("entry"))
        .select(*key_cols, "entry.*")
    )


def to_yearly_chart(weekly_df: DataFrame) -> DataFrame:
    """Build year-end charts from corrected weekly rows, adding a ``row_id`` and each chart's most frequent market."""
    market_counts_df = weekly_df.groupBy(
        col("chart_id").alias("chart"), "market"
    ).count()
    markets_df = market_counts_df.groupBy("chart").agg(
        min_by("market", struct(-col("count"), "market")).alias("market")
    )
    ranked_df = year_end_chart(apply_corrections(weekly_df)).join(
        markets_df, col("chart_id").eqNullSafe(col("chart"))
    )
    return with_row_number(
        materialize(ranked_df.drop("chart")),
        [],
        ["chart_id", "chart_year", "chart_pos"],
        "row_id",
    )


def top_values_by_market(
    weekly_df: DataFrame, column: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequent values of ``column`` per market, counting rows with a non-null song."""
    counts_df = (
        weekly_df.filter(all_not_null(column))
        .groupBy("market", column)
        .agg(count("song").alias("appearances"))
    )
    ranked_df = top_per_group(
        counts_df, ["market"], [desc("appearances"), column], top_n
    )
    return ranked_df.select("market", "place", column, "appearances")


def chart_runs(weekly_df: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each song's appearances on a chart into consecutive runs.

    Rows are deduplicated first, so each window partition holds only one row per date.
    """
    key_cols = ["chart_id", "song", "artist"]
    song_window = Window.partitionBy(*key_cols).orderBy("chart_date")
    gap_days = datediff("chart_date", lag("chart_date").over(song_window))
    return (
        _aggregate_song_weeks(weekly_df)
        .withColumn("returned", gap_days > max_gap_days)
        .withColumn("run_no", (count_if("returned").over(song_window) + 1).cast("int"))
        .groupBy(*key_cols, "run_no")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            count("*").alias("weeks"),
            F.min("chart_rank").alias("best_rank"),
        )
    )


def compute_survival(weekly_df: DataFrame) -> DataFrame:
    """Compute each market's survival curve: the number of songs that charted for exactly N and at least N weeks."""
    durations_df = (
        weekly_df.filter(all_not_null("song", "artist"))
        .filter("weeks_on_board >= 1")
        .groupBy("market", "chart_id", "song", "artist")
        .agg(F.max("weeks_on_board").alias("weeks"))
    )
    duration_counts_df = durations_df.groupBy("market", "weeks").agg(
        count("*").alias("ended")
    )
    market_window = Window.partitionBy("market")
    reached_count = F.sum("ended").over(market_window.orderBy(desc("weeks")))
    return duration_counts_df.withColumns(
        {
            "reached": reached_count,
            "reached_share": reached_count / F.sum("ended").over(market_window),
        }
    )


def year_end_chart(weekly_df: DataFrame, depth: int = CHART_DEPTH) -> DataFrame:
    """Rank songs per chart and year by total points, from 100 for a week at rank 1 to one for a week at rank 100."""
    totals_df = (
        _aggregate_song_weeks(weekly_df)
        .groupBy("chart_id", year("chart_date").alias("chart_year"), "song", "artist")
        .agg(
            F.sum(CHART_DEPTH + 1 - col("chart_rank")).alias("points"),
            count("*").alias("weeks"),
        )
    )
    order_cols = [desc("points"), "song", "artist"]
    ranked_df = top_per_group(
        totals_df, ["chart_id", "chart_year"], order_cols, depth, "chart_pos"
    )
    return ranked_df.select(
        "chart_id", "chart_year", "chart_pos", "song", "artist", "points", "weeks"
    )


def flag_exported_hits(weekly_df: DataFrame, yearly_df: DataFrame) -> DataFrame:
    """Every weekly hit of the United States, and whether it reached a yearly chart of Brazil."""
    us_hits_df = (
        _filter_valid_entries(weekly_df)
        .filter(col("market") == UNITED_STATES)
        .groupBy(_case_insensitive_song_key())
        .agg(
            count_distinct("chart_date").alias("us_weeks"),
            F.min("chart_rank").alias("us_best_rank"),
            F.min("chart_date").alias("us_first_date"),
        )
    )
    brazil_hits_df = (
        yearly_df.filter(col("market") == BRAZIL)
        .groupBy(_case_insensitive_song_key())
        .agg(
            lit(True).alias("exported"),
            F.min("chart_year").alias("brazil_first_year"),
            F.min("chart_pos").alias("brazil_best_pos"),
        )
    )
    return us_hits_df.join(brazil_hits_df, "song_key", "left").fillna(
        {"exported": False}
    )


def crossover_lag(weekly_df: DataFrame) -> DataFrame:
    """Compute the median and maximum days between a song's debuts for each ordered pair of markets.

    Songs are first aggregated to one debut per market, so the number of markets bounds the pairs per song.
    The median's aggregation buffer holds one counter per distinct lag.
    """
    debuts_df = (
        weekly_df.filter(all_not_null("song", "artist", "chart_date"))
        .groupBy(_case_insensitive_song_key(), "market")
        .agg(F.min("chart_date").alias("debut"))
    )
    debuts_by_song_df = debuts_df.groupBy("song_key").agg(
        collect_list(struct("market", "debut")).alias("stops")
    )
    origins_df = debuts_by_song_df.select("stops", explode("stops").alias("origin"))
    later_debuts = F.filter("stops", lambda entry: entry["debut"] > col("origin.debut"))
    lag_days = datediff("arrival.debut", "origin.debut")
    return (
        origins_df.select("origin", explode(later_debuts).alias("arrival"))
        .groupBy(
            col("origin.market").alias("from_market"),
            col("arrival.market").alias("to_market"),
        )
        .agg(
            count("*").alias("songs"),
            median(lag_days).alias("median_days"),
            F.max(lag_days).alias("max_days"),
        )
    )


def estimate_distinct_counts(weekly_df: DataFrame) -> DataFrame:
    """Estimate distinct songs and artists per market and year, merging the theta sketches for overall counts."""
    sketches_df = (
        weekly_df.filter(all_not_null("song", "artist", "chart_date"))
        .groupBy("market", year("chart_date").alias("year"))
        .agg(
            theta_sketch_agg(xxhash64("song", "artist"), _SKETCH_BITS).alias("songs"),
            theta_sketch_agg(xxhash64("artist"), _SKETCH_BITS).alias("artists"),
        )
    )
    periods_df = sketches_df.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    return periods_df.groupBy("market", "period").agg(
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in ("songs", "artists")
        )
    )


def _filter_valid_entries(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.filter(
        all_not_null("song", "artist", "chart_date")
        & col("chart_rank").between(1, CHART_DEPTH)
    )


def _aggregate_song_weeks(weekly_df: DataFrame) -> DataFrame:
    """Deduplicate valid entries to one row per chart, song and date, keeping the best rank."""
    grouped_entries = _filter_valid_entries(weekly_df).groupBy(
        "chart_id", "song", "artist", "chart_date"
    )
    return grouped_entries.agg(F.min("chart_rank").alias("chart_rank"))


def _case_insensitive_song_key() -> Column:
    return song_key(lower("song"), lower("artist")).alias("song_key")
