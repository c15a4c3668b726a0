"""When a market turned towards or away from domestic and United States songs, and whether that turn is real."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    nullif,
    struct,
    try_divide,
)

from trackyard.conventions import UNITED_STATES, UNKNOWN
from trackyard.functions.nulls import all_not_null
from trackyard.functions.numbers import chi_square_tail


def find_turning_points(chart: DataFrame, alpha: float = 0.05) -> DataFrame:
    """For each market and origin, find the year that best splits the chart into periods with different origin shares.

    Every year with known-country rows, except the first, is scored by Pearson's chi-square, with ties broken by
    earliest year. The change is ``significant`` if its p-value is below ``alpha`` after Bonferroni correction for
    the number of years tested. It is ``robust`` if the share moves in the same direction for any assignment of
    countries to the unknown rows. Duplicate rows are counted once.
    """
    before, after = col("before"), col("after")
    imbalance = before["songs"] * after["known"] - after["songs"] * before["known"]
    # The other chi-square factors are constant across years. A single division preserves exact ties in floating point.
    score = imbalance * imbalance / (before["known"] * after["known"])
    split = struct(
        score.alias("contrast"), (-col("chart_year")).alias("earliness"), before, after
    )
    splits = _build_candidate_splits(chart).groupBy("market", "origin")
    best_splits = splits.agg(
        F.max(split).alias("best"), F.count("*").alias("tried")
    ).select("*", "best.*")

    n_known = before["known"] + after["known"]
    n_songs = before["songs"] + after["songs"]
    chi_square = coalesce(
        try_divide(n_known * col("contrast"), n_songs * (n_known - n_songs)), lit(0.0)
    )
    is_robust_increase, is_robust_decrease = (
        high["songs"] * low["rows"]
        > (low["songs"] + low["rows"] - low["known"]) * high["rows"]
        for low, high in ((before, after), (after, before))
    )
    return best_splits.select(
        "market",
        "origin",
        (-col("earliness")).alias("turning_year"),
        chi_square.alias("chi_square"),
        (before["songs"] / before["known"]).alias("share_before"),
        (after["songs"] / after["known"]).alias("share_after"),
        (chi_square_tail(chi_square) * col("tried") < alpha).alias("significant"),
        (is_robust_increase | is_robust_decrease).alias("robust"),
    )


def _build_candidate_splits(chart: DataFrame) -> DataFrame:
    """Build ``before`` and ``after`` counts for each candidate split year.

    Each period counts all ``rows``, those with a ``known`` country, and the origin's ``songs``. The windows run
    over one pre-aggregated row per market, origin and year, regardless of the number of chart entries.
    """
    country = nullif("country", lit(UNKNOWN))
    counts_by_origin = create_map(
        lit("us"),
        count_if(country == UNITED_STATES),
        lit("domestic"),
        count_if(country == col("market")),
    )
    yearly = (
        chart.filter(all_not_null("chart_year"))
        .drop("row_id")
        .distinct()
        .groupBy("market", "chart_year")
        .agg(
            F.count("*").alias("rows"),
            F.count(country).alias("known"),
            counts_by_origin.alias("by_origin"),
        )
        .select("*", explode("by_origin").alias("origin", "songs"))
    )
    running_window = Window.partitionBy("market", "origin").orderBy("chart_year")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior = {
        name: F.sum(name).over(running_window) - col(name)
        for name in ("rows", "known", "songs")
    }
    periods = {
        "before": prior,
        "after": {
            name: F.sum(name).over(full_window) - count for name, count in prior.items()
        },
    }
    period_columns = {
        period: struct(
            *(count.cast("double").alias(name) for name, count in counts.items())
        )
        for period, counts in periods.items()
    }
    return yearly.withColumns(period_columns).filter(
        (col("known") > 0) & (col("before.known") > 0)
    )
