"""Reconcile the yearly chart with the downloaded files to find downloaded and missing songs.

``files`` lists the chart downloads and has a ``file_name`` column. A song matches a file when the song key equals
the file name up to its first dot. This misses songs with a dot in their name, which ``find_dotted_key_matches``
and ``find_fuzzy_matches`` help identify; pass ``stem=full_stem`` to match on the full stem instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
)

from trackyard.algorithms.edit_join import edit_distance_join
from trackyard.algorithms.joins import skew_join, with_match_flag
from trackyard.conventions import FIRST_YEAR, LAST_YEAR
from trackyard.functions.names import full_stem, short_stem, song_key
from trackyard.functions.nulls import all_not_null
from trackyard.operators.downloads import (
    DOWNLOADED,
    NOT_FOUND,
    chart_song_keys,
    fetch_outcomes,
)
from trackyard.sources.scratch import materialize

Stem = Callable[[Column], Column]


def match_songs_to_files(
    chart: DataFrame, files: DataFrame, stem: Stem = short_stem
) -> DataFrame:
    """Inner join chart rows to the files whose stem equals their song key."""
    matches = _with_song_key(chart).join(_with_file_stem(files, stem), "name_song")
    return matches.select(
        "row_id", "file_id", "name_song", "chart_year", "chart_pos", "file_name"
    )


def matches_per_year(
    chart: DataFrame,
    files: DataFrame,
    stem: Stem = short_stem,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count matches per year, flagging years with no matches and years with the lowest nonzero count.

    Both sides are pre-aggregated and their counts multiplied to avoid a row-level many-to-many join.
    """
    file_counts = (
        _with_file_stem(files, stem).groupBy("name_song").agg(count("*").alias("files"))
    )
    song_counts = (
        _with_song_key(chart)
        .filter(all_not_null("chart_year"))
        .groupBy("name_song", "chart_year")
        .count()
    )
    matched = skew_join(song_counts, file_counts, "name_song", "inner")
    study_years = chart.sparkSession.range(first_year, last_year + 1, numPartitions=1)
    yearly_counts = (
        matched.select("chart_year", (col("count") * col("files")).alias("pairs"))
        .union(study_years.select(col("id").cast("int"), lit(0)))
        .groupBy("chart_year")
        .agg(F.sum("pairs").alias("matches"))
    )
    # There is only one count per year, so it is safe to collect them into a single row with their minimum.
    min_matches = F.min(nullif("matches", lit(0))).alias("fewest")
    summary = yearly_counts.agg(
        collect_list(struct("chart_year", "matches")).alias("years"), min_matches
    )
    return summary.select(inline("years"), "fewest").select(
        "chart_year",
        "matches",
        (col("matches") == 0).alias("is_absent"),
        col("matches").eqNullSafe(col("fewest")).alias("is_fewest"),
    )


def missing_songs(
    chart: DataFrame, files: DataFrame, stem: Stem = short_stem
) -> DataFrame:
    """Return the distinct chart entries with no matching file."""
    entries = _distinct_entries(chart)
    file_keys = _with_file_stem(files, stem).select("name_song").distinct()
    return skew_join(entries, file_keys, "name_song", "left_anti").select(
        entries.columns
    )


def filter_entries(
    entries: DataFrame, year: int | None = None, position: int | None = None
) -> DataFrame:
    """Filter entries by chart year, position, or both."""
    for column, value in (("chart_year", year), ("chart_pos", position)):
        entries = entries if value is None else entries.filter(col(column) == value)
    return entries


def missing_counts(
    chart: DataFrame, files: DataFrame, stem: Stem = short_stem, top_n: int = 10
) -> DataFrame:
    """Compute distinct entry counts, missing counts and coverage by year and for each of the ``top_n`` positions."""
    entries = with_match_flag(
        _distinct_entries(chart),
        _with_file_stem(files, stem).select("name_song"),
        "obtained",
    )
    position = when(col("chart_pos").between(1, top_n), col("chart_pos"))
    buckets = create_map(lit("year"), "chart_year", lit("position"), position)
    top_positions = chart.sparkSession.range(1, top_n + 1, numPartitions=1)
    return (
        entries.select(explode(buckets).alias("breakdown", "bucket"), "obtained")
        .filter(all_not_null("bucket"))
        .union(top_positions.select(lit("position"), col("id").cast("int"), lit(None)))
        .groupBy("breakdown", "bucket")
        .agg(
            count("obtained").alias("entries"),
            count_if(~col("obtained")).alias("missing"),
            try_divide(count_if("obtained"), count("obtained")).alias("obtained_share"),
        )
    )


def retry_missing(
    missing: DataFrame, chart: DataFrame, searches: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the download retry outcome for each missing song and whether it is still missing.

    A key containing a dot or slash never matches its file, so it stays missing even after a successful download.
    """
    missing_keys = missing.groupBy(col("name_song").alias("song_key")).agg(
        count("*").alias("chart_rows")
    )
    flagged_keys = with_match_flag(missing_keys, chart_song_keys(chart), "searchable")
    outcome = when(col("searchable"), col("outcome")).otherwise(NOT_FOUND)
    return fetch_outcomes(flagged_keys, searches, fetches).select(
        col("song_key").alias("name_song"),
        "chart_rows",
        outcome.alias("outcome"),
        ((outcome != DOWNLOADED) | col("song_key").rlike("[./]")).alias(
            "still_missing"
        ),
        "file_name",
    )


def collection_states(
    chart: DataFrame, files: DataFrame, retry_results: DataFrame
) -> DataFrame:
    """Flag each distinct entry as downloaded in the ``first_pass``, ``recovered`` by a retry, or ``missing``.

    A missing entry is also ``misreported`` if its file exists but fails to match because of a dot in its name.
    """
    entries = skew_join(
        _distinct_entries(chart),
        retry_results.select("name_song", "still_missing"),
        "name_song",
    )
    is_missing = col("still_missing").eqNullSafe(True)
    flagged = with_match_flag(
        entries,
        find_dotted_key_matches(chart, files).select("name_song"),
        "misreported",
    )
    return flagged.withColumns(
        {
            "first_pass": col("still_missing").isNull(),
            "recovered": col("still_missing").eqNullSafe(False),
            "missing": is_missing,
            "misreported": is_missing & col("misreported"),
        }
    ).drop("still_missing")


def yearly_coverage(states: DataFrame) -> DataFrame:
    """Aggregate ``collection_states`` by chart and year, listing missing songs in chart position order."""
    missing_entry = when(
        col("missing"), struct(isnull("chart_pos"), "chart_pos", "name_song")
    )
    by_chart_year = states.filter(all_not_null("chart_year")).groupBy(
        "chart_id", "chart_year"
    )
    return by_chart_year.agg(
        count("*").alias("entries"),
        *(
            count_if(state).alias(state)
            for state in ("first_pass", "recovered", "missing", "misreported")
        ),
        (count_if(~col("missing")) / count("*")).alias("obtained_share"),
        sort_array(collect_list(missing_entry))["name_song"].alias("missing_songs"),
    )


def find_dotted_key_matches(chart: DataFrame, files: DataFrame) -> DataFrame:
    """Find songs that have a file but are reported as missing because their key contains a dot."""
    has_dot = col("name_song").contains(".")
    song_counts = (
        _with_song_key(chart)
        .filter(has_dot)
        .groupBy("name_song")
        .agg(count("*").alias("chart_rows"))
    )
    file_counts = (
        _with_file_stem(files, full_stem)
        .filter(has_dot)
        .groupBy("name_song")
        .agg(count("*").alias("files"), F.min("file_name").alias("file_name"))
    )
    return song_counts.join(file_counts, "name_song")


def find_fuzzy_matches(chart: DataFrame, files: DataFrame) -> DataFrame:
    """Pair unmatched song keys with unmatched files whose stem is within an edit distance of two."""
    files_with_stem = _with_file_stem(files, full_stem)
    song_keys = chart.select(
        song_key(col("song"), col("artist")).alias("name"), lit(True).alias("is_key")
    )
    unmatched = materialize(
        song_keys.filter(all_not_null("name"))
        .union(files_with_stem.select("name_song", lit(False)))
        .groupBy("name")
        .agg(
            bool_or("is_key").alias("is_key"), bool_or(~col("is_key")).alias("is_stem")
        )
        .filter("is_key != is_stem")
    )
    pairs = edit_distance_join(
        unmatched.filter("is_key").select("name"),
        unmatched.filter("is_stem").select("name"),
    )
    matches = pairs.toDF("song_key", "name_song", "edits").join(
        files_with_stem, "name_song"
    )
    return matches.select("song_key", "file_id", "file_name", "edits")


def _with_song_key(chart: DataFrame) -> DataFrame:
    return chart.withColumn(
        "name_song", song_key(col("song"), col("artist"), null_as="nan")
    )


def _distinct_entries(chart: DataFrame) -> DataFrame:
    return (
        _with_song_key(chart)
        .select("chart_id", "chart_year", "chart_pos", "country", "genre", "name_song")
        .distinct()
    )


def _with_file_stem(files: DataFrame, stem: Stem) -> DataFrame:
    return files.withColumn("name_song", stem(col("file_name")))
