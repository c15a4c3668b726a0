"""Artist country and genre enrichment from stored artist search responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    struct,
    transform,
    translate,
    when,
)

from trackyard.algorithms.graphs import find_roots
from trackyard.algorithms.joins import skew_join
from trackyard.conventions import KNOWN_GENRES, UNKNOWN
from trackyard.functions.nulls import all_not_null
from trackyard.functions.text import stripped
from trackyard.sources.scratch import materialize


def get_artist_origins(lookups: DataFrame) -> DataFrame:
    """Return ``country`` and ``genre`` from the first hit of each artist's latest lookup. Either may be null."""
    hit = get("hits", 0)
    origin = struct(
        hit["area"]["name"].alias("country"), get(hit["tags"], 0)["name"].alias("genre")
    )
    return (
        lookups.groupBy("artist")
        .agg(max_by(origin, "lookup_id").alias("origin"))
        .select("artist", "origin.*")
    )


def enrich_chart(chart: DataFrame, lookups: DataFrame) -> DataFrame:
    """Overwrite the chart's country and genre with lookup values, defaulting to ``Unknown``."""
    enriched = skew_join(
        chart.drop("country", "genre"), get_artist_origins(lookups), "artist"
    )
    return enriched.fillna(UNKNOWN, ["country", "genre"]).select(
        *dict.fromkeys([*chart.columns, "country", "genre"])
    )


def fill_unknown_origins(chart: DataFrame, lookups: DataFrame) -> DataFrame:
    """Fill unknown countries and genres from the lookups and add a ``changed`` flag. Known values are preserved.

    Lookups without hits are ignored, so they never supersede an earlier successful lookup.
    """
    origins = get_artist_origins(lookups.filter(_has_hit())).toDF(
        "artist", "offered_country", "offered_genre"
    )

    def fill_unknown(name: str) -> Column:
        return coalesce(nullif(name, lit(UNKNOWN)), f"offered_{name}", name)

    unchanged = fill_unknown("country").eqNullSafe(col("country")) & fill_unknown(
        "genre"
    ).eqNullSafe(col("genre"))
    updated = skew_join(chart, origins, "artist").withColumns(
        {
            "country": fill_unknown("country"),
            "genre": fill_unknown("genre"),
            "changed": ~unchanged,
        }
    )
    return updated.select(*chart.columns, "changed")


def repair_genre_tags(
    lookups: DataFrame, genres: Sequence[str] = KNOWN_GENRES
) -> DataFrame:
    """Return each artist's first tag and the first tag that matches ``genres``, ignoring case, hyphens and padding."""
    tags = max_by(get("hits", 0)["tags"]["name"], when(_has_hit(), col("lookup_id")))

    def to_numbered_tag(tag: Column, index: Column) -> Column:
        return struct(_normalize_tag(tag).alias("genre"), (index + 1).alias("tag_no"))

    first_match = get(
        F.filter(
            transform("tags", to_numbered_tag), lambda tag: tag["genre"].isin(*genres)
        ),
        0,
    )
    return (
        lookups.groupBy("artist")
        .agg(tags.alias("tags"))
        .select("artist", get("tags", 0).alias("first_tag"), first_match.alias("found"))
        .select(
            "artist",
            "first_tag",
            coalesce("found.genre", lit(UNKNOWN)).alias("genre"),
            "found.tag_no",
        )
    )


def resolve_area_countries(lookups: DataFrame) -> DataFrame:
    """Resolve every area in the hits to a country by following each area's most frequent parent to the root."""
    parent_counts = (
        lookups.select(inline("hits.area"))
        .filter(all_not_null("name"))
        .groupBy("name", "parent")
        .count()
    )
    parent_sort_key = when(col("parent").isNotNull(), struct(-col("count"), "parent"))
    areas = materialize(
        parent_counts.groupBy(col("name").alias("node")).agg(
            F.sum("count").alias("mentions"),
            min_by("parent", parent_sort_key).alias("parent"),
        )
    )
    return areas.join(find_roots(areas), "node").select(
        col("node").alias("area"),
        "mentions",
        col("root").alias("country"),
        col("hops").cast("int"),
    )


def cleaned_chart(
    chart: DataFrame, lookups: DataFrame, genres: Sequence[str] = KNOWN_GENRES
) -> DataFrame:
    """Deduplicate the chart, standardize country and genre, and add a ``changed`` flag.

    Duplicates keep the lowest ``row_id``. Unknown countries are filled from the lookups, then cities and regions
    are resolved to their country. An existing genre is kept if it matches ``genres`` after normalization;
    otherwise the genre comes from the artist's tags.
    """
    dedup_columns = [name for name in chart.columns if name != "row_id"]
    deduplicated = chart.groupBy(dedup_columns).agg(F.min("row_id").alias("row_id"))
    filled = fill_unknown_origins(
        deduplicated.withColumn("stored", struct("country", "genre")), lookups
    )
    areas = resolve_area_countries(lookups).select(
        col("area").alias("country"), struct("country").alias("area")
    )
    artist_genres = repair_genre_tags(lookups, genres).select(
        "artist", col("genre").alias("tagged_genre")
    )

    resolved_country = when(col("area").isNull(), col("country")).otherwise(
        col("area.country")
    )
    stored_genre = _normalize_tag(col("stored.genre"))
    cleaned = skew_join(
        skew_join(filled, areas, "country"), artist_genres, "artist"
    ).withColumns(
        {
            "country": coalesce(resolved_country, lit(UNKNOWN)),
            "genre": coalesce(
                when(stored_genre.isin(*genres), stored_genre),
                "tagged_genre",
                lit(UNKNOWN),
            ),
        }
    )
    return cleaned.select(
        *chart.columns, (struct("country", "genre") != col("stored")).alias("changed")
    )


def find_unresolved_artists(chart: DataFrame) -> DataFrame:
    """Return artists with an unknown country or genre, with the number of affected rows for each column."""
    unknown_counts = {
        f"unknown_{name}_rows": count_if(col(name) == UNKNOWN)
        for name in ("country", "genre")
    }
    unresolved = chart.filter(lit(UNKNOWN).isin(col("country"), col("genre")))
    return unresolved.groupBy("artist").agg(
        *(count.alias(name) for name, count in unknown_counts.items())
    )


def _normalize_tag(tag: Column) -> Column:
    return stripped(translate(lower(tag), "-", " "))


def _has_hit() -> Column:
    return array_size("hits") > 0
