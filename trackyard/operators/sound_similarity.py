"""Audio similarity search and clustering over the latent vectors of clips and songs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.kmeans import fit_kmeans
from trackyard.algorithms.neighbours import find_nearest_neighbours
from trackyard.conventions import BRAZIL, LATENT_SIZE, UNITED_STATES
from trackyard.functions.names import song_key
from trackyard.functions.nulls import all_not_null
from trackyard.functions.vectors import is_nonzero_vector, is_valid_latent, vector_sum
from trackyard.sources.scratch import materialize, materialize_counted
from trackyard.sources.tables import from_records


def filter_usable_latents(latents: DataFrame) -> DataFrame:
    return latents.filter(is_valid_latent(col("latent")))


def compute_track_vectors(latents: DataFrame) -> DataFrame:
    """Average each track's valid latents into ``vector``, keeping the minimum ID of those clips."""
    by_track = filter_usable_latents(latents).groupBy("track_name")
    totals = by_track.agg(
        F.min("clip_id").alias("first_clip_id"),
        count("*").alias("clips"),
        vector_sum("latent", LATENT_SIZE).alias("total"),
    )
    mean = transform("total", lambda value: value / col("clips"))
    return totals.select("track_name", "first_clip_id", mean.alias("vector"))


def find_similar_clips(latents: DataFrame, k: int = 5) -> DataFrame:
    """Find each clip's ``k`` approximate nearest neighbours from other tracks, with an audited recall of 90%."""
    clips = filter_usable_latents(latents).filter(is_nonzero_vector(col("latent")))
    points = clips.select("clip_id", lit(0), "track_name", "latent").toDF(
        "id", "scope", "owner", "vector"
    )
    neighbours = find_nearest_neighbours(points, points, k, recall=0.9, tolerance=1e-4)
    return neighbours.toDF("clip_id", "place", "neighbour_id", "similarity")


def find_similar_predecessors(
    chart: DataFrame, latents: DataFrame, lookback_years: int = 10
) -> DataFrame:
    """For each Brazilian song, about the most similar United States song that debuted up to ten years earlier.

    By the audit, 95% of the answers lie within 0.02 of the best similarity.
    """
    country = col("country")
    debut_year = col("debut_year")
    charted = (
        chart.filter(all_not_null("song", "artist", "chart_year"))
        .groupBy(song_key(col("song"), col("artist")).alias("track_name"))
        .agg(
            F.min("chart_year").alias("debut_year"),
            bool_or(country == BRAZIL).alias("brazilian"),
            bool_or(country == UNITED_STATES).alias("american"),
        )
        .filter("brazilian OR american")
    )
    vectors = materialize(
        charted.join(compute_track_vectors(latents), "track_name")
    ).filter(is_nonzero_vector(col("vector")))
    songs = vectors.withColumns({"id": col("track_name"), "owner": col("track_name")})

    # Scope each Brazilian song to its debut year, and replicate each US song to every year in which it is a candidate.
    year = debut_year.cast("bigint")
    queries = songs.filter("brazilian").withColumn("scope", year)
    candidates = songs.filter("NOT brazilian").withColumn(
        "scope", explode(sequence(year, year + lookback_years))
    )
    matches = find_nearest_neighbours(
        queries, candidates, 1, recall=0.95, tolerance=0.02
    ).join(queries.select("id", debut_year), "id")
    return matches.select(
        col("id").alias("song_key"),
        debut_year,
        col("neighbour").alias("us_song_key"),
        "similarity",
    )


def compute_imported_influence(
    chart: DataFrame, latents: DataFrame, window_years: int = 5
) -> DataFrame:
    """For each United States song in another market, how much the domestic hits before and after it sound like it.

    A mean cosine is the song's direction times the mean of the hits' directions. The hits are therefore summed per
    market and year, and no song is ever paired with another.
    """
    country = col("country")
    market = col("market")
    is_non_us_entry = all_not_null("song", "artist", "chart_year") & (
        market != UNITED_STATES
    )
    entries = chart.filter(
        is_non_us_entry & country.isin(market, lit(UNITED_STATES))
    ).select(
        market,
        country,
        song_key(col("song"), col("artist")).alias("track_name"),
        "chart_year",
    )
    norm = sqrt(_dot(col("vector"), col("vector"))).alias("length")
    vectors = materialize(
        compute_track_vectors(latents).select("track_name", "vector", norm)
    ).filter("length > 0")
    unit_vector = transform("vector", lambda value: value / col("length"))
    normalized = vectors.select("track_name", unit_vector.alias("sound"))

    domestic_hits = skew_join(
        entries.filter(country == market).distinct(), normalized, "track_name", "inner"
    )
    yearly = domestic_hits.groupBy(market, "chart_year").agg(
        count("*").alias("hits"), _sum_sound_vectors()
    )
    offset = explode(
        lit([step for step in range(-window_years, window_years + 1) if step])
    ).alias("later_by")
    arrival_year = (col("chart_year").cast("bigint") - col("later_by")).alias(
        "arrival_year"
    )
    by_period = yearly.select("*", offset).groupBy(
        market, arrival_year, (col("later_by") > 0).alias("is_after")
    )
    totals = struct("hits", "sound")
    is_after = col("is_after")
    period_totals = (
        by_period.agg(F.sum("hits").alias("hits"), _sum_sound_vectors())
        .groupBy(market, "arrival_year")
        .agg(
            F.max(when(~is_after, totals)).alias("before"),
            F.max(when(is_after, totals)).alias("after"),
        )
    )

    us_songs = entries.filter(country == UNITED_STATES).groupBy(market, "track_name")
    arrivals = us_songs.agg(
        F.min("chart_year").cast("bigint").alias("arrival_year")
    ).join(normalized, "track_name")
    return skew_join(arrivals, period_totals, ["market", "arrival_year"]).select(
        market,
        col("track_name").alias("song_key"),
        col("arrival_year").cast("int"),
        *(
            coalesce(f"{period}.hits", lit(0)).alias(f"hits_{period}")
            for period in ("before", "after")
        ),
        *(
            (_dot(col("sound"), col(f"{period}.sound")) / col(f"{period}.hits")).alias(
                f"similarity_{period}"
            )
            for period in ("before", "after")
        ),
    )


def cluster_clips(
    latents: DataFrame, num_clusters: int = 12
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on valid clips and return the assignments (with squared distance to centroid) and the centroids."""
    spark = latents.sparkSession
    centroid_schema = "cluster_no int, clips bigint, centre array<double>"
    points, point_count = materialize_counted(
        filter_usable_latents(latents).select("clip_id", "latent")
    )
    if not point_count:
        empty_assignments = from_records(
            spark, [], "clip_id bigint, cluster_no int, squared_distance double"
        )
        return empty_assignments, from_records(spark, [], centroid_schema)
    model = fit_kmeans(points.select("latent"), point_count, num_clusters)
    assignments = points.select(
        "clip_id", model.assign(col("latent")).alias("member")
    ).select("clip_id", "member.*")
    centroids = zip(range(num_clusters), model.sizes.tolist(), model.means.tolist())
    return assignments, from_records(spark, centroids, centroid_schema)


def _sum_sound_vectors() -> Column:
    return vector_sum("sound", LATENT_SIZE).alias("sound")


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b),
        lit(0.0),
        lambda total, product: total + product,
    )
