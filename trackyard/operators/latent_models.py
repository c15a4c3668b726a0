"""Linear models of the latent vectors.

Each model computes means and scatter matrices in one distributed pass; the remaining linear algebra runs on
the driver on 64 x 64 matrices.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, min_by, struct

from trackyard.algorithms.moments import moments, compute_moments_by_label
from trackyard.conventions import KNOWN_GENRES, LATENT_SIZE
from trackyard.functions.names import song_key
from trackyard.functions.numbers import holdout_split
from trackyard.functions.vectors import as_matrix
from trackyard.operators.sound_similarity import (
    compute_track_vectors,
    filter_usable_latents,
)
from trackyard.sources.schemas import GENRE_MODEL
from trackyard.sources.tables import from_records


def principal_axes(latents: DataFrame, num_components: int = 8) -> DataFrame:
    """Compute the top principal components of the valid latents. Return no rows if all vectors are identical."""
    stats = moments(filter_usable_latents(latents), col("latent"))
    records = []
    if stats and stats.scatter.any():
        variances, components = np.linalg.eigh(stats.scatter / (stats.size - 1))
        variances = np.maximum(variances[::-1], 0)
        components = components.T[::-1]
        # Eigenvector signs are arbitrary; make the largest-magnitude entry positive so runs are comparable.
        components *= np.sign(
            np.take_along_axis(
                components, np.abs(components).argmax(axis=1)[:, None], axis=1
            )
        )
        records = zip(
            range(1, num_components + 1),
            variances,
            variances / variances.sum(),
            components,
        )
    schema = (
        "axis_no int, variance double, variance_share double, direction array<double>"
    )
    return from_records(latents.sparkSession, records, schema)


def consecutive_clips(latents: DataFrame) -> DataFrame:
    """Return the latents of each pair of consecutive clips in a track as ``earlier`` and ``later``."""
    clips = (
        filter_usable_latents(latents)
        .groupBy("track_name", col("clip_no").cast("bigint").alias("place"))
        .agg(min_by("latent", "clip_id").alias("earlier"))
    )
    next_clips = clips.select(
        "track_name", (col("place") - 1).alias("place"), col("earlier").alias("later")
    )
    return clips.join(next_clips, ["track_name", "place"]).select("earlier", "later")


def fit_next_clip_model(latents: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression per dimension that predicts a clip's latent from the previous clip's latent.

    Compare the model's ``rmse`` with ``copy_rmse``, the error of a baseline that predicts no change.
    """
    stats = moments(consecutive_clips(latents), concat("earlier", "later"))
    records = []
    if stats:
        earlier = slice(LATENT_SIZE)
        later = slice(LATENT_SIZE, None)
        num_pairs, mean, scatter = stats
        identity = np.eye(LATENT_SIZE)

        def compute_residual_variance(weights: np.ndarray) -> np.ndarray:
            contrast = np.vstack([-weights, identity])
            return (
                np.maximum((contrast * (scatter @ contrast)).sum(axis=0), 0) / num_pairs
            )

        weights = np.linalg.solve(
            scatter[earlier, earlier] + l2_penalty * identity, scatter[earlier, later]
        )
        records = zip(
            range(1, LATENT_SIZE + 1),
            [num_pairs] * LATENT_SIZE,
            mean[later] - mean[earlier] @ weights,
            weights.T,
            np.sqrt(compute_residual_variance(weights)),
            np.sqrt(
                compute_residual_variance(identity) + (mean[later] - mean[earlier]) ** 2
            ),
        )
    schema = "dimension int, pairs bigint, intercept double, weights array<double>, rmse double, copy_rmse double"
    return from_records(latents.sparkSession, records, schema)


def labelled_tracks(
    chart: DataFrame, latents: DataFrame, genres: Sequence[str] = KNOWN_GENRES
) -> DataFrame:
    """Return each track's mean ``vector``, most frequent ``known_genre`` in the chart, and holdout ``split``."""
    genre_counts = (
        chart.filter(col("genre").isin(*genres))
        .groupBy(song_key(col("song"), col("artist")).alias("track_name"), "genre")
        .count()
    )
    labels = genre_counts.groupBy("track_name").agg(
        min_by("genre", struct(-col("count"), "genre")).alias("known_genre")
    )
    split = holdout_split(col("known_genre"), col("first_clip_id"))
    tracks = compute_track_vectors(latents).join(labels, "track_name", "left")
    return tracks.select("track_name", "known_genre", split.alias("split"), "vector")


class GenreModel(NamedTuple):
    """Linear discriminant classifier that predicts the genre maximizing ``weights @ vector + intercepts``."""

    genres: list[str]
    intercepts: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, tracks: DataFrame) -> GenreModel:
        """Fit the model on the training split of ``labelled_tracks``.

        The pooled covariance is shrunk towards a scaled identity matrix, weighted by a pseudocount. With few tracks
        the model acts as a nearest-centroid classifier; with many it relies on the estimated covariance.
        """
        moments_by_genre = compute_moments_by_label(
            tracks.filter("split = 'train'"), col("known_genre"), col("vector")
        )
        genres = sorted(moments_by_genre)
        if not genres:
            return cls([], np.empty(0), np.empty((0, LATENT_SIZE)))
        counts, means, scatters = map(
            np.array, zip(*(moments_by_genre[genre] for genre in genres))
        )
        scatter = scatters.sum(axis=0)
        dof = counts.sum() - len(genres)
        pseudocount = 4 * LATENT_SIZE
        shrinkage_target = np.eye(LATENT_SIZE) * (
            np.trace(scatter) / (dof * LATENT_SIZE) if scatter.any() else 1.0
        )
        weights = np.linalg.solve(
            (scatter + pseudocount * shrinkage_target) / (dof + pseudocount), means.T
        ).T
        log_priors = (
            np.log(counts + pseudocount / len(genres)) if scatter.any() else 0.0
        )
        return cls(genres, log_priors - 0.5 * (weights * means).sum(axis=1), weights)

    @classmethod
    def from_table(cls, table: DataFrame) -> GenreModel:
        """Load a model from the output of ``as_table``, which has one row per genre."""
        rows = sorted(table.collect())
        intercepts = np.array([row.intercept for row in rows])
        weights = np.array([row.weights for row in rows])
        return cls([row.genre for row in rows], intercepts, weights)

    def as_table(self, spark: SparkSession) -> DataFrame:
        return from_records(spark, zip(*self), GENRE_MODEL.ddl)

    def predict(self, vector: Column) -> Column:
        """Predict the genre of each vector, or return null if the model has no genres."""

        @arrow_udf("string")
        def predict_genres(vectors: pa.Array) -> pa.Array:
            return pa.array(self.genres).take(
                (as_matrix(vectors) @ self.weights.T + self.intercepts).argmax(axis=1)
            )

        return predict_genres(vector) if self.genres else lit(None).cast("string")
