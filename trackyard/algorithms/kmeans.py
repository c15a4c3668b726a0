"""K-means with no empty clusters and final centres that are the exact means of their members."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, struct

from trackyard.functions.vectors import as_matrix, as_vectors, vector_sum

_SEEDS_PER_CLUSTER = 8
_SEEDING_STEPS = 10
_DRAWS_PER_CENTRE = 8


class KMeansResult(NamedTuple):
    """Fitted model: ``anchors`` are the centres used for assignment; ``means`` and ``sizes`` describe the clusters."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def assign(self, vector: Column) -> Column:
        """Return a struct of the vector's ``cluster_no`` and its ``squared_distance`` from that cluster's mean."""

        @arrow_udf("cluster_no int, squared_distance double")
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors)
            labels = _find_nearest_centres(points, self.anchors)
            distances = _squared_norms(points - self.means[labels])
            return pa.StructArray.from_arrays(
                [labels.astype(np.int32), distances], ["cluster_no", "squared_distance"]
            )

        return assign_clusters(vector)


def fit_kmeans(
    points_df: DataFrame,
    point_count: int,
    k: int,
    tolerance: float = 0.01,
    num_inits: int = 8,
) -> KMeansResult:
    """Cluster the ``point_count`` vectors in ``points_df``, which must be non-empty and have a single column.

    MLlib's k-means|| pre-clusters all rows into several times ``k`` small clusters, and the best of ``num_inits``
    runs on those gives the initial centres. Lloyd iterations then run over all rows until the fraction nearer to
    another cluster's mean is at most ``tolerance``. Empty clusters are reinitialised at distant points, so fewer
    than ``k`` clusters are returned only if there are fewer than ``k`` distinct vectors.
    """
    points_df = points_df.toDF("vector")
    centres = _fit_best_centres(
        *_precluster(points_df, _SEEDS_PER_CLUSTER * k), k, num_inits
    )
    model, previous_cost = None, np.inf
    while True:
        stats = _run_lloyd_iteration(
            points_df, centres, centres if model is None else model.anchors
        )
        cost = sum(row.cost for row in stats)
        if model and (
            sum(row.moved for row in stats) <= tolerance * point_count
            or cost >= previous_cost
        ):
            return model
        sizes = np.array([row.size for row in stats])
        means = np.array([row.total for row in stats]) / sizes[:, None]
        reseed_points = sorted(
            (row.farthest for row in stats if row.varied), reverse=True
        )[: k - len(stats)]
        model = (
            None
            if reseed_points
            else KMeansResult(centres[[row.cluster for row in stats]], means, sizes)
        )
        centres = np.vstack([means, *(point.vector for point in reseed_points)])
        previous_cost = cost


def _run_lloyd_iteration(
    points_df: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> list:
    """Return statistics per non-empty cluster, including how many members ``previous_centres`` assigned elsewhere."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            labels = _find_nearest_centres(matrix, centres)
            reassigned, distances = labels != _find_nearest_centres(
                matrix, previous_centres
            ), _squared_norms(matrix - centres[labels])
            member_indices = [
                np.flatnonzero(labels == cluster) for cluster in np.unique(labels)
            ]
            farthest_indices = [
                indices[distances[indices].argmax()] for indices in member_indices
            ]
            yield pa.record_batch(
                {
                    "cluster": labels[farthest_indices],
                    "size": [len(indices) for indices in member_indices],
                    "moved": [reassigned[indices].sum() for indices in member_indices],
                    "cost": [distances[indices].sum() for indices in member_indices],
                    "total": as_vectors(
                        np.array(
                            [matrix[indices].sum(axis=0) for indices in member_indices]
                        )
                    ),
                    "varied": [
                        (matrix[indices] != matrix[indices[0]]).any()
                        for indices in member_indices
                    ],
                    "distance": distances[farthest_indices],
                    "vector": as_vectors(matrix[farthest_indices]),
                }
            )

    partial_df = points_df.mapInArrow(
        summarise_partition,
        "cluster bigint, size bigint, moved bigint, cost double, total array<double>, varied boolean, "
        "distance double, vector array<double>",
    )
    totals_df = partial_df.groupBy("cluster").agg(
        *(F.sum(name).alias(name) for name in ("size", "moved", "cost")),
        vector_sum("total", centres.shape[1]).alias("total"),
        (bool_or("varied") | (F.min("vector") != F.max("vector"))).alias("varied"),
        F.max(struct("distance", "vector")).alias("farthest"),
    )
    return sorted(totals_df.collect())


def _precluster(points_df: DataFrame, num_seeds: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and sizes of the clusters around up to ``num_seeds`` k-means|| seeds."""
    model = KMeans(k=num_seeds, maxIter=0, seed=0).fit(
        points_df.select(array_to_vector("vector").alias("features"))
    )
    centres = np.array(model.clusterCenters())
    stats = _run_lloyd_iteration(points_df, centres, centres[:1])
    sizes = np.array([row.size for row in stats])
    return np.array([row.total for row in stats]) / sizes[:, None], sizes


def _fit_best_centres(
    means: np.ndarray, sizes: np.ndarray, k: int, num_inits: int
) -> np.ndarray:
    def fit_centres(seed: int) -> np.ndarray:
        centres = _init_kmeans_plus_plus(means, sizes, k, np.random.default_rng(seed))
        for _ in range(_SEEDING_STEPS):
            labels = _find_nearest_centres(means, centres)
            centres = np.array(
                [
                    np.average(means, 0, sizes * (labels == cluster))
                    for cluster in np.unique(labels)
                ]
            )
        return centres

    def compute_cost(centres: np.ndarray) -> float:
        return sizes @ _squared_norms(
            means - centres[_find_nearest_centres(means, centres)]
        )

    return min(map(fit_centres, range(num_inits)), key=compute_cost)


def _init_kmeans_plus_plus(
    means: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick distinct centres by greedy k-means++ (Arthur and Vassilvitskii, 2007), each the best of several samples."""
    centres = [rng.choice(means, p=sizes / sizes.sum())]
    costs = sizes * _squared_norms(means - centres[0])
    while len(centres) < k and costs.any():
        candidates = rng.choice(means, _DRAWS_PER_CENTRE, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs,
            [sizes * _squared_norms(means - candidate) for candidate in candidates],
        )
        best_index = candidate_costs.sum(axis=1).argmin()
        centres.append(candidates[best_index])
        costs = candidate_costs[best_index]
    return np.array(centres)


def _find_nearest_centres(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each row's nearest centre index, using differences since a matrix product conflates near-equal vectors."""
    return np.argmin([_squared_norms(matrix - centre) for centre in centres], axis=0)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
