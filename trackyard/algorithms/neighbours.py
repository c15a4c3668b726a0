"""Approximate nearest neighbour search by cosine similarity, with measured recall.

Items are partitioned once into cells around learned centroids, and large cells are split recursively until each fits
one small matrix product. A query first probes its few nearest cells. Later passes probe only the next nearest cells,
so no pair is scored twice: clustered vectors need roughly linear work, and unclustered ones at worst that of a
brute-force search. Centroids are stored in a regular table, never collected or broadcast, and no task holds more than
a bounded shard.

A query's vector is replicated to every cell that it probes. Queries therefore run in batches, each producing about as
many replicas as the input has rows. A batch's files are deleted before the next starts, so a wider beam costs time
rather than disk space.
"""

from __future__ import annotations

import functools
import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.ordering import top_per_group
from trackyard.functions.vectors import as_matrix, as_vectors
from trackyard.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_steps,
    transient_shuffles,
)

_MAX_CHILDREN = 1024
_TRAINING_STEPS = 6
_SHARD_ROWS = 8192
_QUERIES_PER_PRODUCT = 256
_LEAST_WAVE_ROWS = 200_000


class _IndexLevel(NamedTuple):
    """One level of the index: its non-empty child cells with their centroids, and the items assigned to them."""

    children: DataFrame
    items: DataFrame


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    recall: float,
    tolerance: float = 1e-5,
    cell_size: int = 32_768,
    beam: int = 5,
    samples_per_centroid: int = 32,
    recall_sample_size: int = 500,
) -> DataFrame:
    """Find each query's approximate top ``count`` items with the same ``scope`` and a different ``owner``.

    Both inputs have ``id``, ``scope``, ``owner`` and a non-zero ``vector``. Query ids must be unique, and item ids
    unique per scope. Returns ``id``, ``place``, ``neighbour`` and the exact cosine ``similarity``. A query gets
    fewer rows only if it has fewer candidates.

    Centroids are trained on about ``samples_per_centroid`` items each, but every item is indexed. About
    ``recall_sample_size`` queries are also searched exactly as ground truth. The ``beam`` doubles until a ``recall``
    fraction of their results is within ``tolerance`` of the last true neighbour's similarity, and then keeps
    doubling for the queries that still have too few neighbours.
    """
    with transient_shuffles(items.sparkSession):
        root_items, item_count = materialize_counted(_assign_root_cell(items))
        queries, items = (
            root_items if queries is items else _assign_root_cell(queries)
        ), root_items
        scope_sizes = materialize(_count_items_per_cell(items))
        pending, pending_count = materialize_counted(
            _with_target_neighbour_count(queries, items, scope_sizes, count)
        )
        sample = pending.filter(
            pmod(xxhash64("id", lit("audit")), lit(pending_count or 1))
            < recall_sample_size
        )
        exact = _select_top_neighbours(
            _search(sample, items, scope_sizes, count, few_queries=True), count
        ).groupBy("id")
        thresholds = materialize(
            exact.agg(
                (F.min("similarity") - tolerance).alias("bar"), F.count("*").alias("n")
            )
        )

        levels = _build_index(items, scope_sizes, cell_size, samples_per_centroid)
        rows_per_batch = max(item_count, pending_count, _LEAST_WAVE_ROWS)
        neighbours, previous_beam, recall_met = None, 0, False
        while pending_count or neighbours is None:
            num_batches = max(1, math.ceil(pending_count * beam / rows_per_batch))
            neighbours = _widen_search(
                neighbours, pending, levels, previous_beam, beam, count, num_batches
            )
            previous_beam, beam = beam, 2 * beam
            recall_met = recall_met or _recall(neighbours, thresholds) >= min(recall, 1)
            if recall_met:
                filled = neighbours.select("id", col("place").alias("length"))
                pending, pending_count = materialize_counted(
                    pending.join(filled, ["id", "length"], "left_anti")
                )
    return neighbours


def _widen_search(
    neighbours: DataFrame | None,
    queries: DataFrame,
    levels: list[_IndexLevel],
    previous_beam: int,
    beam: int,
    count: int,
    num_batches: int,
) -> DataFrame:
    """Update ``neighbours`` by probing the cells that ``beam`` adds. ``num_batches`` does not affect the result."""

    def search_batch(in_batch: Column, query_df: DataFrame) -> DataFrame:
        pairs = [
            _search(*probe, count)
            for probe in _plan_cell_probes(
                query_df.filter(in_batch), levels, previous_beam, beam
            )
        ]
        previous_pairs = (
            [] if neighbours is None else [neighbours.filter(in_batch).drop("place")]
        )
        return _select_top_neighbours(
            functools.reduce(DataFrame.unionByName, pairs + previous_pairs), count
        )

    batch_id = pmod(xxhash64("id", lit("wave")), lit(num_batches))
    results = [
        materialize_steps(queries, [functools.partial(search_batch, batch_id == i)])
        for i in range(num_batches)
    ]
    return functools.reduce(DataFrame.unionByName, results)


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.hex(col("scope").cast("string")).alias("cell"),
        "id",
        xxhash64("owner").alias("owner"),
        "vector",
        lit(1).cast("bigint").alias("detour"),
    )


def _with_target_neighbour_count(
    queries: DataFrame, items: DataFrame, scope_sizes: DataFrame, count: int
) -> DataFrame:
    """Add each query's target neighbour count as ``length``, and drop queries without candidates."""
    owner_counts = items.groupBy("cell", "owner").agg(F.count("*").alias("own"))
    with_counts = skew_join(
        skew_join(queries, scope_sizes, "cell", "inner"),
        owner_counts,
        ["cell", "owner"],
    )
    target_count = least(col("items") - coalesce("own", lit(0)), lit(count))
    return with_counts.select(*queries.columns, target_count.alias("length")).filter(
        "length > 0"
    )


def _build_index(
    items: DataFrame, parents: DataFrame, cell_size: int, samples_per_centroid: int
) -> list[_IndexLevel]:
    """Build the index level by level, splitting every scope and then each cell with more than ``cell_size`` items."""
    # Target a fraction of the size limit, so that few child cells need splitting again.
    fanout = least(
        ceil(greatest(6 * col("items") / cell_size, cbrt("items"))), lit(_MAX_CHILDREN)
    )
    in_sample = pmod("draw", col("items")) < col("children") * samples_per_centroid
    sole_owner = when(F.min("owner") == F.max("owner"), F.min("owner")).otherwise(0)
    levels = []
    for depth in itertools.count():
        split_plan = parents.select("cell", "items", fanout.alias("children"))
        sample = (
            skew_join(_with_sampling_hash(items, depth), split_plan, "cell", "inner")
            .filter(in_sample)
            .groupBy("cell")
        )
        centroids = materialize(
            sample.applyInArrow(
                _fit_child_centroids, "cell string, child string, vector array<double>"
            )
        )
        assigned = materialize(
            _route_to_child_cells(
                items, centroids.withColumn("sole_owner", lit(0)), split_plan, 1, depth
            )
        )
        child_stats = assigned.groupBy(col("cell").alias("child")).agg(
            F.count("*").alias("items"),
            sole_owner.alias("sole_owner"),
            (F.count("*") > cell_size).alias("is_split"),
        )
        children, oversized_count = materialize_counted(
            centroids.join(child_stats, "child"), col("is_split")
        )
        levels.append(_IndexLevel(children, assigned))
        if not oversized_count:
            return levels
        items = assigned
        parents = children.filter("is_split").select(
            col("child").alias("cell"), "items"
        )


def _plan_cell_probes(
    queries: DataFrame, levels: list[_IndexLevel], previous_beam: int, beam: int
) -> list[tuple[DataFrame, ...]]:
    """Return, for each level, the queries routed to unprobed cells, the items, and the query count per leaf cell."""
    probes = []
    for depth, (children, items) in enumerate(levels):
        routed = materialize(
            _route_to_child_cells(
                queries,
                children,
                materialize(_count_items_per_cell(queries)),
                beam,
                depth,
            )
        )
        cells = children.select(col("child").alias("cell"), "is_split")
        unprobed = routed.filter(col("detour") > previous_beam)
        probes.append(
            (
                unprobed,
                items,
                materialize(
                    _count_items_per_cell(unprobed).join(
                        cells.filter("NOT is_split"), "cell"
                    )
                ),
            )
        )
        queries = skew_join(routed, cells.filter("is_split"), "cell", "left_semi")
    return probes


def _count_items_per_cell(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell").agg(F.count("*").alias("items"))


def _with_sampling_hash(rows: DataFrame, depth: int) -> DataFrame:
    return rows.withColumn("draw", xxhash64("id", lit(depth)))


def _select_top_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    ranked = top_per_group(pairs, ["id"], [desc("similarity"), "neighbour"], count)
    return ranked.select("id", "place", "neighbour", "similarity")


def _cogroup_shards(large_df: DataFrame, small_df: DataFrame, loads: DataFrame):
    """For each cell in ``loads``, cogroup bounded shards of ``large_df`` with replicated rows of ``small_df``.

    ``loads`` should be materialized. Without size statistics, Spark would shuffle the vectors again to join it.
    """
    shard_counts = loads.select(
        "cell", ceil(col("items") / _SHARD_ROWS).alias("shards")
    )
    shard_id = pmod(xxhash64("id"), col("shards"))
    all_shard_ids = explode(sequence(lit(0), col("shards") - 1))
    sharded = skew_join(large_df, shard_counts, "cell", "inner").withColumn(
        "shard", shard_id
    )
    replicated = skew_join(small_df, shard_counts, "cell", "inner").withColumn(
        "shard", all_shard_ids
    )
    return sharded.groupBy("cell", "shard").cogroup(
        replicated.toDF(*replicated.columns).groupBy("cell", "shard")
    )


def _search(
    queries: DataFrame,
    items: DataFrame,
    loads: DataFrame,
    count: int,
    few_queries: bool = False,
) -> DataFrame:
    """Find each query's top ``count`` items in each shard of the cells in ``loads``.

    Each cell must have few items, or few queries if ``few_queries`` is set, as that side is replicated to every shard.
    """
    id_type = items.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, neighbour {id_type}, similarity double"
    if few_queries:
        shards = _cogroup_shards(items, queries, loads)
        return shards.applyInArrow(
            lambda item_rows, query_rows: _find_top_pairs(query_rows, item_rows, count),
            schema,
        )
    shards = _cogroup_shards(queries, items, loads)
    return shards.applyInArrow(
        lambda query_rows, item_rows: _find_top_pairs(query_rows, item_rows, count),
        schema,
    )


def _find_top_pairs(queries: pa.Table, items: pa.Table, count: int) -> pa.Table:
    """Select the top pairs with fast float32 products, then recompute their cosine similarity in full precision."""
    pairs = [
        pa.table(
            {
                "id": items["id"][:0],
                "neighbour": items["id"][:0],
                "similarity": np.empty(0),
            }
        )
    ]
    if queries.num_rows and items.num_rows:
        items = items.sort_by("id")
        item_vecs = _to_unit_vectors(items)
        owners = items["owner"].to_numpy()
        item_vecs_f32 = item_vecs.T.astype(np.float32)
        for batch in queries.to_batches(_QUERIES_PER_PRODUCT):
            query_vecs = _to_unit_vectors(batch)
            cosines = query_vecs.astype(np.float32) @ item_vecs_f32
            cosines[batch["owner"].to_numpy()[:, None] == owners] = -np.inf
            query_idx, item_idx, _ = _top_k_per_row(cosines, count)
            ids = {
                "id": batch["id"].take(query_idx),
                "neighbour": items["id"].take(item_idx),
            }
            pairs.append(
                pa.table(
                    ids
                    | {
                        "similarity": (query_vecs[query_idx] * item_vecs[item_idx])
                        .sum(axis=1)
                        .clip(-1, 1)
                    }
                )
            )
    return pa.concat_tables(pairs)


def _route_to_child_cells(
    rows: DataFrame, children: DataFrame, loads: DataFrame, beam: int, depth: int
) -> DataFrame:
    """Route rows to their nearest child cells. Items use a beam of 1, which assigns each to exactly one cell."""
    schema = rows.select("id", "owner", "vector", "cell", "detour").schema
    shards = _cogroup_shards(_with_sampling_hash(rows, depth), children, loads)
    return shards.applyInArrow(
        lambda shard, centroids: _route_shard(shard, centroids, beam), schema
    )


def _route_shard(shard: pa.Table, children: pa.Table, beam: int) -> pa.Table:
    """Route the rows of one shard to their nearest child cells.

    Routing to the n-th nearest child multiplies a row's ``detour`` by n, up to ``beam``. A query therefore probes
    the most cells in its nearest branches, and its cell count grows only slowly with depth. A child that contains
    only items of the query's owner ranks last.
    """
    children = children.sort_by("child")
    owners, hashes, detours = (
        shard[name].to_numpy() for name in ("owner", "draw", "detour")
    )
    # Unlike a matrix product, einsum rounds each row independently of the others, so rankings match across passes.
    cosines = np.einsum(
        "rd,cd->rc", _to_unit_vectors(shard), as_matrix(children["vector"])
    )
    # Break ties with per-row jitter to spread duplicate vectors across children with identical centroids.
    cosines += 1e-12 * ((hashes[:, None] + np.arange(len(children))) % len(children))
    cosines[owners[:, None] == children["sole_owner"].to_numpy()] -= 2
    row_idx, child_idx, ranks = _top_k_per_row(cosines, beam // detours)
    routed = shard.select(["id", "owner", "vector"]).take(row_idx)
    return routed.append_column(
        "cell", children["child"].take(child_idx)
    ).append_column("detour", [detours[row_idx] * ranks])


def _fit_child_centroids(sample: pa.Table) -> pa.Table:
    """Fit spherical k-means on a cell's sample. With too few distinct vectors, frequent ones get several centroids."""
    sample = sample.sort_by("draw")
    cell = sample["cell"][0].as_py()
    num_centroids = sample["children"][0].as_py()
    vectors = _to_unit_vectors(sample)
    distinct_idx = np.sort(np.unique(vectors, axis=0, return_index=True)[1])
    centroids = vectors[
        np.concatenate([distinct_idx, np.arange(len(vectors))])[:num_centroids]
    ]
    for _ in range(_TRAINING_STEPS):
        cluster_sums = np.zeros_like(centroids)
        for chunk in np.array_split(vectors, math.ceil(len(vectors) / _SHARD_ROWS)):
            np.add.at(cluster_sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        np.divide(cluster_sums, norms, out=centroids, where=norms > 0)
    child_ids = [f"{cell}/{child}" for child in range(len(centroids))]
    return pa.table(
        {
            "cell": [cell] * len(centroids),
            "child": child_ids,
            "vector": as_vectors(centroids),
        }
    )


def _recall(neighbours: DataFrame, thresholds: DataFrame) -> float:
    """Compute recall of the sampled queries against their similarity thresholds. Missing results count as misses."""
    grouped = thresholds.join(neighbours, "id", "left").groupBy("id", "n")
    hit_counts = grouped.agg(count_if(col("similarity") >= col("bar")).alias("good"))
    return hit_counts.agg(coalesce(F.sum("good") / F.sum("n"), lit(1.0))).first()[0]


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    matrix = as_matrix(rows["vector"])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_per_row(
    scores: np.ndarray, counts: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, column index and 1-based rank of each row's top finite scores.

    Ties are broken by lowest column index. Modifies ``scores`` in place.
    """
    rows, selected = np.arange(len(scores)), []
    for rank in range(1, min(np.max(counts), scores.shape[1]) + 1):
        columns = scores.argmax(axis=1)
        mask = np.isfinite(scores[rows, columns]) & (rank <= counts)
        selected.append((rows[mask], columns[mask], np.full(mask.sum(), rank)))
        scores[rows, columns] = -np.inf
    return tuple(np.concatenate(part) for part in zip(*selected))
