"""Graph algorithms that iterate joins until convergence, materializing each iteration to shared storage."""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, lit, when

from trackyard.algorithms.joins import skew_join
from trackyard.session import resize_partitions
from trackyard.sources.scratch import materialize, materialize_counted

_RECENT_LEVELS = 8


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map nodes to the minimum node of their component, given undirected edges in two non-null columns.

    Returns ``node`` and ``component`` for every node except each component's minimum. The large-star and
    small-star steps of Kiveris et al. (2014) need few iterations even for long chains, never add edges, and compute
    only a minimum per node, so high-degree nodes are partially aggregated before the shuffle.
    """
    high = col("high")
    low = col("low")
    least = col("least")
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    graph_df, edge_count = materialize_counted(
        oriented_df.filter(high != low).distinct()
    )
    changed_count = edge_count
    while changed_count:
        min_neighbours_df = (
            graph_df.groupBy("high")
            .agg(F.min("low").alias("least"))
            .withColumnRenamed("high", "low")
        )
        large_star_df = skew_join(graph_df, min_neighbours_df, "low").select(
            "high", coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        large_star_df = skew_join(
            large_star_df,
            large_star_df.groupBy("high").agg(F.min("low").alias("least")),
            "high",
        )
        small_star_df = large_star_df.groupBy(
            when(low == least, high).otherwise(low).alias("node"), "least"
        ).agg(bool_or(col("moved") | (low != least)))
        graph_df, changed_count = materialize_counted(
            resize_partitions(small_star_df.toDF("high", "low", "moved"), edge_count),
            col("moved"),
        )
    return graph_df.select(high.alias("node"), low.alias("component"))


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by pointer jumping along ``parent`` links.

    Returns ``node``, ``root`` and ``hops``; the last two are null if the path leads into a cycle. A parent
    that is not listed as a node is a root.
    """
    paths_df = parents_df.select(
        "node",
        coalesce("parent", "node").alias("reached"),
        col("parent").isNotNull().cast("bigint").alias("hops"),
        col("parent").isNotNull().alias("open"),
    )
    # If an iteration resolves no paths, all remaining paths lead into a cycle.
    previous_count, unresolved_count = None, math.inf
    while unresolved_count not in (0, previous_count):
        next_paths_df = paths_df.toDF(
            "reached", "next_reached", "next_hops", "next_open"
        )
        extended_df = skew_join(paths_df, next_paths_df, "reached").select(
            "node",
            coalesce("next_reached", "reached").alias("reached"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_open", lit(False)).alias("open"),
        )
        previous_count = unresolved_count
        paths_df, unresolved_count = materialize_counted(extended_df, col("open"))
    is_resolved = ~col("open")
    return paths_df.select(
        "node",
        when(is_resolved, col("reached")).alias("root"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def breadth_first_depths(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum ``depth`` from any start node, following ``source`` to ``target`` edges.

    Unreachable nodes are omitted. Each iteration writes only newly discovered nodes. Recent levels are periodically
    archived and their incoming edges pruned, so later iterations read only the unvisited part of the graph.
    """
    frontier_df, frontier_count = materialize_counted(
        start_nodes_df.select("node", lit(0).alias("depth")).distinct()
    )
    archived_dfs = []
    recent_dfs = [frontier_df]
    visited_count = frontier_count
    count_at_last_prune = frontier_count
    for depth in itertools.count(1):
        if not frontier_count:
            return _union(archived_dfs + recent_dfs)
        if visited_count > 2 * count_at_last_prune or len(recent_dfs) > _RECENT_LEVELS:
            archived_dfs.append(
                materialize(_union(recent_dfs))
                if len(recent_dfs) > _RECENT_LEVELS
                else _union(recent_dfs)
            )
            edges_df = materialize(
                edges_df.join(
                    archived_dfs[-1].select(col("node").alias("target")),
                    "target",
                    "left_anti",
                )
            )
            recent_dfs = []
            count_at_last_prune = visited_count
        outgoing_df = edges_df.join(
            frontier_df.select(col("node").alias("source")), "source", "left_semi"
        )
        neighbours_df = outgoing_df.select(col("target").alias("node")).distinct()
        if recent_dfs:
            neighbours_df = neighbours_df.join(_union(recent_dfs), "node", "left_anti")
        frontier_df, frontier_count = materialize_counted(
            neighbours_df.withColumn("depth", lit(depth))
        )
        recent_dfs.append(frontier_df)
        visited_count += frontier_count


def _union(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
