"""Test the distributed algorithms against brute force on inputs with hot keys, ties and long chains."""

import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array_join, col, desc, when

from tests.comparison import assert_rows_equal, edit_distance
from trackyard.algorithms.edit_join import edit_distance_join
from trackyard.algorithms.graphs import (
    breadth_first_depths,
    connected_components,
    find_roots,
)
from trackyard.algorithms.joins import skew_join, with_match_flag
from trackyard.algorithms.moments import compute_moments_by_label
from trackyard.algorithms.ordering import exact_median, top_per_group, with_row_number
from trackyard.algorithms.word_search import find_best_documents


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(
    spark, settings, many_partitions, how
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = when(col("id") % 50 > 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(20_000, numPartitions=8).select("id", join_key)
    lookup_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    assert "skew=true" in get_executed_plan(skew_join(skewed_df, lookup_df, "key", how))
    assert (
        skew_join(skewed_df, lookup_df, "key", how).count()
        == skewed_df.join(lookup_df, "key", how).count()
    )


def test_match_flag_does_not_duplicate_rows_or_match_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_rows_equal(
        with_match_flag(df, keys_df, "found"),
        [("a", True), ("b", False), (None, False)],
    )


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(top_df).splitlines()
    )


@pytest.mark.parametrize("group", [["group"], []])
def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions, group):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, str(rng.randrange(40))]), value)
        for value in range(2000)
    ]
    counters = defaultdict(lambda: itertools.count(1))
    expected = []
    for key, value in reversed(rows):
        expected.append((key, value, next(counters[key if group else None])))
    df = spark.createDataFrame(rows, "group string, value int")
    assert_rows_equal(with_row_number(df, group, [desc("value")], "number"), expected)


def test_exact_median_matches_standard_library(spark, many_partitions):
    rng = random.Random(4)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)]
        for size in [*range(1, 30), 2000, 1001]
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    medians = exact_median(
        spark.createDataFrame(rows, "group int, value double"),
        ["group"],
        "value",
        "median",
    )
    assert_rows_equal(
        medians,
        [(group, statistics.median(values)) for group, values in groups.items()],
    )


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((450, spoke) for spoke in range(300, 500))]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_find_roots_handles_long_chains_and_cycles(spark):
    parents = [(node, node + 1) for node in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 101),
        (103, 103),
        (104, None),
    ]
    expected = [(node, 70, 70 - node) for node in range(70)] + [
        (node, None, None) for node in range(100, 104)
    ]
    assert_rows_equal(
        find_roots(spark.createDataFrame(parents, "node int, parent int")),
        [*expected, (104, 104, 0)],
    )


def test_bfs_depths_use_shortest_path_from_any_start_node(spark):
    edges = [(node, node + 1) for node in range(14)] + [
        (14, 0),
        (50, 3),
        (50, 3),
        (60, 61),
        (2, 2),
    ]
    start_nodes = spark.createDataFrame([(0,), (50,)], "node int")
    depths = breadth_first_depths(
        spark.createDataFrame(edges, "source int, target int"), start_nodes
    )
    assert_rows_equal(
        depths,
        [(0, 0), (50, 0), (1, 1), (2, 2), *((node, node - 2) for node in range(3, 15))],
    )


def test_bfs_handles_long_chain_with_back_edges(spark):
    hub_edges = [(0, node) for node in range(100, 200)]
    chain_edges = [
        (src, dst)
        for src in range(13)
        for dst in (src + 1, src, max(src - 1, 0), src // 2, 100)
    ]
    edges = spark.createDataFrame(hub_edges + chain_edges, "source int, target int")
    depths = breadth_first_depths(edges, spark.createDataFrame([(0,)], "node int"))
    assert_rows_equal(
        depths,
        [
            *((node, node) for node in range(14)),
            *((node, 1) for node in range(100, 200)),
        ],
    )


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(2, 0), (2, 3), (2, 1000), (1, 3), (3, 20)]
)
def test_edit_distance_join_matches_brute_force(spark, max_edits, crowd):
    rng = random.Random(6)

    def generate_texts():
        stems = {"".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(130)}
        return sorted(stems | {stem + "-SameArtist" for stem in sorted(stems)[::3]})

    left_texts = generate_texts()
    right_texts = generate_texts()
    expected = [
        (a, b, edits)
        for a in left_texts
        for b in right_texts
        if (edits := edit_distance(a, b)) <= max_edits
    ]
    dfs = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in (left_texts, right_texts)
    )
    assert_rows_equal(edit_distance_join(*dfs, max_edits, crowd), expected)


@pytest.mark.parametrize("crowd", [0, 1000])
def test_word_search_matches_brute_force(spark, crowd):
    rng = random.Random(7)

    def sample_words(limit):
        return sorted(
            {
                f"w{int(rng.paretovariate(0.7)) % 40}"
                for _ in range(rng.randrange(limit))
            }
        )

    documents = [(sample_words(9), rank) for rank in range(300)]
    searches = {(tuple(sample_words(4)), tuple(sample_words(6))) for _ in range(400)}
    expected = []
    for required, preferred in searches:
        matches = [
            (-len(set(preferred) & set(words)), rank)
            for words, rank in documents
            if set(required) <= set(words)
        ]
        if required and matches:
            expected.append(
                (
                    " ".join(required),
                    " ".join(preferred),
                    min(matches)[1],
                    -min(matches)[0],
                )
            )
    result = find_best_documents(
        spark.createDataFrame(
            list(searches), "required array<string>, preferred array<string>"
        ),
        spark.createDataFrame(documents, "words array<string>, rank int"),
        crowd,
    )
    text_cols = (array_join(name, " ") for name in ("required", "preferred"))
    assert_rows_equal(result.select(*text_cols, "rank", "matched"), expected)


def test_moments_are_numerically_stable_with_large_mean(spark, many_partitions):
    vectors = np.random.default_rng(8).normal(1e8, 1, (300, 3))
    df = spark.createDataFrame(
        list(zip("ab" * 150, vectors.tolist())), "l string, v array<double>"
    )
    moments = compute_moments_by_label(df, col("l"), col("v"))
    for label, samples in (("a", vectors[::2]), ("b", vectors[1::2])):
        assert moments[label].size == len(samples)
        np.testing.assert_allclose(
            moments[label].scatter / (len(samples) - 1), np.cov(samples.T), atol=1e-6
        )
