"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_edge_case_docs,
    documents,
    create_docs_with_ids,
    prose,
)
from trackyard.llm import queries
from trackyard.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from trackyard.llm.structures.bk_tree import BKForest, build_trees, hamming


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def crowd(seed: int, size: int) -> np.ndarray:
    """Generate a cluster of fingerprints a few bits from a centre, a long chain leading from it, and random ones."""
    rng = random.Random(seed)
    fingerprints = [centre := rng.getrandbits(64)]
    fingerprints += [
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 4))
        for _ in range(size)
    ]
    fingerprints += [centre ^ (1 << length) - 1 for length in range(0, 40, 2)]
    return np.unique(
        np.array(
            fingerprints + [rng.getrandbits(64) for _ in range(size)], np.uint64
        ).view(np.int64)
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_radius_search_matches_brute_force_per_tree(radius):
    trees = [crowd(1, 300), np.array([0, -1]), crowd(2, 40)]
    nodes = np.concatenate(trees)
    sizes = np.array([len(tree) for tree in trees])
    forest = BKForest(nodes, build_trees(nodes, sizes), sizes)
    actual = [
        pair
        for batch in forest.within(nodes ^ 1, np.repeat(range(3), sizes), radius)
        for pair in zip(*batch)
    ]
    expected = [
        (probe, node)
        for tree in trees
        for probe in tree ^ 1
        for node in tree[hamming(probe, tree) <= radius]
    ]
    assert (
        sorted(actual) == sorted(expected) and len(set(forest.edges)) == len(nodes) - 3
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(max_tree_nodes=8, max_broadcast_nodes=0),
        SimHashSettings(max_distance=4),
    ],
    ids=["broadcast trees", "split and shuffled trees", "wider radius"],
)
def test_fingerprint_links_yield_same_components_as_brute_force(spark, settings):
    fingerprints = crowd(3, 400)
    links = find_fingerprint_links(
        create_docs_with_ids(
            spark, [(int(fp),) for fp in fingerprints], "fingerprint bigint"
        ),
        settings,
    )
    near_pairs = fingerprints[
        np.argwhere(
            hamming(fingerprints[:, None], fingerprints) <= settings.max_distance
        )
    ]
    assert reference_components(fingerprints, links.collect()) == reference_components(
        fingerprints, near_pairs
    )


def test_near_duplicates_query_matches_brute_force(spark, tmp_path):
    base_words = prose(1, 3000).split()
    variants = [
        " ".join(base_words[:i] + ["changed"] * 3 + base_words[i + 5 :])
        for i in range(0, 3000, 60)
    ]
    texts = [
        prose(5, 70_000),
        *EDGE_CASE_TEXTS,
        *variants,
        *map(prose, range(20)),
        prose(3).upper(),
        prose(4),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    hashes = [reference_fingerprint(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    groups = reference_components(
        range(len(texts)),
        ((a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= 2),
    )
    assert len(set(groups.values())) < len(set(hashes)) < len(texts)
    assert_rows_equal(
        queries.near_duplicates(spark, str(tmp_path)),
        [(n, f"{hashes[n]:016x}", groups[n]) for n in groups],
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = create_edge_case_docs(
        spark, "fingerprint", "component_id", "identity", "place"
    )
    expected = [
        (0, 0),
        (1, 0),
        (2, 0),
        *((n, n) for n in range(3, 8)),
        *[(20, 20)] * 3,
        (None, None),
        (None, 0),
    ]
    assert_rows_equal(find_near_duplicate_groups(docs).drop("fingerprint"), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df, "doc_id", "place") == [
        (doc_id, "mine") for doc_id in (0, 20, 20, 3, 4, 5, 6, 7, None)
    ]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
