"""Test sketch estimates against exact Jaccard similarity, and clusters against an all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, create_edge_case_docs, documents, prose
from tests.llm.test_simhash import reference_components
from trackyard.llm import minhash, queries
from trackyard.llm.minhash import MinHashSettings, drop_similar, find_similar_groups
from trackyard.llm.shingle_sets import signatures
from trackyard.llm.structures import odd_sketch


def reference_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_clusters(texts: list, width: int) -> list[tuple]:
    sets = [reference_shingles(text, width) for text in texts]
    pairs = itertools.combinations(
        (doc_id for doc_id, shingles in enumerate(sets) if shingles), 2
    )
    edges = (
        (a, b)
        for a, b in pairs
        if 180 * len(sets[a] & sets[b]) >= 80 * (len(sets[a]) + len(sets[b]))
    )
    return [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in reference_components(
            range(len(sets)), edges
        ).items()
    ]


def make_numbered_text(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangle() -> list:
    """Return borderline near-duplicates, a template with short suffixes, chained overlaps, duplicates and edge cases."""
    rng = random.Random(1)
    near_duplicates = [
        apply_random_edits(prose(seed), rng.randrange(1, 9), rng)
        for seed in range(4)
        for _ in range(40)
    ]
    templated = [
        prose(9, 100) + " " + prose(100 + i, rng.randrange(8, 30)) for i in range(90)
    ]
    chain = [
        make_numbered_text("chain", start, start + 100) for start in range(0, 300, 10)
    ]
    texts = [
        *near_duplicates,
        *templated,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0).upper(),
        *[prose(5, 70_000)] * 2,
    ]
    rng.shuffle(texts)
    return [*texts, prose(5, 68_000)]


@pytest.mark.parametrize("size", [5, 40, 1000])
def test_pairs_at_threshold_share_lsh_bucket_and_pass_sketch_filter(size):
    settings = MinHashSettings(shingle_words=1)
    texts = [
        make_numbered_text(pair_id, 0, length)
        for pair_id in range(400)
        for length in (size, size * 4 // 5)
    ]
    buckets, sketches = (
        np.array(column.to_pylist())
        for column in signatures(pa.array(texts), settings)[2:]
    )
    distances = odd_sketch.pairwise_hamming(
        sketches[::2].view(np.uint64), sketches[1::2].view(np.uint64)
    )
    estimates = odd_sketch.similarity(
        distances.diagonal(), settings.samples, settings.sketch_words
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.std() < 0.03
    assert np.array_equal(distances <= settings.most_odd_bits, np.eye(400, dtype=bool))
    band_matches = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert band_matches.min() > 0 and band_matches.mean() == pytest.approx(
        settings.bands * 0.8**settings.band_samples, rel=0.05
    )
    assert settings.band_miss_rate < 1e-5


@pytest.mark.parametrize(
    "settings",
    [
        MinHashSettings(2),
        MinHashSettings(2, block_sets=6, block_shingles=500, tiled_blocks=1000),
        MinHashSettings(2, tiled_blocks=0),
        MinHashSettings(),
    ],
    ids=["whole buckets", "buckets in tiles", "thinned buckets", "five words"],
)
def test_clusters_match_all_pairs_reference(spark, tangle, settings):
    expected = reference_clusters(tangle, settings.shingle_words)
    assert 30 < len({component_id for *_, component_id in expected}) < len(tangle) - 60
    assert_rows_equal(find_similar_groups(documents(spark, tangle), settings), expected)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    texts = [
        make_numbered_text("a", 0, 1001),
        make_numbered_text("a", 0, 801),
        make_numbered_text("b", 0, 1001),
        make_numbered_text("b", 0, 800),
    ]
    clusters = find_similar_groups(documents(spark, texts), MinHashSettings(2))
    assert_rows_equal(clusters, [(0, 1000, 0), (1, 800, 0), (2, 1000, 2), (3, 799, 3)])


def test_large_near_duplicate_cluster_needs_one_comparison_per_document(
    spark, monkeypatch
):
    rng, panel_counts = random.Random(2), []

    def spy_linked(panels, *args, original=minhash._linked):
        panel_counts.append(panels.count())
        return original(panels, *args)

    monkeypatch.setattr(minhash, "_linked", spy_linked)
    docs = documents(
        spark, [apply_random_edits(prose(1, 200), 1, rng) for _ in range(1500)]
    )
    assert rows_of(
        find_similar_groups(docs, MinHashSettings(2, block_sets=50))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert panel_counts == [2 * 1499, 0]


def test_templated_pages_are_clustered_without_tiling_large_buckets(spark, monkeypatch):
    large_bucket_counts = []

    def spy_tile_panels(members, plans, *args, original=minhash._tile_panels):
        large_bucket_counts.append(plans.filter("stray_blocks > 1").count())
        return original(members, plans, *args)

    monkeypatch.setattr(minhash, "_tile_panels", spy_tile_panels)
    # The template has 100 shingles. Pages with a 25-word suffix match only the template, exactly at the threshold;
    # pages with a 26-word suffix fall below it.
    template = make_numbered_text("template", 0, 101)
    pages = [
        *(
            f"{template} {make_numbered_text(doc_id, 0, 25 + doc_id % 2)}"
            for doc_id in range(600)
        ),
        template,
    ]
    clusters = find_similar_groups(
        documents(spark, pages), MinHashSettings(2, block_sets=10, tiled_blocks=1)
    )
    assert_rows_equal(
        clusters.drop("n_shingles"),
        [(doc_id, doc_id if doc_id % 2 else 0) for doc_id in range(601)],
    )
    assert large_bucket_counts == [0]


def test_query_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.similar_documents(spark, medium_tables),
        queries.SIMILAR_DOCUMENTS_SQL,
        medium_tables,
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    docs = create_edge_case_docs(
        spark, "n_shingles", "component_id", "identity", "node", "sketch", "place"
    )
    expected = [*((n, n) for n in range(8)), *[(20, 20)] * 3, *[(None, None)] * 2]
    assert_rows_equal(find_similar_groups(docs).drop("n_shingles"), expected)
    deduplicated = drop_similar(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "place"),
        [(doc_id, "mine") for doc_id in (*range(8), 20, 20, None, None)],
    )


def test_empty_table_has_no_clusters(spark):
    assert (
        find_similar_groups(documents(spark, [])).isEmpty()
        and drop_similar(documents(spark, [])).isEmpty()
    )
