"""Test the FM-index against a linear scan, and contamination spans against SQL and hand-computed results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    nodes,
    get_formatted_plan,
    rows_of,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    create_edge_case_docs,
    documents,
    create_docs_with_ids,
    prose,
)
from trackyard.llm import decontamination, queries
from trackyard.llm.benchmark_windows import save_windows
from trackyard.llm.decontamination import (
    SearchSettings,
    find_contamination,
    remove_contamination,
)
from trackyard.llm.structures.fm_index import NO_SYMBOL, FmIndex, suffix_array

TRIGRAM_SETTINGS = SearchSettings(window_words=3)


def benchmark(spark, *items):
    return create_docs_with_ids(spark, list(items), "item_id bigint, text string")


@given(
    st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=120),
    st.integers(0, 119),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(symbols, start, length):
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FmIndex(np.array(symbols))
    pattern = symbols[::-1][start % len(symbols) :][:length]
    (first,), (count,) = index.search(np.array([[*pattern, NO_SYMBOL]]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_merges_overlapping_and_adjacent_matches_into_spans(spark):
    docs = documents(spark, ["Keep: A-b, c d; É! keep a b", "c é", "a b c"])
    result = find_contamination(
        docs, benchmark(spark, (9, "a b c d"), (10, "É")), TRIGRAM_SETTINGS, keep=[]
    )
    assert_rows_equal(
        result,
        [
            (9, 5, [(1, 6)], ["10", "9"], "Keep: \n! keep a b"),
            (2, 0, [], [], None),
            (3, 3, [(0, 3)], ["9"], "\n"),
        ],
    )


@pytest.fixture(scope="module")
def babble(spark, tmp_path_factory):
    """Write random documents and benchmark items with a vocabulary so small that even 10-grams match by chance."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("babble")

    def random_text(num_words):
        return "".join(rng.choice(["a ", "A_", "é, ", "é\n"]) for _ in range(num_words))

    documents(spark, [*EDGE_CASE_TEXTS, *map(random_text, range(150))]).write.parquet(
        str(data_dir / "documents.parquet")
    )
    items = [
        *((n, random_text(n)) for n in range(7, 20)),
        (7, random_text(12)),
        (None, "one"),
        (1, None),
        (2, "?!"),
    ]
    benchmark(spark, *items).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_query_matches_reference_sql(spark, small_tables, babble):
    for data_dir in (small_tables, babble):
        result = queries.benchmark_contamination(spark, data_dir)
        assert_matches_sql(result, queries.BENCHMARK_CONTAMINATION_SQL, data_dir)


def test_results_are_independent_of_shard_and_block_size(spark, babble):
    tables = [
        queries.load_corpus_table(spark, babble, name)
        for name in ("documents", "benchmark")
    ]
    sharded_result = find_contamination(
        *tables, SearchSettings(shard_bytes=2000, benchmark_block_bytes=200)
    )
    assert_rows_equal(sharded_result, find_contamination(*tables).collect())


def test_finds_match_at_end_of_text_larger_than_shard(spark):
    docs = documents(spark, [f"{prose(1, 400_000)} {prose(2, 30)}"])
    assert rows_of(
        find_contamination(docs, benchmark(spark, (1, prose(2, 30)))),
        "n_words",
        "n_hit",
    ) == [(400_030, 30)]


def test_removal_repeats_until_no_matches_remain(spark):
    docs = documents(spark, ["x a b a b c c y", "A, b; c!", "clean", None])
    cleaned = remove_contamination(
        docs, benchmark(spark, (1, "a b c")), TRIGRAM_SETTINGS
    )
    assert_rows_equal(cleaned, [(0, "x \n y"), (2, "clean"), (3, None)])


def test_multiple_blocks_and_nested_matches_use_single_scan_without_materializing_corpus(
    spark, written_plans
):
    docs = documents(
        spark, ["x " + "a b " * 12 + "c " * 12 + "y", "d a b c e f", "d e"]
    )
    items = benchmark(
        spark,
        (1, "a b c"),
        *((item_id, prose(item_id, 5)) for item_id in range(2, 9)),
        (9, "d e f"),
    )
    cleaned = remove_contamination(
        docs, items, SearchSettings(window_words=3, benchmark_block_bytes=1)
    )
    assert_rows_equal(cleaned, [(0, "x \n y"), (2, "d e")])
    assert written_plans == [] and nodes(get_formatted_plan(cleaned), "MapInArrow") == 1


def test_shard_index_is_reused_across_blocks(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        decontamination,
        "FmIndex",
        lambda symbols: calls.append(symbols) or FmIndex(symbols),
    )
    blocks = save_windows(
        benchmark(spark, *((item_id, prose(item_id, 12)) for item_id in range(7))),
        10,
        block_bytes=1,
    )
    result = decontamination._ShardSearcher(blocks).find(
        pa.array([prose(seed, 30) for seed in range(8)])
    )
    assert (len(blocks), len(calls)) == (7, 1) and result.n_hit.tolist() == [12] * 7 + [
        0
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = create_edge_case_docs(spark, "SPANS", "n_hit", "item_ids", "remaining_text")
    items = benchmark(spark, (1, prose(1)))
    result = find_contamination(docs, items)
    assert_rows_preserved(result, docs)
    assert rows_of(result.filter("n_hit > 0"), "doc_id", "n_hit") == [(20, 120)] * 2
    assert_rows_equal(remove_contamination(docs, items.limit(0)), docs.collect())
    assert remove_contamination(docs.limit(0), items).isEmpty()
