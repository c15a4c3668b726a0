"""Test Bloom filtering: no false negatives, stale pages pruned before parsing and unused word pairs before shuffling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tests.builders import make_records
from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of
from trackyard.algorithms import word_search
from trackyard.algorithms.membership import (
    FILTER_BYTES_SETTING,
    bloom_anti_join,
    possibly_among,
)
from trackyard.operators import scraping
from trackyard.plans import searches
from trackyard.sources.schemas import SITE_PAGES


@pytest.fixture
def filter_bytes(spark):
    yield lambda size: spark.conf.set(FILTER_BYTES_SETTING, size)
    spark.conf.unset(FILTER_BYTES_SETTING)


@pytest.mark.parametrize(
    ("size", "least", "most"), [(1 << 20, 0, 0.003), (5000, 0.1, 0.5), (2000, 1, 1)]
)
def test_no_false_negatives_and_false_positive_rate_depends_on_size(
    spark, filter_bytes, size, least, most
):
    filter_bytes(size)
    filtered_df = possibly_among(spark.range(110_000), spark.range(10_000), 10_000)
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 10_000), count_if(col("id") >= 10_000)
    ).first()
    assert true_positives == 10_000 and least <= false_positives / 100_000 <= most
    unmatched_df = bloom_anti_join(spark.range(110_000), spark.range(10_000), 10_000)
    assert tuple(
        unmatched_df.agg(count("*"), count_distinct("id"), F.min("id")).first()
    ) == (100_000, 100_000, 10_000)


def test_handles_composite_keys_nulls_duplicates_and_empty_key_set(spark):
    df = spark.createDataFrame(
        [*[(1, "a", "x")] * 2, (1, "b", "y"), (None, "a", "z")],
        "n int, s string, v string",
    )
    keys_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "a")], "n int, s string"
    )
    assert rows_of(possibly_among(df, keys_df, 3), "v") == [("x",), ("x",), ("z",)]
    assert possibly_among(df, keys_df.limit(0), 0).isEmpty()


@pytest.mark.parametrize(
    ("size", "parsed"), [(1 << 20, range(200, 206)), (64, range(400, 1000))]
)
def test_keeps_only_latest_fetch_despite_false_positives(
    frame, filter_bytes, written_plans, size, parsed
):
    filter_bytes(size)
    fetches = [
        (f"u{url}", 200, f'<h1 class="entry-title">v{visit}</h1>')
        for visit in range(5)
        for url in range(200)
    ]
    pages_df = frame(
        SITE_PAGES, make_records("url http_status html", *fetches, ("u0", 404, "gone"))
    )
    assert scraping.prefilter_latest_fetches(pages_df).count() in parsed
    assert_rows_equal(
        scraping.current_pages(pages_df, "titulo"),
        [("u0", None), *((f"u{url}", "v4") for url in range(1, 200))],
    )
    parse_plan = written_plans[-1]
    assert parse_plan.index("ArrowEvalPython") < parse_plan.index(
        "BroadcastHashJoin LeftSemi"
    )
    assert not re.search(r"Exchange\nInput .*html#", "\n".join(written_plans))


def test_unqueried_word_pairs_are_pruned_before_shuffle(
    spark, medium_tables, monkeypatch
):
    counts = []

    def filter_spy(rows, keys, key_count):
        filtered_df = possibly_among(rows, keys, key_count)
        counts.append((rows.count(), filtered_df.count()))
        return filtered_df

    monkeypatch.setattr(word_search, "possibly_among", filter_spy)
    assert_matches_sql(
        searches.title_retrieval(spark, medium_tables),
        searches.TITLE_RETRIEVAL_SQL,
        medium_tables,
    )
    assert len(counts) == 2 and all(
        output_count < 0.7 * input_count for input_count, output_count in counts
    )
