"""Test that beat detection shuffles raw frames once and pre-aggregates skewed groups to avoid overloading a task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    nodes,
    get_formatted_plan,
    rows_of,
    count_shuffled_rows,
)
from trackyard.algorithms.grouping import (
    GROUP_ROWS_SETTING,
    merge_and_partition_by_group,
)
from trackyard.algorithms.membership import FILTER_BYTES_SETTING
from trackyard.plans import rhythm as queries


def greatest(rows):
    return rows.groupBy("group", "item").agg(F.max("value").alias("value"))


@pytest.fixture
def flooded(spark):
    """Return skewed data: 50 small groups, plus many distinct values for two items each in the null group and group 7."""
    uniform_df = spark.range(600).selectExpr(
        "id % 50 AS group", "id % 3 AS item", "id AS value"
    )
    skewed_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id % 2 = 0, NULL, 7) AS group", "id % 4 AS item", "id AS value"
    )
    return uniform_df.unionByName(skewed_df)


@pytest.mark.parametrize(
    "most_rows, filter_bytes", [(10**6, 4096), (100, 4096), (0, 4096), (100, 0)]
)
def test_merged_rows_are_independent_of_size_limits(
    flooded, settings, many_partitions, most_rows, filter_bytes
):
    settings(
        {GROUP_ROWS_SETTING: str(most_rows), FILTER_BYTES_SETTING: str(filter_bytes)}
    )
    partitioned_rows = (
        merge_and_partition_by_group(flooded, ["group"], greatest)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_rows_equal([row[:3] for row in partitioned_rows], rows_of(greatest(flooded)))
    assert len({(row.group, row.task) for row in partitioned_rows}) == 51


def test_skewed_groups_are_pre_aggregated_before_shuffle(flooded, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        count_shuffled_rows(merge_and_partition_by_group(flooded, ["group"], greatest))
        == 60_600
    )
    settings({GROUP_ROWS_SETTING: "100"})
    assert (
        count_shuffled_rows(merge_and_partition_by_group(flooded, ["group"], greatest))
        < 700
    )


def test_empty_input_returns_empty_result(flooded):
    assert merge_and_partition_by_group(
        flooded.filter("value < 0"), ["group"], greatest
    ).isEmpty()


@pytest.mark.parametrize("name", ["beat_times", "beat_extraction_job"])
def test_peak_detection_shuffles_raw_frames_once(
    spark, small_tables, written_plans, many_partitions, name
):
    getattr(queries, name)(spark, small_tables)
    (peaks_plan,) = (
        plan
        for plan in written_plans
        if "onset_frames" in plan and nodes(plan, "Window")
    )
    assert peaks_plan.count("hashpartitioning(track_id") == 1


def test_autocorrelation_shuffles_raw_frames_once(spark, small_tables):
    expected_exchanges = 2  # One shuffle by block, then one by track.
    assert (
        nodes(
            get_formatted_plan(queries.tempo_autocorrelation(spark, small_tables)),
            "Exchange",
        )
        == expected_exchanges
    )


@pytest.mark.parametrize("name", ["beat_times", "tempo_autocorrelation"])
def test_rhythm_queries_match_reference_sql_with_oversized_blocks(
    spark, small_tables, settings, name
):
    settings({GROUP_ROWS_SETTING: "300"})
    reference_sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(
        getattr(queries, name)(spark, small_tables), reference_sql, small_tables
    )
