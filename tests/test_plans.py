"""Test the physical plan properties that queries need to scale to large datasets."""

import re

import pytest

from tests.comparison import assert_rows_equal, nodes, get_formatted_plan, rows_of
from tests.elsewhere import count_rows_in_subprocess
from trackyard.plans import named_queries

QUERIES = named_queries()


@pytest.fixture
def plans_of(spark, small_tables, written_plans):
    """Provide a function that runs a query and returns the physical plans of its writes and its result."""

    def collect_plans(name):
        result_plan = get_formatted_plan(QUERIES[name](spark, small_tables))
        return "\n".join([*written_plans, result_plan])

    return collect_plans


@pytest.mark.parametrize(
    "name",
    [
        "approx_similar_clips",
        "approx_title_noise_words",
        "crossover_lag",
        "export_genres_by_market",
        "fuzzy_file_match",
        "genre_year_series",
        "matched_per_year",
        "match_ranking",
        "score_density",
        "stream_search_to_fetch",
        "title_retrieval",
    ],
)
def test_joins_and_aggregations_avoid_cross_joins(plans_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plans_of(name))


@pytest.mark.parametrize(
    "name",
    ["match_quality_job", "acquisition_funnel", "catalogue_scrape_job", "page_details"],
)
def test_expensive_python_udf_is_evaluated_once(plans_of, name):
    plans = plans_of(name)
    assert (nodes(plans, "ArrowEvalPython"), nodes(plans, "BatchEvalPython")) == (1, 0)
    assert len(set(re.findall(r"pythonUDF\d+", plans))) == 1


@pytest.mark.parametrize(
    "name", ["audio_head_cut_job", "audio_segmentation_job", "stream_track_segments"]
)
def test_audio_slicing_and_segment_summaries_use_no_python_udfs(plans_of, name):
    assert not re.search("Python|Pandas|Arrow", plans_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "audio_head_cut_job",
        "audio_segmentation_job",
        "audio_onset_envelope",
        "clip_latent_encoding_job",
    ],
)
def test_audio_is_not_shuffled(plans_of, name):
    assert nodes(plans_of(name), "Exchange") == 0


def test_beat_tracking_scans_audio_once_and_shuffles_only_envelope(plans_of):
    plans = plans_of("audio_beat_tracking")
    assert len(re.findall("ReadSchema: .*wav:binary", plans)) == 1
    assert not re.search(r"\) Exchange\nInput .*(wav|pcm)#", plans)


@pytest.mark.parametrize(
    "name",
    ["missing_songs_job", "download_cleanup_job", "latent_coverage", "beat_coverage"],
)
def test_listing_queries_push_down_folder_filter_and_prune_audio_column(plans_of, name):
    plans = plans_of(name)
    assert "wav:binary" not in plans
    assert re.search(r"PushedFilters: .*(EqualTo|In|StringEndsWith)\(folder", plans)


@pytest.mark.parametrize(
    "name",
    ["duplicate_chart_rows", "track_tempo", "linked_search_groups", "title_retrieval"],
)
def test_results_are_recoverable_after_shuffle_and_cache_loss(
    spark, small_tables, many_partitions, name
):
    result_df = QUERIES[name](spark, small_tables)
    expected = rows_of(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(result_df, expected)


def test_queries_run_without_package_installed_on_executors(tmp_path, medium_tables):
    names = ["clip_latent_encoding_job", "beat_extraction_job"]
    assert all(
        count_rows_in_subprocess(tmp_path, medium_tables, *map(QUERIES.get, names))
    )
