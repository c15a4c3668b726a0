"""Test that beat jobs return the same rows from the frame index as from raw frames, without a full shuffle."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_records, write_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    nodes,
    get_formatted_plan,
    count_shuffled_rows,
)
from trackyard.jobs.inputs import read_onsets
from trackyard.jobs.rhythm import index_frames, measure_tempo
from trackyard.operators.beat_tracking import steady_beats, tempo_by_autocorrelation
from trackyard.plans import rhythm as queries
from trackyard.sources.schemas import ONSET_FRAMES


@pytest.fixture(scope="module")
def indexed_tables(spark, small_tables, tmp_path_factory):
    """Return a data directory whose onset frames are a copy of a frame index, not registered in any catalog."""
    output = tmp_path_factory.mktemp("index")
    data_dir = tmp_path_factory.mktemp("indexed") / "Bo's data"
    index_frames(
        spark, onsets=f"{small_tables}/onset_frames.parquet", output=str(output)
    )
    shutil.copytree(output / "frame_index", data_dir / "onset_frames.parquet")
    shutil.copy(f"{small_tables}/stored_files.parquet", data_dir)
    return str(data_dir)


def filter_bucketed_scans(plans: list[str]) -> list[str]:
    return [plan for plan in plans if "Bucketed: " in plan]


def test_measure_tempo_does_not_shuffle_indexed_frames(
    spark, small_tables, indexed_tables, written_plans, output
):
    result = measure_tempo(
        spark, onsets=f"{indexed_tables}/onset_frames.parquet", output=output
    )
    (scan_plan,) = filter_bucketed_scans(written_plans)
    assert "Bucketed: true" in scan_plan and nodes(scan_plan, "Exchange") == 0
    for name in ("beat_times", "track_tempo", "clip_tempo"):
        reference_sql = getattr(queries, f"{name.upper()}_SQL")
        assert_matches_sql(
            spark.read.parquet(result.outputs[name]), reference_sql, small_tables
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_reports_filter_tracks_without_shuffling_bucketed_frames(
    spark, small_tables, indexed_tables, written_plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = queries.beat_extraction_job(spark, indexed_tables)
    (scan_plan,) = filter_bucketed_scans(written_plans)
    assert (
        nodes(scan_plan, "Exchange") == 1
        and "hashpartitioning(track_id" not in scan_plan
    )
    assert_matches_sql(report_df, queries.BEAT_EXTRACTION_JOB_SQL, small_tables)


@pytest.mark.parametrize(
    "name", ["track_heads", "tempo_autocorrelation", "beat_coverage"]
)
def test_other_queries_accept_index_in_place_of_raw_table(
    spark, small_tables, indexed_tables, name
):
    reference_sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(
        getattr(queries, name)(spark, indexed_tables), reference_sql, small_tables
    )


@pytest.fixture(scope="module")
def capture(spark, tmp_path_factory):
    """Return raw and indexed frames for a pulse train spanning four blocks and short tracks within a block or margin."""
    pulse_rows = [
        (9, step / 20, 1.0 + step % 7 / 8 if step % 10 == 0 else 0.125)
        for step in range(-300, 24_300)
    ]
    rounding_collisions = [
        (9, 599.99, 4.0),
        (9, 1199.99, 0.5),
        (9, -0.01, 3.0),
        (9, 300.01, 2.5),
    ]
    short_track_rows = [
        (track_id, start_s + step / 20, step % 6 / 4)
        for track_id, start_s in ((1, 300), (2, 600))
        for step in range(19)
    ]
    data_dir = tmp_path_factory.mktemp("capture")
    rows = make_records(
        "track_id t strength", *pulse_rows, *rounding_collisions, *short_track_rows
    )
    raw_path = write_table(data_dir / "raw.parquet", ONSET_FRAMES, rows)
    index_frames(spark, onsets=raw_path, output=str(data_dir))
    return read_onsets(spark, raw_path), read_onsets(spark, f"{data_dir}/frame_index")


@pytest.mark.parametrize("operator", [tempo_by_autocorrelation, steady_beats])
def test_indexed_and_raw_results_match_across_block_boundaries(capture, operator):
    raw_df, indexed_df = capture
    expected = list(map(tuple, operator(raw_df).collect()))
    assert len(expected) >= 3
    assert_rows_equal(operator(indexed_df), expected)


def test_autocorrelation_shuffles_only_the_margins_of_indexed_blocks(capture, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    raw_df, indexed_df = capture
    assert count_shuffled_rows(tempo_by_autocorrelation(raw_df)) > 24_000
    assert count_shuffled_rows(tempo_by_autocorrelation(indexed_df)) < 150
    assert "Bucketed: true" in get_formatted_plan(tempo_by_autocorrelation(indexed_df))


def test_batches_merge_into_existing_buckets_until_bucket_count_doubles(
    spark, tmp_path, output, written_plans
):
    def index_batch(rows, **options):
        onsets_path = write_table(
            tmp_path / f"{len(rows)}.parquet",
            ONSET_FRAMES,
            make_records("track_id t strength", *rows),
        )
        return index_frames(spark, onsets=onsets_path, output=output, **options)

    long_track_rows = [(9, 300.0 * step, 1.0) for step in range(400)]
    first_run = index_batch(
        [
            *long_track_rows,
            (1, 0.5, 1.0),
            (1, 0.5, 2.0),
            (1, 1.0, None),
            (1, 2.0, float("nan")),
        ]
    )
    num_buckets = first_run.totals["buckets"]
    partition_counts = first_run.rows.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts)
        == len(list(Path(first_run.outputs["frame_index"]).glob("*.parquet")))
        > min(num_buckets, 100) / 2
    )

    late_rows = [(1, 0.5, 1.5), (9, 600.0, 7.0), (2, -1.0, 1.0)]
    expected = [
        *long_track_rows[:2],
        *long_track_rows[3:],
        (1, 0.5, 2.0),
        *late_rows[1:],
    ]
    assert index_batch(late_rows).totals == {
        "frames": len(expected),
        "buckets": num_buckets,
    }
    (merge_plan,) = filter_bucketed_scans(written_plans)
    assert "Bucketed: true" in merge_plan and nodes(merge_plan, "Exchange") == 1
    assert (
        index_batch(late_rows, bucket_frames=404 // num_buckets).totals["buckets"]
        == 2 * num_buckets
    )
    assert_rows_equal(
        read_onsets(spark, f"{output}/frame_index").select(*ONSET_FRAMES.columns),
        expected,
    )


def test_empty_index_produces_no_beats(spark, empty_tables, output):
    index_frames(spark, onsets=f"{empty_tables}/onset_frames.parquet", output=output)
    assert (
        measure_tempo(spark, onsets=f"{output}/frame_index", output=output).totals[
            "tracks"
        ]
        == 0
    )
