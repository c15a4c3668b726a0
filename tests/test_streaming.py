"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import edge_rows
from tests.builders import (
    ALL_TABLES,
    build_arrow_table,
    at,
    hits,
    make_records,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of
from trackyard.errors import InputError
from trackyard.plans import streams as queries
from trackyard.sources.schemas import (
    ARTIST_LOOKUPS,
    FETCH_LOG,
    VIDEO_SEARCHES,
    WEEKLY_CHART,
)
from trackyard.streaming import charts, downloads, segments
from trackyard.streaming.sink import MergedTable, MergeRules

STREAMS = {
    charts.upsert_weekly_charts: (
        {"weekly": "weekly_chart"},
        queries.STREAM_WEEKLY_CHART_UPSERT_SQL,
    ),
    charts.count_origins: (
        {"weekly": "weekly_chart"},
        queries.STREAM_ORIGIN_COUNTS_SQL,
    ),
    downloads.monitor_fetches: (
        {"fetches": "fetch_log"},
        queries.STREAM_FETCH_OUTCOMES_SQL,
    ),
    downloads.find_retry_bursts: (
        {"fetches": "fetch_log"},
        queries.STREAM_RETRY_BURSTS_SQL,
    ),
    downloads.follow_searches: (
        {"searches": "video_searches", "fetches": "fetch_log"},
        queries.STREAM_SEARCH_TO_FETCH_SQL,
    ),
    downloads.upsert_statuses: (
        {"report": "download_report"},
        queries.STREAM_REPORT_UPSERT_SQL,
    ),
    segments.summarise_segments: (
        {"onsets": "onset_frames"},
        queries.STREAM_TRACK_SEGMENTS_SQL,
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_with_unordered_input_and_crash(
    spark, edge_tables, tmp_path, output, monkeypatch, job
):
    sources, reference_sql = STREAMS[job]
    inputs = {option: str(tmp_path / name) for option, name in sources.items()}
    if job is charts.count_origins:
        inputs["lookups"] = f"{edge_tables}/artist_lookups.parquet"

    def write_batch(batch_index):
        for name in sources.values():
            rows = build_arrow_table(
                ALL_TABLES[name], edge_rows.TABLES[name]
            ).to_pylist()[batch_index::3]
            random.Random(batch_index).shuffle(rows)
            write_table(
                tmp_path / name / f"{batch_index}.parquet", ALL_TABLES[name], rows
            )

    def save_then_crash(table, rows, batch_id, original_add=MergedTable.add):
        original_add(table, rows, batch_id)
        raise RuntimeError("stopped after saving, before the checkpoint")

    write_batch(1)
    job(spark, output=output, **inputs)
    write_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after saving"
    ):
        patch.setattr(MergedTable, "add", save_then_crash)
        job(spark, output=output, **inputs)
    write_batch(2)
    assert_matches_sql(
        job(spark, output=output, **inputs).rows, reference_sql, edge_tables
    )


def test_rejected_chart_rows_are_quarantined(spark, edge_tables, output):
    charts.upsert_weekly_charts(
        spark, weekly=f"{edge_tables}/weekly_chart.parquet", output=output
    )
    rejected = (
        charts.REJECTED_ROWS.table(spark, output)
        .read()
        .select("song", "verdict", "copies")
    )
    assert_rows_equal(
        rejected,
        [
            ("Zero", "bad_rank", 1),
            ("Unranked", "bad_rank", 1),
            ("Undated", "no_date", 2),
        ],
    )


def test_origin_counts_dedup_key_distinguishes_similar_rows(spark, tmp_path, output):
    # Synthetic rows with nulls, empty strings, commas and digits that could collide when concatenated.
    numbers = [None, 1, 11, -1]
    songs = [None, "", ",", "1", "1,", ",1", "null"]
    combinations = product(
        [date(2020, 1, 4)], numbers, numbers, songs, [None, "", "Ana"]
    )
    rows = make_records(
        "chart_date chart_rank weeks_on_board song artist", *combinations
    )
    overrides = [
        {"chart_id": 2},
        {"received_at": at(microseconds=1)},
        {"chart_date": date(2020, 1, 11)},
    ]
    variants = [rows[0] | override for override in [*overrides, {"chart_date": None}]]
    lookup = {"artist": "Ana", "hits": [{"area": {"name": "Chile"}}]}
    lookups = write_table(tmp_path / "lookups.parquet", ARTIST_LOOKUPS, [lookup])
    for i, batch in enumerate([rows[::2] * 2, rows + variants]):
        write_table(tmp_path / "weekly" / f"{i}.parquet", WEEKLY_CHART, batch)
        result = charts.count_origins(
            spark, weekly=str(tmp_path / "weekly"), lookups=lookups, output=output
        )
    per_artist = len(rows) // 3
    expected = [
        ("Brazil", 2020, "Chile", per_artist),
        ("Brazil", 2020, "Unknown", 2 * per_artist + len(overrides)),
    ]
    assert_rows_equal(result.rows, expected)


def test_origin_counts_state_key_has_fewer_columns_than_input(
    spark, edge_tables, output
):
    inputs = {
        "weekly": f"{edge_tables}/weekly_chart.parquet",
        "lookups": f"{edge_tables}/artist_lookups.parquet",
    }
    charts.count_origins(spark, output=output, **inputs)
    state = spark.read.format("statestore").load(
        charts.ORIGIN_COUNTS.table(spark, output).checkpoint
    )
    assert len(state.select("key.*").columns) < len(WEEKLY_CHART.columns)


@pytest.mark.parametrize("remember_for", [None, "4 days"])
def test_late_fetches_are_counted_and_deduplicated_by_id(
    spark, tmp_path, output, remember_for
):
    batches = [
        [(1, at(0)), (2, at(days=3))],
        [(1, at(0)), (3, at(5)), (4, at(days=10))],
        [(5, at(days=10))],
        [(1, at(1)), (6, at(0))],
    ]
    inputs = {
        "fetches": str(tmp_path / "log"),
        "output": output,
        "remember_for": remember_for,
    }
    for i, rows in enumerate(batches):
        write_table(
            tmp_path / "log" / f"{i}.parquet",
            FETCH_LOG,
            make_records("fetch_id fetched_at", *rows),
        )
        result = downloads.monitor_fetches(spark, **inputs)
    assert_rows_equal(
        result.rows.select("hour_start", "attempts"),
        [(at(0), 3), (at(days=3), 1), (at(days=10), 2)],
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, output):
    for i, age_days in enumerate([0, 0, 400]):
        input_path = write_table(
            tmp_path / "log" / f"{i}.parquet", FETCH_LOG, [{"fetch_id": i}]
        )
        os.utime(input_path, (time.time() - age_days * 86_400,) * 2)
        result = downloads.monitor_fetches(
            spark, fetches=str(tmp_path / "log"), output=output
        )
    assert rows_of(result.rows, "attempts") == [(3,)]


def test_search_to_fetch_join_handles_out_of_order_events_on_hot_key(
    spark, tmp_path, output
):
    rng = random.Random(1)

    def sample_near_midnight():
        return at(rng.randrange(-180, -60))

    searches = [
        {
            "search_id": n,
            "searched_at": sample_near_midnight(),
            "hits": hits(("busy", "")),
        }
        for n in range(60)
    ]
    fetches = [
        {"fetch_id": n, "fetched_at": sample_near_midnight(), "video_url": "busy"}
        for n in range(40)
    ] * 2
    inputs = {
        "searches": str(tmp_path / "video_searches.parquet"),
        "fetches": str(tmp_path / "fetch_log.parquet"),
    }
    for i, batch_slice in enumerate(
        [slice(0, 1), slice(41, None), slice(2, 41), slice(1, 2)]
    ):
        write_table(
            Path(inputs["searches"], f"{i}.parquet"),
            VIDEO_SEARCHES,
            searches[batch_slice],
        )
        write_table(
            Path(inputs["fetches"], f"{i}.parquet"), FETCH_LOG, fetches[batch_slice]
        )
        result = downloads.follow_searches(spark, output=output, **inputs)
    assert_matches_sql(result.rows, queries.STREAM_SEARCH_TO_FETCH_SQL, str(tmp_path))


def test_output_is_readable_while_stream_is_running(spark, tmp_path, output):
    table = downloads.HOURLY_OUTCOMES.table(spark, output)
    (tmp_path / "log").mkdir()
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            downloads.monitor_fetches,
            spark,
            fetches=str(tmp_path / "log"),
            output=output,
            every="1 second",
        )
        try:
            for i in (1, 2):
                staged_path = write_table(
                    tmp_path / "incoming.parquet", FETCH_LOG, [{"fetch_id": i}]
                )
                Path(staged_path).rename(tmp_path / "log" / f"{i}.parquet")
                deadline = time.monotonic() + 120
                while rows_of(table.read(), "attempts") != [(i,)]:
                    assert time.monotonic() < deadline
                    time.sleep(0.3)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_batches_are_counted_exactly_once_across_compaction_and_replays(spark, output):
    table = MergedTable(
        spark,
        output,
        MergeRules("totals", "key int, total bigint", {"total": F.sum}),
        fold=2,
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.add(
            spark.range(1).select(
                lit(0).alias("key"), lit(10**batch_id).alias("total")
            ),
            batch_id,
        )
        assert_rows_equal(table.read(), [(0, int("1" * (batch_id + 1)))])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_missing_stream_source_raises_input_error(spark, output):
    with pytest.raises(InputError, match="fetch_log stream is missing"):
        downloads.monitor_fetches(spark, fetches=f"{output}/absent", output=output)
