"""Test that shuffle partition counts scale with the number of onset frames, regardless of their compressed size."""

import re

import pytest

from tests.builders import make_records, write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_formatted_plan,
    rows_of,
)
from trackyard.plans import rhythm, streams, workflows

TRACKS, TRACK_FRAMES, TASK_ROWS = 40, 100, 400
TASKS = TRACKS * TRACK_FRAMES // TASK_ROWS
BLOCK_REPARTITION_PATTERN = (
    r"hashpartitioning\(track_id#\w+, block#\w+, (\d+)\), REPARTITION_BY_NUM"
)


@pytest.fixture(scope="module")
def songs(spark, tmp_path_factory):
    """Write synthetic high-similarity downloads, each with a selected file and a pulse in the middle of a block."""
    names = {track_id: f"Song {track_id}" for track_id in range(1, TRACKS + 1)}
    frames = [
        (track_id, 300 + n / 20, 4.0 if n % 10 == 3 else 0.25)
        for track_id in names
        for n in range(TRACK_FRAMES)
    ]
    files = [
        (track_id, "musicas_com_boa_similaridade", f"{name}.mp3", 1)
        for track_id, name in names.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("songs"),
        onset_frames=make_records("track_id t strength", *frames),
        stored_files=make_records("file_id folder file_name size_bytes", *files),
        download_report=make_records(
            "texto_buscado titulo_video_encontrado",
            *((name, name) for name in names.values()),
        ),
    )


@pytest.fixture
def in_small_tasks(spark, songs, settings, written_plans):
    """Return a query runner that lowers rows per task and asserts each matching exchange has TASKS partitions."""

    def run(query, *exchange_patterns):
        settings({"spark.trackyard.taskRows": str(TASK_ROWS)})
        written_plans.clear()
        result = query(spark, songs)
        for pattern in exchange_patterns:
            assert set(
                re.findall(
                    pattern, "\n".join([*written_plans, get_formatted_plan(result)])
                )
            ) == {str(TASKS)}
        return result

    return run


def test_beat_extraction_sizes_partitions_by_row_count(songs, in_small_tasks):
    assert_matches_sql(
        in_small_tasks(rhythm.beat_extraction_job, BLOCK_REPARTITION_PATTERN),
        rhythm.BEAT_EXTRACTION_JOB_SQL,
        songs,
    )


def test_segment_stream_sizes_backlog_partitions_by_row_count(songs, in_small_tasks):
    range_pattern = r"rangepartitioning\(track_bucket.*, (\d+)\), REPARTITION_BY_NUM"
    segment_pattern = (
        r"hashpartitioning\(track_id#\w+, clip_no#\w+, (\d+)\), REPARTITION_BY_NUM"
    )
    segments = in_small_tasks(
        streams.stream_track_segments, range_pattern, segment_pattern
    )
    assert_matches_sql(segments, streams.STREAM_TRACK_SEGMENTS_SQL, songs)


def test_beat_times_sizes_partitions_by_row_count(songs, in_small_tasks):
    assert_matches_sql(
        in_small_tasks(rhythm.beat_times, BLOCK_REPARTITION_PATTERN),
        rhythm.BEAT_TIMES_SQL,
        songs,
    )


def test_clip_tempo_sizes_partitions_by_row_count(songs, in_small_tasks):
    assert_matches_sql(
        in_small_tasks(rhythm.clip_tempo, BLOCK_REPARTITION_PATTERN),
        rhythm.CLIP_TEMPO_SQL,
        songs,
    )


def test_track_tempo_sizes_partitions_by_row_count(songs, in_small_tasks):
    assert_matches_sql(
        in_small_tasks(rhythm.track_tempo, BLOCK_REPARTITION_PATTERN),
        rhythm.TRACK_TEMPO_SQL,
        songs,
    )


def test_tempo_autocorrelation_sizes_partitions_by_row_count(songs, in_small_tasks):
    assert_matches_sql(
        in_small_tasks(rhythm.tempo_autocorrelation, BLOCK_REPARTITION_PATTERN),
        rhythm.TEMPO_AUTOCORRELATION_SQL,
        songs,
    )


def test_downloads_to_beats_sizes_partitions_by_row_count(songs, in_small_tasks):
    result = in_small_tasks(workflows.downloads_to_beats_job, BLOCK_REPARTITION_PATTERN)
    assert_matches_sql(result, workflows.DOWNLOADS_TO_BEATS_JOB_SQL, songs)


def test_steady_beats_result_is_independent_of_partition_size(
    spark, songs, in_small_tasks
):
    expected = rows_of(rhythm.steady_beats(spark, songs))
    assert len(expected) > TRACKS
    assert_rows_equal(
        in_small_tasks(rhythm.steady_beats, BLOCK_REPARTITION_PATTERN), expected
    )
