"""Test partition pruning in the frame store: a small batch reads only the historical partitions it affects."""

import re
from pathlib import Path

import pytest

from tests.builders import make_records, write_table
from tests.comparison import assert_matches_sql, assert_rows_equal, get_formatted_plan
from trackyard.errors import InputError
from trackyard.plans.streams import STREAM_TRACK_SEGMENTS_SQL
from trackyard.sources.schemas import ONSET_FRAMES
from trackyard.sources.tables import from_records
from trackyard.streaming.frame_store import (
    TRACK_FRAMES,
    FrameLayout,
    FrameStore,
    SegmentTable,
)
from trackyard.streaming.segments import (
    TRACK_SEGMENTS,
    read_segments,
    revise_segments,
    summarise_segments,
)

RADIO_TRACK_ID = 2**40
HISTORY = [
    *((track_id, 1.0, 1.0) for track_id in range(60)),
    *((RADIO_TRACK_ID, 7.0 * step, 1.0) for step in range(-3, 40)),
]


def partition_of(file: str | Path) -> str:
    return re.search(r"track_bucket=\d+/clip_range=\d+", str(file))[0]


@pytest.fixture
def deliver(spark, tmp_path, output):
    def write_and_summarise_batch(batch_id, rows):
        onsets_dir = tmp_path / "onset_frames.parquet"
        write_table(
            onsets_dir / f"{batch_id}.parquet",
            ONSET_FRAMES,
            make_records("track_id t strength", *rows),
        )
        return summarise_segments(
            spark, onsets=str(onsets_dir), output=output, track_buckets=8, range_clips=4
        ).rows

    return write_and_summarise_batch


def test_late_batch_reads_only_partitions_of_affected_segments(
    spark, tmp_path, output, deliver
):
    deliver(0, HISTORY)
    stored_df = FrameStore.open(
        spark, output, FrameLayout(track_buckets=8, range_clips=4)
    ).read()
    affected_df = stored_df.filter(
        f"track_id IN (0, 59) OR track_id = {RADIO_TRACK_ID} AND clip_no = 14"
    )
    affected_partitions = {
        partition_of(file)
        for (file,) in affected_df.select("_metadata.file_path").collect()
    }
    unaffected_files = [
        file
        for file in Path(output, "track_frames").rglob("*.parquet")
        if partition_of(file) not in affected_partitions
    ]
    assert len(affected_partitions) <= 3 and len(unaffected_files) >= 12
    # Corrupt the unaffected files so the stream fails if it reads any of them.
    for file in unaffected_files:
        file.write_bytes(b"not to be opened")

    new_segment_rows = [
        *((track_id, 1.0, 2.0) for track_id in range(100, 160)),
        *((track_id, 11.0, 2.0) for track_id in range(60)),
    ]
    summaries_df = deliver(
        1,
        [
            (0, 1.0, 5.0),
            (59, 2.0, 0.5),
            (RADIO_TRACK_ID, 141.0, 3.0),
            *new_segment_rows,
        ],
    )
    assert_matches_sql(summaries_df, STREAM_TRACK_SEGMENTS_SQL, str(tmp_path))


def test_active_tracks_in_every_bucket_read_only_batch_with_matching_segments(
    spark, tmp_path, output, deliver
):
    deliver(0, HISTORY)
    historical_files = list(Path(output, TRACK_FRAMES.name).rglob("*.parquet"))
    # Corrupt the historical files so the stream fails if it reads any of them.
    for file in historical_files:
        file.write_bytes(b"not to be opened")

    deliver(1, [(track_id, 11.0, 2.0) for track_id in range(60)])
    summaries_df = deliver(2, [(track_id, 12.0, 1.0) for track_id in range(60)])
    active_partitions = {
        partition_of(file)
        for file in Path(output, TRACK_FRAMES.name).rglob("*.parquet")
        if file not in historical_files
    }
    assert len(active_partitions) == 8 and active_partitions <= set(
        map(partition_of, historical_files)
    )
    assert_matches_sql(summaries_df, STREAM_TRACK_SEGMENTS_SQL, str(tmp_path))


def test_compaction_and_batch_replay_preserve_all_frames(spark, output):
    frame_store = FrameStore(
        spark, f"{output}/{TRACK_FRAMES.name}", TRACK_FRAMES, fold=2
    )
    segment_table = SegmentTable(
        spark, f"{output}/{TRACK_SEGMENTS.name}", TRACK_SEGMENTS, fold=2
    )
    # Each track ID is a bitmask of the batches that contain the track, so every combination of batches is covered.
    batches_by_track = {
        track_id: [batch_id for batch_id in range(4) if track_id >> batch_id & 1]
        for track_id in range(1, 16)
    }
    for batch_id in (0, 1, 2, 3, 3):
        rows = [
            (track_id, 0, float(batch_id), 2.0**batch_id)
            for track_id in batches_by_track
            if batch_id in batches_by_track[track_id]
        ]
        revise_segments(
            frame_store,
            segment_table,
            from_records(spark, rows, TRACK_FRAMES.ddl),
            batch_id,
        )
        processed_by_track = {
            track_id: batches
            for track_id in batches_by_track
            if (
                batches := [
                    batch for batch in batches_by_track[track_id] if batch <= batch_id
                ]
            )
        }
        expected = [
            (track_id, len(batches), sum(2**batch for batch in batches) / len(batches))
            for track_id, batches in processed_by_track.items()
        ]
        assert_rows_equal(
            read_segments(spark, output).select("track_id", "frames", "mean_strength"),
            expected,
        )


def test_small_batch_reads_only_affected_summary_partitions(
    spark, tmp_path, output, deliver
):
    deliver(0, HISTORY)
    deliver(1, [(0, 2.0, 2.0), (30, 2.0, 2.0)])
    files = list(Path(output, TRACK_SEGMENTS.name).rglob("*.parquet"))
    affected_df = spark.read.parquet(*map(str, files)).filter(
        f"track_id IN (0, 59) OR track_id = {RADIO_TRACK_ID} AND clip_no = 14"
    )
    affected_partitions = {
        partition_of(file)
        for (file,) in affected_df.select("_metadata.file_path").collect()
    }
    unaffected_files = {
        file: file.read_bytes()
        for file in files
        if partition_of(file) not in affected_partitions
    }
    assert len(affected_partitions) <= 3 and len(unaffected_files) >= 12
    # Corrupt the unaffected files while the batch runs so the stream fails if it reads any of them.
    for file, content in unaffected_files.items():
        file.write_bytes(bytes(len(content)))
    deliver(2, [(0, 1.0, 5.0), (59, 11.0, 0.5), (RADIO_TRACK_ID, 141.0, 3.0)])
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert_matches_sql(
        read_segments(spark, output), STREAM_TRACK_SEGMENTS_SQL, str(tmp_path)
    )


def test_unpartitioned_summaries_raise_input_error(spark, output, deliver):
    summary_df = spark.createDataFrame(
        [(0, 0, (0, 1, 1.0, 1.0, 1.0))], TRACK_SEGMENTS.ddl
    )
    TRACK_SEGMENTS.table(spark, output).add(summary_df, 0)
    with pytest.raises(InputError, match="use a new output"):
        deliver(0, HISTORY)


def test_lookups_prune_compacted_and_uncompacted_partitions(spark, output):
    store = FrameStore(
        spark, output, TRACK_FRAMES, fold=2, layout=FrameLayout(10, 3, 2, 2)
    )
    rows = [
        (track_id, clip_no, clip_no * 10.0, 1.0)
        for track_id in (1, 2, RADIO_TRACK_ID)
        for clip_no in range(-2, 40 if track_id > 2 else 2)
    ]
    for batch_id in range(3):
        batch_rows = [
            (track_id, clip_no, t + batch_id, strength)
            for track_id, clip_no, t, strength in rows
        ]
        store.add(from_records(spark, batch_rows, TRACK_FRAMES.ddl), batch_id)
    assert len(set(map(partition_of, store.read().inputFiles()))) == 3 * 2

    matched_df = store.rows_of(
        from_records(spark, [(RADIO_TRACK_ID, 37)], "track_id bigint, clip_no bigint")
    )
    assert_rows_equal(
        matched_df, [(RADIO_TRACK_ID, 37, t, 1.0) for t in (370.0, 371.0, 372.0)]
    )
    frame_files = [file for file in matched_df.inputFiles() if "track_bucket" in file]
    assert len(frame_files) == 2 and len(set(map(partition_of, frame_files))) == 1
    assert re.search(
        rf"PushedFilters: .*EqualTo\(track_id,{RADIO_TRACK_ID}\)",
        get_formatted_plan(matched_df),
    )


def test_restart_with_different_layout_raises_input_error(spark, output):
    FrameStore.open(spark, output)
    with pytest.raises(InputError, match="have the layout"):
        FrameStore.open(spark, output, FrameLayout(seconds=5))
    with pytest.raises(InputError, match="must be positive"):
        FrameLayout(track_buckets=0)
