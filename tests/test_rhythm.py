"""Test that beats and tempo are independent of block boundaries and that reports are written exactly once."""

import random
from pathlib import Path

import pytest

from tests.builders import read_csv_rows, make_records, write_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of
from trackyard.jobs.audio import keep_track_heads, write_beat_reports
from trackyard.operators import rhythm
from trackyard.operators.beat_tracking import steady_beats, tempo_by_autocorrelation
from trackyard.plans import rhythm as queries
from trackyard.sources.schemas import ONSET_FRAMES
from trackyard.sources.tables import load


@pytest.fixture(scope="module")
def ragged_tracks(spark, tmp_path_factory):
    """Write onset frames for tracks ranging from sparse to dense, with plateaus, gaps and duplicate timestamps."""
    rng = random.Random(1)
    rows = [
        (track, rng.randrange(-40, 600) / 20, float(rng.randrange(4)))
        for track in range(25)
        for _ in range(1 + track * track)
    ]
    return write_tables(
        tmp_path_factory.mktemp("ragged"),
        onset_frames=make_records("track_id t strength", *rows),
    )


@pytest.mark.parametrize("block_seconds", [0.05, 0.2, 3])
def test_beats_and_tempo_across_block_boundaries(
    spark, ragged_tracks, many_partitions, block_seconds
):
    markers_df = rhythm.detect_beat_markers(
        load(spark, ragged_tracks, ONSET_FRAMES), block_seconds
    )
    assert_matches_sql(rhythm.beats(markers_df), queries.BEAT_TIMES_SQL, ragged_tracks)
    assert_matches_sql(
        rhythm.track_tempo(markers_df), queries.TRACK_TEMPO_SQL, ragged_tracks
    )
    assert_matches_sql(
        rhythm.clip_tempo(markers_df), queries.CLIP_TEMPO_SQL, ragged_tracks
    )


@pytest.mark.parametrize("block_frames", [7, 20, 33])
def test_autocorrelation_across_block_boundaries(spark, ragged_tracks, block_frames):
    tempo_df = tempo_by_autocorrelation(
        load(spark, ragged_tracks, ONSET_FRAMES), block_frames=block_frames
    )
    assert_matches_sql(tempo_df, queries.TEMPO_AUTOCORRELATION_SQL, ragged_tracks)


def test_steady_beats_ignores_off_beats_and_block_boundaries(frame):
    def onset_strength(frame_no):
        return (
            4.0
            if frame_no % 11 == 3 and frame_no != 333
            else 2.0 if frame_no % 47 == 0 else 0.1
        )

    pulse_rows = [
        (1, frame_no / 20, onset_strength(frame_no)) for frame_no in range(3000)
    ]
    onsets_df = frame(
        ONSET_FRAMES, make_records("track_id t strength", *pulse_rows, (2, 0.0, 1.0))
    )
    expected = list(enumerate(range(3, 3000, 11), 1))
    baseline = sorted(steady_beats(onsets_df).collect())
    assert [(row.beat_no, round(row.t * 20)) for row in baseline] == expected
    assert baseline[0].bpm == pytest.approx(1200 / 11, rel=0.01)
    assert_rows_equal(steady_beats(onsets_df, block_frames=400), baseline)


def test_beats_around_pauses_are_independent_of_block_size(frame):
    rng = random.Random(2)

    def onset_strength(frame_no):
        return rng.random() / 3 + 4.0 * (
            frame_no % 10 == 3 and not 1650 <= frame_no < 2350
        )

    frame_nos = [
        n for n in range(5000) if not 3000 <= n < 3020 and not 4000 <= n < 4700
    ]
    onsets_df = frame(
        ONSET_FRAMES,
        make_records(
            "track_id t strength", *((1, n / 20, onset_strength(n)) for n in frame_nos)
        ),
    )
    baseline = sorted(steady_beats(onsets_df).collect())
    assert [round(row.t * 20) for row in baseline] == [
        *range(3, 1650, 10),
        *range(2353, 4000, 10),
        *range(4703, 5000, 10),
    ]
    for block_frames in (20, 333, 2000):
        assert_rows_equal(steady_beats(onsets_df, block_frames), baseline)


def test_keep_track_heads_saves_retained_frames(spark, edge_tables, output):
    result = keep_track_heads(
        spark, onsets=f"{edge_tables}/onset_frames.parquet", output=output
    )
    saved_counts_df = (
        spark.read.parquet(result.outputs["head_frames"]).groupBy("track_id").count()
    )
    assert rows_of(saved_counts_df) == rows_of(
        result.rows.filter("status = 'ok'"), "track_id", "kept_frames"
    )


def test_restart_writes_only_missing_reports(spark, edge_tables, output):
    inputs = {
        "listing": f"{edge_tables}/stored_files.parquet",
        "onsets": f"{edge_tables}/onset_frames.parquet",
    }
    reports_dir = Path(output, "beat_reports")
    reports_dir.mkdir(parents=True)
    (reports_dir / "b.txt").write_text("finished before the stop")

    result = write_beat_reports(spark, output=output, **inputs)
    assert {path.name for path in reports_dir.iterdir()} == {
        "_manifest",
        "a.txt",
        "b.txt",
        "c.txt",
        "50% a:b.txt",
    }
    assert (reports_dir / "b.txt").read_text() == "finished before the stop"
    assert (reports_dir / "a.txt").read_text().splitlines() == [
        "Arquivo: a.wav",
        "BPM Estimado: 342.86",
        "==============================",
        "Tempos das Batidas (em segundos):",
        "0.1000",
        "0.3000",
        "0.4500",
    ]
    longest_report = sorted(
        rows_of(result.rows.filter("result_name = '50% a:b.txt'"), "line_no", "line")
    )
    assert (reports_dir / "50% a:b.txt").read_text().splitlines() == [
        line for _, line in longest_report
    ]
    assert {
        row["file_name"] for row in read_csv_rows(result.outputs["unanalysed_files"])
    } == {"a.mp3", "mute.mp3"}

    rerun = write_beat_reports(spark, output=output, **inputs)
    assert rerun.totals["new_reports"] == 0 and rerun.rows.isEmpty()
