"""Test that tracked beats align with accents (prominent onset envelope peaks) in the sample recordings."""

import math

import numpy as np

from trackyard.plans.audio import audio_beat_tracking, audio_onset_envelope


def detect_accents(blocks) -> np.ndarray:
    times, strength = (
        blocks.sort_values("block_no")[["t", "strength"]].fillna(0).to_numpy().T
    )
    interior = strength[1:-1]
    return times[1:-1][
        (interior > strength[:-2])
        & (interior >= strength[2:])
        & (interior >= strength.max() / 5)
    ]


def is_regular(accents: np.ndarray) -> bool:
    intervals = np.diff(accents)
    return (
        len(accents) >= 10
        and 0.3 <= intervals.mean() <= 1
        and np.abs(intervals / intervals.mean() - 1).max() <= 0.22
    )


def beats_match_accents(
    accents: np.ndarray, bpm: float | None, beats: list[float]
) -> bool:
    accent_bpm = 60 / np.diff(accents).mean()
    matches = np.abs(np.subtract.outer(beats, accents)) <= 0.11
    targets = (
        [(accent_bpm, 0.8), (accent_bpm / 2, 0.4)]
        if accent_bpm > 120
        else [(accent_bpm, 0.8)]
    )
    checks = (
        abs(bpm / tempo - 1) <= 0.05 and matches.any(axis=0).mean() >= min_recall
        for tempo, min_recall in targets
    )
    return bpm is not None and matches.any(axis=1).mean() >= 0.9 and any(checks)


def test_beats_match_accents_in_steady_tempo_recordings(spark, large_tables):
    results = {
        row.file_id: row for row in audio_beat_tracking(spark, large_tables).collect()
    }
    for _, status, bpm, beats in results.values():
        assert (beats is None) == (status != "ok") and (bpm is None) == (
            len(beats or []) < 2
        )
        assert (np.diff(beats or []) > 0).all()
    envelopes = (
        audio_onset_envelope(spark, large_tables)
        .toArrow()
        .to_pandas()
        .groupby("file_id")
    )
    regular = {
        file: accents
        for file, blocks in envelopes
        if is_regular(accents := detect_accents(blocks))
    }
    failed = [
        (file, accents)
        for file, accents in regular.items()
        if not beats_match_accents(accents, *results[file][2:])
    ]
    assert regular and len(failed) <= math.ceil(0.05 * len(regular))
