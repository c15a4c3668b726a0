"""Tempo estimation and beat tracking on bounded arrays of onset frame positions (``places``) and ``strengths``.

Beat sequences are scored as in Ellis, "Beat Tracking by Dynamic Programming" (2007). Unlike plain peak picking, this
skips off-beat notes and tolerates missing ones. Here a sequence is limited to a fixed number of beats in each
direction, so whether a frame is a beat depends only on its local context, not on how the track is segmented.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    exp,
    greatest,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

MIN_BPM = 40
PRIOR_BPM = 120
MAX_BPM = 240

# Penalty weight for inter-beat intervals that deviate from the period, in standard deviations of onset strength.
_TIGHTNESS = 100
_CHAIN_BEATS = 8
# A beat requires an audible beat within this many periods on both sides, so tracking stops during pauses.
_MAX_SILENT_BEATS = 4
# Halve the period if the half period reaches this fraction of its support: the notes in between are then as strong.
_OCTAVE_RATIO = 0.85
# Minimum correlation, in standard errors above zero. Noise reaches it at some lag about once in thousands of cases.
_SIGNIFICANCE_THRESHOLD = 4.5


def autocorrelation_sums(
    places: Column, strengths: Column, max_lag: int, segment_frames: int
) -> Column:
    """Return the unnormalized autocorrelation of onset strengths for lags 0 to ``max_lag``.

    Only pairs whose first position is in ``[0, segment_frames)`` are included.
    """

    def autocorrelate_segment(places: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        segment_length = min(places.max(initial=0) + 1, segment_frames)
        in_range = (places >= 0) & (places < segment_length + max_lag)
        series = np.zeros(segment_length + max_lag)
        series[places[in_range]] = strengths[in_range]
        return np.correlate(series, series[:segment_length])

    return _apply_numpy_udf(
        autocorrelate_segment, "array<double>", pa.float64(), places, strengths
    )


def max_lag_frames(frame_rate: int) -> int:
    """Return the maximum lag used by ``estimate_beat_period`` at ``frame_rate`` frames per second."""
    return 60 * frame_rate // MIN_BPM + 1


def context_radius_frames(frame_rate: int) -> int:
    """Return the number of frames on each side that can affect whether a frame is a beat."""
    return (2 * _CHAIN_BEATS + _MAX_SILENT_BEATS + 1) * max_lag_frames(frame_rate)


def estimate_beat_period(
    correlations: Column, frame_count: Column, frame_rate: int
) -> Column:
    """Estimate frames per beat from the autocorrelations of ``frame_count`` frames; null if not significant.

    Lags are weighted towards a moderate tempo, since multiples of the true period also score well. The period is
    rarely a whole number of frames, so each lag is combined with its two neighbours.
    """

    def summarise_lag(lag: Column) -> Column:
        below, at, above = (
            greatest(correlations[lag + offset], lit(0.0)) for offset in (-1, 0, 1)
        )
        support = below + at + above
        period = lag + try_divide(above - below, support)
        return struct(
            support.alias("support"),
            period.alias("period"),
            greatest(below, at, above).alias("peak"),
        )

    def apply_tempo_prior(candidate: Column) -> Column:
        prior = exp(
            -0.5 * log2(candidate["period"] * PRIOR_BPM / (60 * frame_rate)) ** 2
        )
        return struct(
            (candidate["support"] * prior).alias("merit"), candidate.alias("lag")
        )

    def resolve_period(best: Column) -> Column:
        half_lag = F.round(best["period"] / 2).cast("int")
        use_half = (half_lag >= min_lag) & (
            summarise_lag(half_lag)["support"] >= _OCTAVE_RATIO * best["support"]
        )
        return when(
            best["peak"] * sqrt(frame_count) >= _SIGNIFICANCE_THRESHOLD,
            best["period"] / when(use_half, 2).otherwise(1),
        )

    min_lag = max(2, 60 * frame_rate // MAX_BPM)
    candidates = transform(
        sequence(lit(min_lag), lit(max_lag_frames(frame_rate) - 1)), summarise_lag
    )
    return transform(
        array(array_max(transform(candidates, apply_tempo_prior))["lag"]),
        resolve_period,
    )[0]


def detect_beat_positions(
    places: Column, strengths: Column, period: Column, mean: Column, spread: Column
) -> Column:
    """Return the sorted positions where the beat sequence score peaks, given track-level period and strength stats."""
    return _apply_numpy_udf(
        _track_beats,
        "array<bigint>",
        pa.int64(),
        places,
        strengths,
        period,
        mean,
        spread,
    )


def _track_beats(
    places: np.ndarray, strengths: np.ndarray, period: float, mean: float, spread: float
) -> np.ndarray:
    radius = math.ceil(0.6 * period)
    origin = places.min() - radius
    series = np.zeros(places.max() - origin + radius + 1)
    series[places - origin] = np.maximum(strengths - mean, 0) / spread

    padded_scores = (
        _best_predecessor_scores(series, period)
        + series
        + _best_predecessor_scores(series[::-1], period)[::-1]
    )
    window_max = sliding_window_view(padded_scores, radius).max(axis=1)
    scores = padded_scores[radius:-radius]
    beats = radius + np.flatnonzero(
        (scores > window_max[: len(scores)]) & (scores >= window_max[radius + 1 :])
    )

    audible = np.concatenate([[-np.inf], beats[series[beats] >= 0.5], [np.inf]])
    prev_audible = audible[audible.searchsorted(beats, "right") - 1]
    next_audible = audible[audible.searchsorted(beats)]
    return (
        origin
        + beats[
            np.maximum(beats - prev_audible, next_audible - beats)
            <= _MAX_SILENT_BEATS * period
        ]
    )


def _best_predecessor_scores(series: np.ndarray, period: float) -> np.ndarray:
    """Score the best beat sequence preceding each frame: total onset strength minus interval penalties."""
    intervals = np.arange(max(1, round(period / 2)), round(2 * period) + 1)
    penalties = _TIGHTNESS * np.log(intervals / period) ** 2
    scores = np.zeros(len(series))
    for _ in range(_CHAIN_BEATS):
        lagged_scores = sliding_window_view(
            np.concatenate([np.zeros(intervals[-1]), series + scores]), len(series)
        )
        scores = (
            lagged_scores[intervals[-1] - intervals]
            - (penalties - penalties.min())[:, None]
        ).max(axis=0)
    return scores


def _apply_numpy_udf(
    func, return_type: str, element_type: pa.DataType, *columns: Column
) -> Column:
    """Call ``func`` on each row, passing its non-null arrays as NumPy arrays."""

    def process_batch(*batch: pa.Array) -> pa.Array:
        arguments = (values.to_numpy(zero_copy_only=False) for values in batch)
        return pa.array(
            [result.tolist() for result in map(func, *arguments)],
            pa.list_(element_type),
        )

    return arrow_udf(process_batch, return_type).asNondeterministic()(*columns)
