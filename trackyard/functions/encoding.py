"""Encode audio clips as latent vectors with a pluggable encoder."""

from __future__ import annotations

import functools
import io
import wave
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    floor,
    greatest,
    lit,
    log10,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from trackyard.conventions import LATENT_SIZE
from trackyard.functions.per_value import apply_elementwise
from trackyard.functions.wav import FULL_SCALE
from trackyard.functions.wav import samples as cut_samples

# Takes mono samples in [-1, 1] and their sample rate; raises ValueError for a clip it cannot encode.
Encoder = Callable[[np.ndarray, int], np.ndarray]

_BANDS = LATENT_SIZE // 2
_MIN_WINDOW_SAMPLES = 4 * _BANDS
_WINDOW_SECONDS = 0.128
_MIN_POWER = 1e-10
_TOO_SHORT = "too_short"
_POWERS_TYPE = pa.list_(pa.list_(pa.float64()))


def spectral_summary(samples: np.ndarray, sample_rate: int) -> np.ndarray:
    """Encode a clip as the mean and standard deviation over time of the log power in 32 mel bands.

    This encoder needs no trained model.
    """
    window = max(_MIN_WINDOW_SAMPLES, round(_WINDOW_SECONDS * sample_rate))
    if len(samples) < window:
        raise ValueError(_TOO_SHORT)
    windows = np.lib.stride_tricks.sliding_window_view(samples, window)[:: window // 2]
    log_power = np.log10(
        1 + _band_powers(windows, _mel_filterbank(window, sample_rate)) / _MIN_POWER
    )
    return np.concatenate([log_power.mean(axis=0), log_power.std(axis=0)])


def extract_analysis_windows(wav: Column, layout: Column) -> Column:
    """Extract the samples of each window used by ``spectral_summary``, or null if the clip is shorter than a window."""
    window = greatest(
        lit(_MIN_WINDOW_SAMPLES), F.round(_WINDOW_SECONDS * layout["sample_rate"])
    ).cast("bigint")
    starts = when(
        layout["frames"] >= window,
        sequence(lit(0), layout["frames"] - window, floor(window / 2)),
    )
    return _let(
        wav,
        lambda data: transform(
            starts, lambda start: cut_samples(data, layout, start, window)
        ),
    )


def measure_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each clip's ``windows`` and ``layout`` with ``powers``, a mel spectrogram indexed by band and window."""
    get_filterbank = functools.lru_cache(8)(_mel_filterbank)

    def compute_powers(windows: pa.Scalar, layout: dict) -> list[np.ndarray]:
        frames = np.frombuffer(b"".join(windows.as_py()), "<i2").reshape(
            len(windows), -1, layout["channels"]
        )
        filterbank = get_filterbank(frames.shape[1], layout["sample_rate"])
        return list(_band_powers(frames.mean(axis=2) / FULL_SCALE, filterbank).T.copy())

    for batch in batches:
        clips = zip(batch["windows"], batch["layout"].to_pylist())
        powers = pa.array(
            [compute_powers(*clip) if clip[0].is_valid else None for clip in clips],
            _POWERS_TYPE,
        )
        yield batch.drop_columns(["windows", "layout"]).append_column("powers", powers)


def summarise_bands(powers: Column) -> Column:
    """Aggregate band powers into the same struct that ``encode_clip`` returns for ``spectral_summary``.

    A clip's powers are all in one row, so no shuffle is needed.
    """

    def compute_stats(band: Column) -> Column:
        def with_stddev(mean: Column) -> Column:
            squared_diffs = transform(
                band, lambda value: (value - mean) * (value - mean)
            )
            return struct(
                mean.alias("mean"),
                sqrt(_array_sum(squared_diffs) / size(band)).alias("spread"),
            )

        return _let(_array_sum(band) / size(band), with_stddev)

    def compute_log_power_stats(band: Column) -> Column:
        return _let(
            transform(band, lambda power: log10(1 + power / _MIN_POWER)), compute_stats
        )

    def build_result(band_stats: Column) -> Column:
        latent = concat(band_stats["mean"], band_stats["spread"]).cast("array<float>")
        return struct(
            latent.alias("latent"),
            when(band_stats.isNull(), _TOO_SHORT).alias("problem"),
        )

    return _let(transform(powers, compute_log_power_stats), build_result)


def encode_clip(wav: Column, encoder: Encoder) -> Column:
    """Encode a valid WAV clip with ``encoder``.

    Returns a struct with the ``latent`` vector or, on failure, the reason in ``problem``. Null input yields null.
    """

    def encode_one(data: bytes | None) -> tuple | None:
        if data is None:
            return None
        with wave.open(io.BytesIO(data)) as clip:
            frames = np.frombuffer(clip.readframes(clip.getnframes()), "<i2").reshape(
                -1, clip.getnchannels()
            )
        try:
            latent = encoder(frames.mean(axis=1) / FULL_SCALE, clip.getframerate())
        except ValueError as error:
            return None, str(error)
        latent = np.asarray(latent, np.float32).ravel()
        return (latent, None) if np.isfinite(latent).all() else (None, "not_finite")

    return apply_elementwise(wav, encode_one, "latent array<float>, problem string")


def _band_powers(windows: np.ndarray, filterbank: np.ndarray) -> np.ndarray:
    window = windows.shape[1]
    return np.abs(np.fft.rfft(windows * np.hanning(window)) / window) ** 2 @ filterbank


def _mel_filterbank(window: int, sample_rate: int) -> np.ndarray:
    mels = np.log1p(np.fft.rfftfreq(window, 1 / sample_rate) / 700)
    return np.maximum(
        0,
        1 - np.abs(mels[:, None] / mels[-1] * (_BANDS + 1) - np.arange(1, _BANDS + 1)),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
