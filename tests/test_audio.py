"""Test audio trimming, segmentation and analysis. All audio, including the deliberately corrupt files, is synthetic."""

import hashlib
import io
import random
import struct
import sys
from pathlib import Path

import numpy as np
import pytest

from tests.builders import read_csv_rows, read_wav, make_wav_bytes, write_tables
from tests.comparison import assert_rows_equal, rows_of
from trackyard.errors import InputError
from trackyard.functions import codecs
from trackyard.functions.encoding import spectral_summary
from trackyard.jobs import audio as jobs
from trackyard.jobs.latents import encode_clips
from trackyard.operators import audio
from trackyard.plans import audio as queries
from trackyard.sources.schemas import STORED_FILES

_NOISE = np.random.default_rng(1).integers(-32768, 32768, (45_500, 2))
_NOISE[0] = -32768
SOUNDS = {
    1: (1000, _NOISE),
    2: (1030, _NOISE[:10_300, :1]),
    3: (1000, np.zeros((120, 1), int)),
    4: (10, _NOISE[:5]),
}


def with_extra_chunk(data: bytes) -> bytes:
    return (
        data[:36] + b"LIST" + struct.pack("<I", 5) + b"data!\0" + data[36:] + b"trailer"
    )


FILES = {
    "long.v2.wav": make_wav_bytes(SOUNDS[1][1]),
    "chunked": with_extra_chunk(make_wav_bytes(SOUNDS[2][1], 1030)),
    "silence.wav": make_wav_bytes(SOUNDS[3][1]),
    ".wav": make_wav_bytes(SOUNDS[4][1], 10),
    "empty.wav": make_wav_bytes([]),
    "cut off.wav": make_wav_bytes(_NOISE)[:-1],
    "page.wav": b"<html>no audio</html>",
    "nothing.wav": b"",
    "elsewhere.mp3": None,
}


def checksum(frames: np.ndarray) -> str:
    return hashlib.sha256(frames.astype("<i2").tobytes()).hexdigest()


def make_click_track(
    times, seconds: int, rate: int = 2000, loudness: float = 9000
) -> np.ndarray:
    samples = np.zeros(seconds * rate)
    click = np.sin(np.arange(80)) * np.linspace(loudness, 0, 80)
    for time in times:
        samples[round(time * rate) :][:80] += click
    return samples


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [
        {"folder": "audio", "file_name": name, "wav": data}
        for name, data in FILES.items()
    ]
    return write_tables(tmp_path_factory.mktemp("store"), stored_files=rows)


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "real audio"
    (folder / "inner.wav").mkdir(parents=True)
    for name, source in {
        "_a: b.WAV": "long.v2.wav",
        "nothing.wav": "nothing.wav",
        "notes.txt": "page.wav",
    }.items():
        (folder / name).write_bytes(FILES[source])
    return str(folder)


def test_corrupt_headers_never_raise_and_ok_rows_are_valid_wav(frame):
    rng = random.Random(1)
    data = make_wav_bytes(_NOISE[:8])

    def make_corrupt_wav():
        offset = rng.randrange(60)
        patch = rng.randbytes(rng.randrange(5))
        return (data[:offset] + patch + data[offset + len(patch) :])[
            : rng.choice([80, rng.randrange(80)])
        ]

    heads = audio.heads(
        frame(STORED_FILES, [{"wav": make_corrupt_wav()} for _ in range(2000)])
    ).collect()
    assert {head.status for head in heads} == {"ok", "empty", "unreadable"}
    for head in (head for head in heads if head.status == "ok"):
        rate, frames = read_wav(head.wav)
        assert (rate, *frames.shape) == (
            head.sample_rate,
            head.kept_frames,
            head.channels,
        )
        assert checksum(frames) == head.pcm_sha256


def test_only_16_bit_pcm_is_readable(frame):
    data = make_wav_bytes(_NOISE[:8])
    patches = [(20, b"\3"), (22, b"\0"), (24, b"\0\0"), (34, b"\x08"), (12, b"junk")]
    files = [
        {"wav": data[:offset] + patch + data[offset + len(patch) :]}
        for offset, patch in patches
    ]
    assert rows_of(audio.heads(frame(STORED_FILES, files)), "status") == [
        ("unreadable",)
    ] * len(patches)


def test_finds_data_chunk_after_any_number_of_other_chunks(frame):
    data = make_wav_bytes(_NOISE[:8])
    extensible_fmt = (
        b"fmt "
        + struct.pack("<IH", 26, 0xFFFE)
        + data[22:36]
        + bytes(8)
        + struct.pack("<H", 1)
    )
    padding = b"JUNK" + struct.pack("<I", 33) + bytes(34)
    files = [
        {"wav": data[:12] + padding * count + extensible_fmt + padding + data[36:]}
        for count in (0, 4, 5, 3000)
    ]
    assert rows_of(audio.heads(frame(STORED_FILES, files)), "wav") == [(data,)] * 4


def test_head_cut_keeps_first_40_seconds(spark, store):
    heads = {
        file_id: (rate, frames[: 40 * rate])
        for file_id, (rate, frames) in SOUNDS.items()
    }
    expected = [
        (file_id, "ok", rate, head.shape[1], len(head), checksum(head))
        for file_id, (rate, head) in heads.items()
    ]
    expected += [
        (file_id, "empty" if file_id == 5 else "unreadable", None, None, None, None)
        for file_id in (5, 6, 7, 8)
    ]
    assert_rows_equal(queries.audio_head_cut_job(spark, store), expected)


def test_head_cut_writes_valid_wav_and_is_idempotent(spark, store, output):
    result = jobs.cut_heads(
        spark, listing=f"{store}/stored_files.parquet", output=output, as_files=True
    )
    rate, frames = read_wav(
        Path(result.outputs["head_files"], "long.v2.wav").read_bytes()
    )
    assert rate == 1000 and np.array_equal(frames, _NOISE[:40_000])
    assert rows_of(audio.heads(result.rows)) == rows_of(
        result.rows.filter("status = 'ok'")
    )
    assert {row["file_id"] for row in read_csv_rows(result.outputs["uncut_files"])} == {
        "5",
        "6",
        "7",
        "8",
    }


def test_reports_name_collisions_and_rerun_leaves_no_stale_files(
    spark, tmp_path, output
):
    rows = [
        {"folder": folder, "file_name": "a.wav", "wav": FILES["long.v2.wav"]}
        for folder in ("here", "there")
    ]
    listing = f"{write_tables(tmp_path, stored_files=rows)}/stored_files.parquet"
    for seconds in (40, 10):
        result = jobs.cut_heads(
            spark, listing=listing, output=output, seconds=seconds, as_files=True
        )
        (head_path,) = Path(result.outputs["head_files"]).glob("*.wav")
        assert len(read_wav(head_path.read_bytes())[1]) == 1000 * seconds
    assert read_csv_rows(result.outputs["head_files_collisions"]) == [
        {"file_id": "2", "file_name": "a.wav"}
    ]


def test_segmentation_splits_audio_into_10_second_clips(spark, store):
    stems = {1: "long.v2", 2: "chunked", 3: "silence", 4: ""}
    expected = [
        (
            file_id,
            clip_no,
            f"{stems[file_id]}_parte_{clip_no:03d}.wav",
            len(clip),
            checksum(clip),
        )
        for file_id, (rate, frames) in SOUNDS.items()
        for clip_no, clip in enumerate(
            np.split(frames, range(10 * rate, len(frames), 10 * rate))
        )
    ]
    assert_rows_equal(queries.audio_segmentation_job(spark, store), expected)


def test_segmenting_folder_preserves_all_frames_and_is_idempotent(
    spark, folder, output
):
    first, second = (
        jobs.split_into_clips(spark, folder=folder, output=output, as_files=True)
        for _ in range(2)
    )
    assert (
        first.totals["new_clip_files"],
        second.totals["new_clip_files"],
        second.rows.count(),
    ) == (5, 5, 5)
    clips = sorted(Path(second.outputs["clip_files"]).glob("*.wav"))
    assert clips[0].name == "_a: b_parte_000.wav"
    assert np.array_equal(
        np.concatenate([read_wav(clip.read_bytes())[1] for clip in clips]), _NOISE
    )
    assert [
        row["file_name"] for row in read_csv_rows(second.outputs["unsplit_files"])
    ] == ["nothing.wav"]


def test_onset_envelope_matches_blockwise_reference(spark, store):
    expected = []
    for file_id, (rate, frames) in SOUNDS.items():
        block_size, prev_level = rate // 20, None
        for block_no in range(len(frames) // block_size if block_size else 0):
            level = float(
                np.abs(frames[block_no * block_size :][:block_size]).mean() / 32768
            )
            strength = 0.0 if prev_level is None else max(level - prev_level, 0.0)
            prev_level = level
            expected.append(
                (file_id, block_no, block_no * block_size / rate, level, strength)
            )
    assert_rows_equal(queries.audio_onset_envelope(spark, store), expected)


def test_beat_tracker_tolerates_noise_missing_beat_and_off_beat_notes(frame):
    true_beats = {
        bpm: np.arange(1.0, 28, 60 / bpm) for bpm in (72, 97, 120, 151, 178, 200)
    }
    files = []
    for bpm, times in true_beats.items():
        off_beats = make_click_track(times[::5] + 0.4 * 60 / bpm, 30, loudness=5000)
        noise = np.random.default_rng(bpm).normal(0, 100, len(off_beats))
        files.append(
            {
                "file_id": bpm,
                "wav": make_wav_bytes(
                    make_click_track(np.delete(times, 9), 30) + off_beats + noise, 2000
                ),
            }
        )
    for row in audio.tracked_beats(frame(STORED_FILES, files)).collect():
        assert row.bpm == pytest.approx(row.file_id, rel=0.015)
        assert row.beat_times == pytest.approx(true_beats[row.file_id], abs=0.04)


def test_beat_tracker_reports_status_for_every_file(spark, store):
    files = spark.read.parquet(f"{store}/stored_files.parquet")
    beats = {row.file_id: row for row in audio.tracked_beats(files).collect()}
    assert [beats[file_id].status for file_id in (1, 2, 3, 5, 6)] == [
        *["no_pulse"] * 3,
        "empty",
        "unreadable",
    ]
    assert (len(beats), beats[3].bpm, beats[3].beat_times) == (8, None, [])


def test_beat_query_status_matches_head_cut_status(spark, store):
    beats = {
        row.file_id: row for row in queries.audio_beat_tracking(spark, store).collect()
    }
    statuses = dict(
        rows_of(queries.audio_head_cut_job(spark, store), "file_id", "status")
    )
    assert {file_id: row.status for file_id, row in beats.items()} == statuses
    results = [
        (beats[file_id].status, beats[file_id].bpm, beats[file_id].beat_times)
        for file_id in (1, 2, 3, 5, 6)
    ]
    assert results == [
        *[("ok", None, [])] * 3,
        ("empty", None, None),
        ("unreadable", None, None),
    ]


def test_similar_audio_has_similar_embeddings(frame):
    def make_tone_row(frequency, seed):
        noise = np.random.default_rng(seed).normal(0, 50, 20_000)
        return {
            "file_name": "tone.wav",
            "wav": make_wav_bytes(
                8000 * np.sin(np.arange(20_000) * frequency) + noise, 2000
            ),
        }

    df = audio.encoded_clips(
        frame(
            STORED_FILES,
            [make_tone_row(0.5, 1), make_tone_row(0.5, 2), make_tone_row(2.0, 1)],
        )
    )
    low_a, low_b, high = (
        np.array(latent) for _, latent in rows_of(df, "file_id", "latent")
    )
    assert low_a.shape == (64,) and 5 * np.linalg.norm(low_a - low_b) < np.linalg.norm(
        low_a - high
    )


def test_default_encoder_uses_python_only_for_spectra_and_matches_reference(
    spark, store
):
    files = spark.read.parquet(f"{store}/stored_files.parquet")
    native_df = audio.encoded_clips(files)
    python_df = audio.encoded_clips(files, lambda *args: spectral_summary(*args))
    plan = native_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "SQRT" in plan and plan.count("MapInArrow") == 1
    actual, expected = (
        {(row.file_id, row.clip_no): row for row in df.collect()}
        for df in (native_df, python_df)
    )
    assert native_df.dtypes == python_df.dtypes and actual.keys() == expected.keys()
    for clip_key, row in expected.items():
        assert actual[clip_key].problem == row.problem and actual[
            clip_key
        ].latent == pytest.approx(row.latent)


def test_encoding_saves_arrays_and_reports_failures(spark, store, output):
    result = encode_clips(spark, listing=f"{store}/stored_files.parquet", output=output)
    for row in result.rows.filter("problem IS NULL").collect():
        assert np.load(io.BytesIO(row.npy)).tolist() == row.latent
    errors = {
        int(row["file_id"]): row["problem"]
        for row in read_csv_rows(result.outputs["unencoded_clips"])
    }
    assert errors == {
        3: "too_short",
        4: "too_short",
        5: "empty",
        6: "unreadable",
        7: "unreadable",
        8: "unreadable",
    }
    assert result.totals == {"encoded": 6, "failed": 6}


def test_supports_custom_encoder(spark, folder, output):
    def encode_duration(samples, rate):
        return [len(samples) / rate]

    result = encode_clips(
        spark, folder=folder, output=output, as_files=True, encoder=encode_duration
    )
    assert np.load(
        Path(result.outputs["npy_files"], "_a: b_parte_004.npy")
    ).tolist() == [5.5]


def test_mp3_conversion_pipes_files_through_encoder_and_reports_failures(
    spark, folder, output
):
    # Stub MP3 encoder that echoes the first four bytes and fails on empty input.
    script = "import sys; data = sys.stdin.buffer.read() or sys.exit('no input'); sys.stdout.buffer.write(data[:4])"
    result = jobs.convert_to_mp3(
        spark, folder=folder, output=output, command=(sys.executable, "-c", script)
    )
    expected = [("_a: b.mp3", b"RIFF", None), ("nothing.mp3", None, "no input")]
    assert_rows_equal(result.rows.select("mp3_name", "mp3", "problem"), expected)
    assert result.totals == {"converted": 1, "failed": 1}
    with pytest.raises(InputError, match="not installed"):
        jobs.convert_to_mp3(
            spark, folder=folder, output=output, command=("no-such-encoder",)
        )


def test_non_wav_formats_use_external_decoder(spark, folder, output, monkeypatch):
    # Stub decoder that passes its input through as PCM samples.
    script = "import sys; sys.stdout.buffer.write(sys.stdin.buffer.read())"
    monkeypatch.setattr(codecs, "PCM_COMMAND", (sys.executable, "-c", script))
    Path(folder, "packed.mp3").write_bytes(bytes(400))
    heads = jobs.cut_heads(spark, folder=folder, output=output, decode=True).rows
    assert_rows_equal(
        heads.select("file_name", "sample_rate", "kept_frames"),
        [
            ("packed.mp3", 44100, 100),
            ("_a: b.WAV", 1000, 40_000),
            ("nothing.wav", None, None),
        ],
    )


def test_beat_reports_from_folder_are_not_rewritten_on_rerun(spark, tmp_path, output):
    (tmp_path / "steady.wav").write_bytes(
        make_wav_bytes(make_click_track(np.arange(1, 9, 0.5), 10), 2000)
    )
    (tmp_path / "broken.wav").write_bytes(FILES["page.wav"])
    first = jobs.track_audio_beats(
        spark, folder=str(tmp_path), output=output, as_files=True
    )
    (tmp_path / "steady.wav").write_bytes(b"must not be read again")
    second = jobs.track_audio_beats(
        spark, folder=str(tmp_path), output=output, as_files=True
    )
    (report,) = set(Path(output, "beat_reports").iterdir()) - {
        Path(output, "beat_reports", "_manifest")
    }
    lines = report.read_text().splitlines()
    assert lines[:2] == ["Arquivo: steady.wav", "BPM Estimado: 120.00"]
    assert lines[4:] == [f"{time:.4f}" for time in np.arange(1, 9, 0.5)]
    assert (first.totals["new_beat_reports"], second.totals["new_beat_reports"]) == (
        1,
        0,
    )
    assert rows_of(second.rows) == rows_of(first.rows)


def test_encoding_preserves_clip_number_in_file_name(frame):
    clip = {"file_name": "a.b_parte_007.wav", "wav": make_wav_bytes(_NOISE[:10_000])}
    assert rows_of(audio.encoded_clips(frame(STORED_FILES, [clip])), "npy_name") == [
        ("a.b_parte_007.npy",)
    ]
