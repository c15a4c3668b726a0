"""End-to-end tests for the workflows and for chaining jobs together. All songs and audio are synthetic."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    read_csv_rows,
    hits,
    make_records,
    make_wav_bytes,
    write_tables,
)
from tests.comparison import assert_rows_equal, rows_of
from trackyard.errors import InputError
from trackyard.jobs import latents, workflows
from trackyard.jobs.audio import split_into_clips
from trackyard.operators import audio
from trackyard.plans.latents import imported_sound_influence
from trackyard.sources import schemas
from trackyard.sources.tables import read_table

US = "United States"


def tone(seconds: float, pitch: float = 0.5) -> bytes:
    return make_wav_bytes(8000 * np.sin(np.arange(seconds * 1000) * pitch))


def lookup(artist: str, area: str, parent: str | None, *tags: str) -> dict:
    hit = {
        "area": {"name": area, "parent": parent},
        "tags": [{"name": tag} for tag in tags],
    }
    return {"artist": artist, "hits": [hit]}


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that writes input tables and returns their paths keyed by job option name."""

    def write(**tables_by_option):
        data_dir = write_tables(tmp_path / "data", **dict(tables_by_option.values()))
        return {
            option: f"{data_dir}/{table}.parquet"
            for option, (table, _) in tables_by_option.items()
        }

    return write


def test_clean_chart_fills_origins_and_lists_unresolved_artists(spark, tables, output):
    chart = make_records(
        "chart_year chart_pos artist country genre",
        *[(1970, 1, "Ann", None, "seen live")] * 2,
        (1970, 2, "Ann", "Peru", " Hip-Hop"),
        (1970, 3, "Bo", "Loop", "rock"),
        (1970, 4, None, "Unknown", "Unknown"),
    )
    lookups = [
        lookup("Ann", "Rio", "Brazil", "female", "Samba"),
        lookup("Bo", "Loop", "Loop", "jazz"),
    ]
    inputs = tables(chart=("yearly_chart", chart), lookups=("artist_lookups", lookups))
    result = workflows.clean_chart(spark, output=output, **inputs)
    assert_rows_equal(
        result.rows.select("row_id", "country", "genre", "changed"),
        [
            (1, "Brazil", "samba", True),
            (3, "Peru", "hip hop", True),
            (4, "Unknown", "rock", True),
            (5, "Unknown", "Unknown", False),
        ],
    )
    assert spark.read.parquet(result.outputs["cleaned_chart"]).columns == list(
        schemas.YEARLY_CHART.columns
    )
    assert {
        row["artist"] for row in read_csv_rows(result.outputs["artists_to_review"])
    } == {"Bo", ""}
    counts_df = spark.read.parquet(result.outputs["influence_counts"]).filter(
        "period = 'all'"
    )
    assert_rows_equal(
        counts_df.select("country", "genre", "songs"),
        [("Brazil", "all", 1), ("Brazil", "samba", 1)],
    )


def test_download_pass_counts_reconcile_with_yearly_entries(spark, tables, output):
    songs = [
        (1, "Had"),
        (1, "Had"),
        (2, "Late"),
        (None, "Any"),
        (4, "Dr.No"),
        (3, "Gone"),
    ]
    entries = [*((*song, "Bo", 1970) for song in songs), (1, "Had", "Bo", 1971)]
    files = [
        {"folder": "downloaded_audios", "file_name": f"{song}-Bo.mp3"}
        for song in ("Had", "Dr.No")
    ]
    inputs = tables(
        chart=(
            "yearly_chart",
            make_records("chart_pos song artist chart_year", *entries),
        ),
        listing=("stored_files", files),
        searches=(
            "video_searches",
            [{"search_text": "Late-Bo", "hits": hits(("video", "Late"))}],
        ),
        fetches=(
            "fetch_log",
            make_records("video_url size_bytes duration_s", ("video", 1, 1.0)),
        ),
    )
    result = workflows.collect_chart_audio(
        spark, output=output, year=1970, position=3, **inputs
    )
    expected = [
        (1, 1970, 5, 1, 1, 3, 1, 0.4, ["Gone-Bo", "Dr.No-Bo", "Any-Bo"]),
        (1, 1971, 1, 1, 0, 0, 0, 1.0, []),
    ]
    assert_rows_equal(result.rows, expected)
    assert [
        len(read_csv_rows(result.outputs[f"{prefix}missing_songs"]))
        for prefix in ("first_pass_", "")
    ] == [4, 3]
    assert [
        row["name_song"] for row in read_csv_rows(result.outputs["asked_missing_songs"])
    ] == ["Gone-Bo"]


def test_playlist_coverage_ignores_duplicates_and_skips_existing_reports(
    spark, tables, tmp_path, output
):
    def make_entries(*titles):
        return [{"url": title, "title": title} for title in titles]

    names = ["slow", "fast", "mute", "lost"]
    playlists = [
        *[("one", make_entries(*names, "slow", "failed", ""))] * 2,
        ("two", make_entries("fast")),
        ("dead", None),
    ]
    onsets = [
        (track, frame / 20, float(frame % gap == 1))
        for track, gap in ((1, 20), (2, 10))
        for frame in range(60)
    ]
    inputs = tables(
        fetched=("playlists", make_records("playlist_url entries", *playlists)),
        fetches=(
            "fetch_log",
            make_records(
                "video_url size_bytes duration_s", *((name, 1, 1.0) for name in names)
            ),
        ),
        listing=(
            "stored_files",
            [{"folder": "mine", "file_name": f"{name}.mp3"} for name in names[:3]],
        ),
        onsets=("onset_frames", make_records("track_id t strength", *onsets)),
    )
    folders = {
        "audio_folder": "mine",
        "result_folder": str(tmp_path / "reports"),
        "output": output,
    }
    for new_reports in (2, 0):
        result = workflows.analyse_playlists(spark, **folders, **inputs)
        expected = [
            ("one", 5, 4, 3, 2, 9, 90.0, 2 / 3),
            ("two", 1, 1, 1, 1, 6, 120.0, 1.0),
        ]
        assert_rows_equal(result.rows, [*expected, ("dead", 0, 0, 0, 0, 0, None, None)])
        assert result.totals["new_reports"] == new_reports
        assert [
            row["file_name"]
            for row in read_csv_rows(result.outputs["unanalysed_files"])
        ] == ["mute.mp3"]
    assert (
        (tmp_path / "reports" / "slow.txt")
        .read_text()
        .startswith("Arquivo: slow.mp3\nBPM Estimado: 60.00\n")
    )


def test_each_valid_download_gets_one_report_from_its_preferred_file(
    spark, tables, output
):
    songs = ["Solo Bo", "Solo Bo", "Mute", "Lost"]
    report_rows = [
        *((song, song, "Falha (erro no download)") for song in songs),
        ("Late", "Late", "Falha"),
    ]
    files = [
        ("busca_completa", "Solo - Bo.flac"),
        ("old_com_boa_similaridade", "temp_Solo - Bo.wav"),
        ("busca_por_titulo", "Mute.ogg"),
        ("busca_por_titulo", "temp_Late.mp3"),
        ("audios_baixados", "Lost.mp3"),
    ]
    onsets = [
        (track, frame / 4, float(frame % 2))
        for track in (2, 4, 5)
        for frame in range(7)
    ]
    inputs = tables(
        report=(
            "download_report",
            make_records("texto_buscado titulo_video_encontrado status", *report_rows),
        ),
        listing=("stored_files", make_records("folder file_name", *files)),
        onsets=("onset_frames", make_records("track_id t strength", *onsets)),
    )
    expected = [
        ("Solo Bo", 100, "analysed", 2, 3, 120.0),
        ("Late", 100, "analysed", 4, 3, 120.0),
        ("Mute", 100, "no_signal", 3, None, None),
        ("Lost", 100, "no_audio", None, None, None),
    ]
    for new_reports in (2, 0):
        result = workflows.analyse_downloads(spark, output=output, **inputs)
        assert_rows_equal(result.rows, expected)
        assert [
            result.totals[name] for name in ("songs", "analysed", "new_reports")
        ] == [4, 2, new_reports]
    assert {
        row["texto_buscado"]
        for row in read_csv_rows(result.outputs["unanalysed_songs"])
    } == {"Mute", "Lost"}
    assert {
        row["file_id"] for row in read_csv_rows(result.outputs["chosen_files"])
    } == {"2", "3", "4"}
    report = (
        Path(result.outputs["song_beat_reports"], "temp_Late.txt")
        .read_text()
        .splitlines()
    )
    assert report[:2] + report[4:] == [
        "Arquivo: temp_Late.mp3",
        "BPM Estimado: 120.00",
        "0.2500",
        "0.7500",
        "1.2500",
    ]


def test_later_csv_batch_updates_yearly_chart(spark, tables, tmp_path, output):
    batches = [
        [
            "Brazil,2020-01-04,1,Wrong,Bo,01",
            "Brazil,2020-01-04,2,Stays,Al,01",
            "Peru,2020-01-11,1,Stays,Al,01",
        ],
        [
            "Brazil,2020-01-04,1,Right,Bo,02",
            "Brazil,2020-01-04,2,,Al,02",
            *["Peru,2020-01-11,1,Stays,Al,01"] * 5,
        ],
    ]
    inputs = tables(
        lookups=("artist_lookups", [lookup("Bo", "Recife", "Brazil", "live", "Samba")])
    )
    for batch_index, lines in enumerate(batches):
        rows = (f"7,1,{line[:-2]}2020-02-{line[-2:]}T00:00:00" for line in lines)
        path = tmp_path / f"{batch_index}.csv"
        path.write_text(
            "\n".join(
                [
                    "chart_id,weeks-on-board,market,date,rank,song,artist,received_at",
                    *rows,
                ]
            )
        )
        result = workflows.study_weekly_charts(
            spark, weekly=str(path), output=output, **inputs
        )
    unchanged = (7, "Brazil", 2020, 1, "Stays", "Al", "Unknown", "Unknown")
    updated = (7, "Brazil", 2020, 2, "Right", "Bo", "Brazil", "samba")
    assert_rows_equal(result.rows, [(*unchanged, 199, 2), (*updated, 100, 1)])
    assert_rows_equal(
        read_table(spark, f"{output}/yearly_chart", schemas.YEARLY_CHART),
        [(1, *unchanged), (2, *updated)],
    )
    assert [
        row["artist"] for row in read_csv_rows(result.outputs["artists_to_review"])
    ] == ["Al"]
    assert rows_of(
        spark.read.parquet(result.outputs["market_influence"]),
        "known",
        "domestic_share",
    ) == [(1, 1.0)]
    assert (result.totals["loaded"], result.totals["rejected"]) == (4, 5)


def test_encoder_version_change_recomputes_latents(spark, tables, output):
    report_rows = make_records(
        "texto_buscado titulo_video_encontrado", ("Solo", "Solo")
    )
    files = make_records("file_name wav", ("Solo.wav", tone(1)))
    inputs = tables(
        listing=("stored_files", files), report=("download_report", report_rows)
    ) | {"output": output}
    for version, encoder in enumerate(
        [lambda *_: np.zeros(64), lambda *_: np.ones(64)]
    ):
        result = workflows.prepare_latents(
            spark, encoder=encoder, encoder_version=str(version), **inputs
        )
        assert rows_of(result.rows, "latent") == [([version] * 64,)]
    with pytest.raises(InputError, match="Give the encoder a version"):
        workflows.prepare_latents(spark, encoder=encoder, **inputs)


def test_prepare_latents_output_is_usable_by_downstream_jobs(
    spark, tables, output, monkeypatch
):
    files = [
        ("temp_Solo - Bo.wav", tone(20.05)),
        ("Solo - Bo.wav", tone(3)),
        ("Else", tone(3, 2)),
        ("Bad.wav", b"?"),
    ]
    report_rows = make_records(
        "texto_buscado titulo_video_encontrado",
        ("Solo Bo", "Solos Bo"),
        ("Solo Bo", "Bo: Solo"),
    )
    inputs = tables(
        listing=("stored_files", make_records("file_name wav", *files)),
        report=("download_report", report_rows),
    )
    result = workflows.prepare_latents(spark, output=output, as_files=True, **inputs)
    assert_rows_equal(
        result.rows.select(
            "track_name", "clip_no", "file_id", "similaridade", "problem"
        ),
        [
            ("Solo - Bo", clip_no, 1, 100, problem)
            for clip_no, problem in enumerate([None, None, "too_short"])
        ],
    )
    output_names = ("unsplit_files", "name_collisions", "unencoded_clips")
    assert [
        row["file_id"]
        for name in output_names
        for row in read_csv_rows(result.outputs[name])
    ] == ["4", "2", "1"]
    clustered_df = latents.cluster_clips(
        spark, latents=f"{output}/clip_latents", output=output
    ).rows
    assert rows_of(clustered_df, "clip_id") == rows_of(
        result.rows.filter("problem IS NULL AND clip_id >= 0"), "clip_id"
    )

    monkeypatch.setattr(audio, "clips", None)
    assert rows_of(
        workflows.prepare_latents(spark, output=output, **inputs).rows
    ) == rows_of(result.rows)
    tables(
        report=(
            "download_report",
            make_records("texto_buscado titulo_video_encontrado", ("Else", "Else")),
        )
    )
    updated_result = workflows.prepare_latents(
        spark, output=output, as_files=True, **inputs
    )
    assert [
        path.name for path in Path(updated_result.outputs["npy_files"]).glob("*.npy")
    ] == ["Else_parte_000.npy"]


def test_split_select_and_encode_chain_through_real_files(
    spark, tables, tmp_path, output
):
    recordings_dir = tmp_path / "store" / "busca_completa"
    recordings_dir.mkdir(parents=True)
    for name in ("temp_Solo.wav", "Else.wav"):
        (recordings_dir / name).write_bytes(tone(15))
    split_result = split_into_clips(
        spark, folder=str(recordings_dir), output=output, as_files=True
    )
    shutil.copytree(
        split_result.outputs["clip_files"], recordings_dir / "faixas_divididas"
    )

    store_dir = str(recordings_dir.parent)
    inputs = tables(
        report=(
            "download_report",
            make_records("texto_buscado titulo_video_encontrado", ("Solo", "Solo")),
        )
    )
    latents.select_clips(
        spark, store=store_dir, extension=".wav", output=output, **inputs
    )
    encode_result = latents.encode_clips(
        spark, folder=store_dir, selection=f"{output}/selected_clips", output=output
    )
    latents_df = spark.read.parquet(encode_result.outputs["clip_latents"]).dropna()
    assert rows_of(latents_df, "track_name", "clip_no") == [("Solo", 0), ("Solo", 1)]


def test_imported_sound_influence_compares_five_years_before_and_after(spark, tmp_path):
    def make_latent(*values):
        return [*values, *[0.0] * (64 - len(values))]

    vectors = [
        ("Hit", 2, 0),
        ("Like", 5, 0),
        ("Near", 6, 0),
        ("Near", 0, 8),
        ("Far", 0, 1),
        ("Mute", 0, 0),
    ]
    domestic = [
        ("Like", 1964),
        ("Far", 1965),
        ("Like", 1970),
        *[("Like", 1971)] * 2,
        ("Near", 1975),
        ("Mute", 1972),
    ]
    chart = make_records(
        "song chart_year market country artist",
        *((*song, "Brazil", "Brazil", "Bo") for song in domestic),
        *(
            ("Hit", year, market, US, "Bo")
            for year in (1970, 1973)
            for market in ("Brazil", "Peru", US)
        ),
    )
    clips = make_records(
        "track_name latent",
        *((f"{song}-Bo", make_latent(*values)) for song, *values in vectors),
    )
    assert_rows_equal(
        imported_sound_influence(
            spark, write_tables(tmp_path, yearly_chart=chart, clip_latents=clips)
        ),
        [
            ("Brazil", "Hit-Bo", 1970, 1, 2, 0.0, 0.8),
            ("Peru", "Hit-Bo", 1970, 0, 0, None, None),
        ],
    )
