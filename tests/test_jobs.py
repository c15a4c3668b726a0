"""Test batch job outputs, job chaining through CSV files, and the CLI."""

import json
import re
from pathlib import Path

import pytest

from tests.builders import read_csv_rows
from tests.comparison import assert_rows_equal, rows_of
from trackyard import cli
from trackyard.conventions import Folder, Status
from trackyard.errors import InputError
from trackyard.jobs import catalogue, charts, latents
from trackyard.sources import schemas, versions
from trackyard.sources.tables import read_table


@pytest.fixture
def logs(edge_tables):
    return {
        "searches": f"{edge_tables}/video_searches.parquet",
        "fetches": f"{edge_tables}/fetch_log.parquet",
    }


@pytest.fixture
def text_file(tmp_path):
    def write(name, *lines):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        return str(path)

    return write


def column(result, table_name, column_name):
    return sorted(row[column_name] for row in read_csv_rows(result.outputs[table_name]))


def test_pipeline_from_raw_chart_and_audio_directory_to_missing_songs(
    spark, edge_tables, logs, text_file, output
):
    songs = ["Blue Sky,Ann Lee", "Late,Bo", "Dr. No,Bo", "Big,Cy"]
    chart_path = text_file(
        "chart.csv",
        "Year,Position,Song,Artist",
        *(f"1970,{n},{song}" for n, song in enumerate(songs)),
    )
    file_names = [".mp3", "BlueSky-AnnLee.mp3", "Dr.No-Bo.mp3", '_ "a", b ']
    paths = [
        text_file(f"audio/{name}") for name in [*file_names, "Late-Bo/Late-Bo.mp3"]
    ]

    charts.enrich_chart(
        spark,
        chart=chart_path,
        lookups=f"{edge_tables}/artist_lookups.parquet",
        output=output,
    )
    list_result = charts.list_chart_files(
        spark, folder=str(Path(paths[0]).parent), output=output
    )
    assert column(list_result, "file_list", "filename") == file_names

    job_kwargs = {"chart": f"{output}/enriched_chart", "output": output}
    missing_result = charts.find_missing_songs(
        spark, files=f"{output}/file_list", **job_kwargs
    )
    assert column(missing_result, "missing_songs", "name_song") == [
        "Big-Cy",
        "Dr.No-Bo",
        "Late-Bo",
    ]
    full_stem_result = charts.find_missing_songs(
        spark, files=f"{output}/file_list", whole_names=True, **job_kwargs
    )
    assert column(full_stem_result, "missing_songs", "name_song") == [
        "Big-Cy",
        "Late-Bo",
    ]

    for _ in range(2):
        retry_result = charts.retry_missing_songs(spark, **job_kwargs, **logs)
        assert column(retry_result, "file_list", "filename") == sorted(
            [*file_names, "Late-Bo.mp3"]
        )
        assert column(retry_result, "missing_songs", "name_song") == [
            "Big-Cy",
            "Dr.No-Bo",
        ]


def test_merge_origins_is_idempotent(spark, edge_tables, output):
    job_kwargs = {"lookups": f"{edge_tables}/artist_lookups.parquet", "output": output}
    first_run = charts.merge_origins(
        spark, chart=f"{edge_tables}/yearly_chart.parquet", **job_kwargs
    )
    second_run = charts.merge_origins(spark, **job_kwargs)
    assert first_run.totals["changed_rows"] > 0 == second_run.totals["changed_rows"]
    assert rows_of(second_run.rows.drop("changed")) == rows_of(
        first_run.rows.drop("changed")
    )


def test_weekly_load_quarantines_invalid_rows_and_is_idempotent(
    spark, text_file, output
):
    csv_path = text_file(
        "weekly.csv",
        "date,rank,song,artist,last-week,weeks-on-board",
        *["2021-11-06,1,Up,Bo,1,3"] * 3,
        "2021-11-06,1,Corrected,Bo,,",
        ",2,Undated,Bo,1,3",
        "2021-11-06,101,Low,Bo,1,3",
        '2021-11-06,3," ",Bo,1,3',
        "2021-11-06,four,Typo,Bo,1,3",
    )
    for _ in range(2):
        result = charts.load_weekly_charts(
            spark, deliveries=csv_path, output=output, market="Peru"
        )
    loaded_df = read_table(spark, f"{output}/weekly_chart", schemas.WEEKLY_CHART)
    assert_rows_equal(
        loaded_df.select("market", "song", "weeks_on_board"),
        [("Peru", "Up", 3), ("Peru", "Corrected", None)],
    )
    assert_rows_equal(
        spark.read.parquet(result.outputs["quarantine"]).select(
            "song", "verdict", "row_count"
        ),
        [
            ("Up", "repeat", 2),
            ("Undated", "no_date", 1),
            ("Low", "bad_rank", 1),
            (" ", "no_name", 1),
            ("Typo", "malformed", 1),
        ],
    )
    assert result.totals == {"loaded": 2, "rejected": 6}


def test_quarantine_write_prunes_loaded_partition(
    spark, edge_tables, output, written_plans
):
    charts.load_weekly_charts(
        spark, deliveries=f"{edge_tables}/weekly_chart.parquet", output=output
    )
    *_, chart_plan, quarantine_plan = written_plans
    assert re.search(r"PartitionFilters: .*, loaded#", chart_plan)
    assert re.search(r"PartitionFilters: .*, NOT loaded#", quarantine_plan)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


# The chart rows are synthetic test data.
@pytest.mark.parametrize(
    ("lines", "counts", "totals"),
    [
        ([], [], (0, 0)),
        (
            [",2021-11-06,1,Up,Bo,", "7,2021-11-06,1,Up,Bo,"],
            [(None, "loaded", 1), (7, "loaded", 1)],
            (2, 0),
        ),
        (
            [",,,,,", ",,,,,", "7,2021-11-06,1,,Bo,"],
            [(None, "no_date", 2), (7, "no_name", 1)],
            (0, 3),
        ),
        (
            [",2021-11-06,1,Up,Bo,"] * 3,
            [(None, "loaded", 1), (None, "repeat", 2)],
            (1, 2),
        ),
    ],
)
def test_weekly_load_writes_both_tables_even_when_empty(
    spark, text_file, output, lines, counts, totals
):
    csv_path = text_file(
        "weekly.csv", "chart_id,date,rank,song,artist,weeks-on-board", *lines
    )
    result = charts.load_weekly_charts(spark, deliveries=csv_path, output=output)
    assert_rows_equal(result.rows, counts)
    assert (result.totals["loaded"], result.totals["rejected"]) == totals
    chart_df, quarantine_df = (
        spark.read.parquet(result.outputs[name])
        for name in ("weekly_chart", "quarantine")
    )
    assert (chart_df.columns, chart_df.count()) == (
        list(schemas.WEEKLY_CHART.columns),
        totals[0],
    )
    assert quarantine_df.columns == [
        *chart_df.columns,
        "malformed_line",
        "verdict",
        "row_count",
    ]
    assert_rows_equal(
        quarantine_df.select(result.rows.columns),
        [row for row in counts if row[1] != "loaded"],
    )


@pytest.mark.parametrize("open_ranks", [[3], [3, 30]])
def test_weekly_load_rejects_only_lines_with_unclosed_quotes(
    spark, text_file, output, open_ranks
):
    lines = [
        f"""2021-11-06,{rank},{'"' * (rank in open_ranks)}Heroes,Bo,1"""
        for rank in range(1, 51)
    ]
    csv_path = text_file("weekly.csv", "date,rank,song,artist,weeks-on-board", *lines)
    result = charts.load_weekly_charts(spark, deliveries=csv_path, output=output)
    assert result.totals == {
        "loaded": 50 - len(open_ranks),
        "rejected": len(open_ranks),
    }
    quarantined_rows = rows_of(
        spark.read.parquet(result.outputs["quarantine"]), "malformed_line"
    )
    assert quarantined_rows == [(lines[rank - 1],) for rank in open_ranks]


def test_pipeline_from_csv_catalogue_to_selected_clips(
    spark, logs, text_file, tmp_path, output
):
    catalogue_path = text_file(
        "songs.csv",
        "Titulo,Autor,Ano",
        "Solo,,",
        "Odd - Title,/A,1950",
        "Unheard,Of,",
        ",Bo,",
    )
    download_result = catalogue.download_catalogue(
        spark, catalogue=catalogue_path, output=output, **logs
    )
    assert download_result.totals == {"successes": 1, "failures": 3}
    assert column(download_result, "download_failures", "problem") == [
        "empty",
        "no_title",
        "not_found",
    ]

    file_names = [
        "temp_Solo.mp3",
        "temp_Solo.webm",
        "faixas_divididas/temp_Solo_parte_000.mp3",
    ]
    files = [
        Path(text_file(f"store/{Folder.TITLE_ONLY}/{name}")) for name in file_names
    ]
    store_dir = str(tmp_path / "store")
    report_path = f"{output}/download_report"
    first_run, second_run = (
        catalogue.clean_up_downloads(spark, store=store_dir, output=output)
        for _ in range(2)
    )
    assert first_run.totals == {"redundant": 1, "marked_rows": 1}
    assert column(first_run, "redundant_files", "file_name") == ["temp_Solo.webm"]
    assert rows_of(first_run.rows) == rows_of(second_run.rows)

    score_result = catalogue.score_matches(spark, report=report_path, output=output)
    assert column(score_result, "good_matches", "texto_buscado") == [
        "Odd - Title ",
        "Solo",
    ]
    selection_result = latents.select_clips(
        spark, report=report_path, store=store_dir, output=output
    )
    assert_rows_equal(
        selection_result.rows.select("old_name", "new_name"),
        [("temp_Solo_parte_000.mp3", "Solo_parte_000.mp3")],
    )
    assert all(file.exists() for file in files)


def test_report_is_not_rewritten_when_no_file_matches(
    spark, logs, text_file, tmp_path, output
):
    catalogue_path = text_file("songs.csv", "Titulo,Autor", "Solo,")
    catalogue.download_catalogue(spark, catalogue=catalogue_path, output=output, **logs)
    versions_before = versions.list_versions(spark, f"{output}/download_report")
    assert (
        catalogue.clean_up_downloads(spark, store=str(tmp_path), output=output).totals[
            "marked_rows"
        ]
        == 0
    )
    assert versions.list_versions(spark, f"{output}/download_report") == versions_before


def test_playlist_report_is_identical_for_parquet_and_csv_input(
    spark, edge_tables, logs, output
):
    playlists_path = f"{edge_tables}/playlists.parquet"
    list_result = catalogue.list_playlist_videos(
        spark, playlists=playlists_path, output=output
    )
    assert list(read_csv_rows(list_result.outputs["playlist_videos"])[0]) == [
        "url",
        "title",
        "playlist_url",
    ]
    parquet_result, csv_result = (
        catalogue.download_playlists(
            spark, videos=videos_path, fetches=logs["fetches"], output=output
        )
        for videos_path in (playlists_path, f"{output}/playlist_videos")
    )
    assert rows_of(parquet_result.rows) == rows_of(csv_result.rows)
    assert csv_result.totals == {"successes": 2, "failures": 5}
    assert set(column(csv_result, "playlist_failures", "status")) == {
        Status.BLANK_ENTRY,
        Status.DOWNLOAD_ERROR,
    }


def test_list_playlist_videos_writes_nothing_for_empty_input(
    spark, empty_tables, output
):
    catalogue.list_playlist_videos(
        spark, playlists=f"{empty_tables}/playlists.parquet", output=output
    )
    assert not Path(output).exists()


def test_list_chart_files_requires_exactly_one_source(spark, output):
    with pytest.raises(InputError, match="either"):
        charts.list_chart_files(spark, output=output)


def test_cli_runs_job_with_arguments(spark, edge_tables, output, capsys):
    chart_path = f"{edge_tables}/yearly_chart.parquet"
    genres_json = '{"Zimbabwe": ["rap"], "Rio": []}'
    assert (
        cli.main(
            [
                "report-influence",
                "--chart",
                chart_path,
                "--output",
                output,
                "--genres",
                genres_json,
            ]
        )
        == 0
    )
    counts_dir = Path(
        json.loads(capsys.readouterr().out)["outputs"]["influence_counts"]
    )
    assert {partition.name for partition in counts_dir.glob("grain=*")} == {
        "grain=yearly",
        "grain=decade",
        "grain=overall",
    }
    assert_rows_equal(
        spark.read.parquet(str(counts_dir / "grain=decade")).drop("market"),
        [
            ("Zimbabwe", "rap", "1970s", 1),
            ("Zimbabwe", "all", "1970s", 1),
            ("Rio", "all", "2010s", 1),
        ],
    )


def test_cli_runs_named_query(spark, edge_tables, capsys):
    assert (
        cli.main(
            ["run-query", "--name", "author_status_counts", "--data-dir", edge_tables]
        )
        == 0
    )
    assert "Busca completa" in capsys.readouterr().out


def test_cli_prints_one_line_error_for_missing_input(spark, output, capsys):
    assert (
        cli.main(
            ["score-matches", "--report", f"{output}/absent.csv", "--output", output]
        )
        == 1
    )
    assert capsys.readouterr().err.startswith(
        "error: The download_report input is missing"
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out
