"""Tests for CSV I/O, versioned tables, folders and scratch storage. Malformed inputs are synthetic."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from tests.builders import read_csv_rows
from tests.comparison import assert_rows_equal, rows_of
from trackyard.errors import InputError
from trackyard.jobs.catalogue import score_matches
from trackyard.jobs.outputs import JobOutput
from trackyard.sources import csv_files, locations, schemas, versions
from trackyard.sources.csv_files import read_csv
from trackyard.sources.folders import list_folders, with_contents, write_files
from trackyard.sources.scratch import (
    SCRATCH_DIR_ENV_VAR,
    materialize,
    scratch_path,
    scratch_scope,
)
from trackyard.sources.tables import read_table


@pytest.mark.parametrize(
    "breaks", [["\n", "\r\n"], []], ids=["fields span lines", "one row per line"]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, output, breaks):
    rng = random.Random(1)
    tokens = [
        *"\",\\\r \t#'\0\ufeff\u00a0\u2028é😀",
        *breaks,
        "None",
        "NA",
        "null",
        "1999",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=4)) for _ in range(2000)),
    ]
    rows = [
        (row_id, text, rng.choice(texts[:30]), text)
        for row_id, text in enumerate(texts)
    ]
    out = JobOutput(spark, output)
    assert_rows_equal(
        out.save_csv("songs", spark.createDataFrame(rows, schemas.SONG_CATALOGUE.ddl)),
        rows,
    )
    assert_rows_equal(
        read_table(spark, out.location("songs"), schemas.SONG_CATALOGUE), rows
    )
    titles_by_id = {
        int(row["row_id"]): row["titulo"] for row in read_csv_rows(out.outputs["songs"])
    }
    assert titles_by_id == {row_id: text or "" for row_id, text in enumerate(texts)}


@pytest.mark.parametrize(
    "names", [[], [""], [" ", "a"], ["#a", "filename"], ["a\nb", "\t"]]
)
def test_single_column_csv_preserves_all_rows(spark, output, names):
    rows = [(name,) for name in names]
    JobOutput(spark, output).save_csv(
        "names", spark.createDataFrame(rows, schemas.FILE_LIST.ddl)
    )
    assert_rows_equal(read_table(spark, f"{output}/names", schemas.FILE_LIST), rows)


def test_saved_csv_with_multiline_fields_is_splittable_and_skips_inspection(
    spark, settings, output, monkeypatch
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    rows = [
        (
            n,
            f'line\n{n},"looks,like",a,row\n' if n % 500 == 0 else f"song {n}",
            "Bo",
            None,
        )
        for n in range(2000)
    ]
    out = JobOutput(spark, output)
    saved = out.save_csv(
        "songs", spark.createDataFrame(rows, schemas.SONG_CATALOGUE.ddl).coalesce(1)
    )
    monkeypatch.setattr(csv_files, "_inspect", None)
    for songs in (
        saved,
        read_table(spark, out.location("songs"), schemas.SONG_CATALOGUE),
    ):
        assert songs.rdd.getNumPartitions() > 8
        assert_rows_equal(songs, rows)
    (multiline,) = Path(out.outputs["songs"]).glob("multiline-*.csv")
    assert (
        multiline.read_text().count("line\n") == 4
        and "song " not in multiline.read_text()
    )
    assert [path.name for path in Path(out.location("songs")).iterdir()] == [
        Path(out.outputs["songs"]).name
    ]


def test_saved_csv_is_inspected_after_manual_edit(spark, tmp_path, output):
    out = JobOutput(spark, output)
    out.save_csv(
        "songs",
        spark.createDataFrame([(1, "a", "b", None)], schemas.SONG_CATALOGUE.ddl),
    )
    copy_dir = shutil.copytree(
        out.outputs["songs"], tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    (file,) = copy_dir.glob("*.csv")
    file.write_bytes(b'autor,titulo,row_id\r\n"two\nlines",a,1\r\n')
    assert_rows_equal(
        read_table(spark, str(copy_dir), schemas.SONG_CATALOGUE),
        [(1, "a", "two\nlines", None)],
    )


def test_large_csv_is_split_into_multiple_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "songs.csv").write_text(
        "Titulo,Autor\n" + "".join(f'"{n}","a ""b"""\n' for n in range(2000))
    )
    songs = read_table(spark, str(tmp_path), schemas.SONG_CATALOGUE)
    assert songs.rdd.getNumPartitions() > 4
    assert [row.titulo for row in sorted(songs.collect())] == [
        str(n) for n in range(2000)
    ]


@pytest.mark.parametrize(
    ("ending", "blanks"),
    [("\r\n", [""]), ("\r\n", ["", " ", " "]), ("\n", ["", "\t", "\r"])],
)
def test_csv_with_blank_lines_remains_splittable(
    spark, settings, tmp_path, ending, blanks
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    lines = [
        "date,rank,song,artist,weeks-on-board",
        *(f"2021-11-06,{rank},Up,Bo,1" for rank in range(1000)),
    ]
    (tmp_path / "weekly.csv").write_bytes(
        ending.join([*lines[:500], *blanks, *lines[500:], ""]).encode()
    )
    df = read_csv(spark, str(tmp_path), schemas.WEEKLY_CHART, malformed_column="line")
    assert df.rdd.getNumPartitions() > 4
    expected = [
        *((rank, "Up", None) for rank in range(1000)),
        *((None, None, blank) for blank in blanks if blank),
    ]
    assert_rows_equal(df.select("chart_rank", "song", "line"), expected)


def test_csv_preserves_microsecond_precision(spark, output):
    rows = [(1, datetime(2025, 3, 9, 2, 30, 0, 1))]
    df = spark.createDataFrame(rows, "n int, at timestamp_ntz")
    assert_rows_equal(JobOutput(spark, output).save_csv("times", df), rows)


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "chart.csv"
    path.write_bytes(
        '\ufeff,Artist,Song,peak.rank,Year,Position\r\n0,Bo,"a,b",x,1960,1\r\n1,NA,None,y,,2\r\n'.encode()
    )
    assert_rows_equal(
        read_table(spark, str(path), schemas.YEARLY_CHART),
        [
            (1, None, None, 1960, 1, "a,b", "Bo", None, None),
            (2, None, None, None, 2, "None", "NA", None, None),
        ],
    )


def test_csv_layout_is_detected_per_file(spark, tmp_path):
    (tmp_path / "plain [1].csv").write_bytes(b'Titulo,Autor\n12" mix,b\n')
    (tmp_path / "50% windows.csv").write_bytes(b"Titulo,Autor\r\nc,d\r\n")
    (tmp_path / "swapped.csv").write_bytes(b"Ano,Autor,Titulo\n1950,f,e\n")
    (tmp_path / "spanning.csv").write_bytes(b'Titulo,Autor\n"g\nh",i\n')
    (tmp_path / "nothing.csv").write_bytes(b"")
    songs = read_table(spark, str(tmp_path), schemas.SONG_CATALOGUE)
    expected = [
        ('12" mix', "b", None),
        ("c", "d", None),
        ("e", "f", "1950"),
        ("g\nh", "i", None),
    ]
    assert_rows_equal(songs.drop("row_id"), expected)
    assert len({row.row_id for row in songs.collect()}) == 4


def test_custom_header_mapping_is_applied(spark, tmp_path, output):
    (tmp_path / "report.csv").write_text(
        "Wanted,Found,status\nSolo,Solo,Sucesso (Verificado)\n"
    )
    headers = {"Wanted": "texto_buscado", "found": "titulo_video_encontrado"}
    good_matches = score_matches(
        spark, report=str(tmp_path / "report.csv"), output=output, headers=headers
    ).rows
    assert rows_of(good_matches, "texto_buscado", "similaridade") == [("Solo", 100)]


def test_parquet_missing_required_columns_is_rejected(spark, edge_tables):
    with pytest.raises(InputError, match="lacks the column.* titulo, autor"):
        read_table(spark, f"{edge_tables}/yearly_chart.parquet", schemas.SONG_CATALOGUE)


def test_json_lines_are_read_with_the_declared_schema(spark, tmp_path):
    (tmp_path / "lists.json").write_text(
        '{"playlist_url": "p", "entries": [{"url": "u"}], "more": 1}\n'
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), schemas.PLAYLISTS), [("p", [("u", None)])]
    )


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("absent.csv", None, "is missing"),
        (
            "latin.csv",
            "Titulo,Autor\nSão,Zé\n".encode("latin-1"),
            "not encoded as UTF-8",
        ),
        ("blank.csv", b"", "has no header"),
        ("other.csv", b"Titulo,Ano\na,1\n", "lacks the column.* autor"),
        ("typed.csv", b"row_id,Titulo,Autor\nfirst,a,b\n", "typed.csv' is unreadable"),
        ("spaces.csv", b"Titulo,Autor\na,b\n \n", "spaces.csv' is unreadable"),
        (
            "quote.csv",
            b'Titulo,Autor\n"a,b\nc,d\n"e,f\n',
            "quote.csv' is unreadable: a quote is never closed",
        ),
        ("other.json", b'{"row_id": 1, "titulo": "a"}\n', "lacks the column.* autor"),
        ("text.parquet", b"this is no Parquet file", "text.parquet' is unreadable"),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, tmp_path, name, content, message
):
    if content is not None:
        (tmp_path / name).write_bytes(content)
    with pytest.raises(InputError, match=message):
        materialize(read_table(spark, str(tmp_path / name), schemas.SONG_CATALOGUE))


def test_failed_save_keeps_previous_version_until_next_successful_save(spark, output):
    def read_current_rows():
        return rows_of(
            spark.read.parquet(
                versions.resolve_current_location(spark, out.location("numbers"))
            )
        )

    out = JobOutput(spark, output)
    out.save_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        out.save_table(
            "numbers",
            spark.range(100).where(
                assert_true(col("id") < 90, "stopped midway").isNull()
            ),
        )
    uncommitted_dir = Path(out.location("numbers"), "version-00000002-ffffffff")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert read_current_rows() == [(0,), (1,)]
    out.save_table("numbers", spark.range(5, 6))
    assert read_current_rows() == [(5,)]


def test_table_without_committed_version_raises_input_error(spark, tmp_path):
    (tmp_path / "version-00000001-ffffffff").mkdir()
    with pytest.raises(InputError, match="no finished version"):
        read_table(spark, str(tmp_path), schemas.SONG_CATALOGUE)


def test_files_with_arbitrary_names_round_trip_within_target_folder(spark, tmp_path):
    safe_names = [".hidden", "_under", "a:b 50%.txt", "line\nbreak", "[x]*.gz"]
    edge_names = [
        "../escape.txt",
        ".._escape.txt",
        "..",
        "",
        "é" * 200 + "a.npy",
        "é" * 200 + "b.npy",
    ]
    rows = [(name, name.encode()) for name in safe_names + edge_names]
    folder = str(tmp_path / "my files")
    assert write_files(
        spark.createDataFrame(rows, "file_name string, content binary"), folder
    ) == len(rows)
    actual = dict(
        rows_of(
            with_contents(list_folders(spark, folder), folder, "content"),
            "content",
            "file_name",
        )
    )
    assert actual.keys() == {content for _, content in rows}
    assert [actual[name.encode()] for name in safe_names] == safe_names
    assert [path.name for path in tmp_path.iterdir()] == ["my files"]


def test_large_folder_listing_is_distributed_across_partitions(spark, tmp_path):
    for i in range(3000):
        (tmp_path / f"temp_{i}.mp3").write_bytes(b"x" * (i % 7))
    (tmp_path / "inner").mkdir()
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    listing = (
        list_folders(spark, str(tmp_path), ["", "absent"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    expected = [
        (path.name, path.is_dir(), path.stat().st_size)
        for path in tmp_path.iterdir()
        if path.exists()
    ]
    assert_rows_equal(
        listing[["file_name", "is_dir", "size_bytes"]].values.tolist(), expected
    )
    assert listing.task.value_counts().max() < len(expected) / 5


def test_unreadable_file_does_not_fail_other_reads(spark, tmp_path):
    (tmp_path / "fine").write_bytes(b"1")
    (tmp_path / os.fsdecode(b"S\xe3o")).write_bytes(b"2")
    files = with_contents(list_folders(spark, str(tmp_path)), str(tmp_path), "content")
    assert_rows_equal(
        files.select("file_name", "content"), [("fine", b"1"), ("S\ufffdo", b"")]
    )


def test_failed_file_write_leaves_no_partial_file(spark, tmp_path):
    chunks = spark.createDataFrame(
        [("a", 1, b"start"), ("a", 2, None)], "file_name string, n int, content binary"
    )
    with pytest.raises(PythonException):
        write_files(chunks, str(tmp_path), order_by="n")
    assert list(tmp_path.iterdir()) == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert locations.exists(spark, file)
    assert not locations.exists(spark, file) and outer_df.count() == 3


def session_without_checkpoint_folder(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master",
    ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"],
)
def test_cluster_requires_shared_checkpoint_dir(master, tmp_path, monkeypatch):
    monkeypatch.setenv(SCRATCH_DIR_ENV_VAR, str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session_without_checkpoint_folder(master), "table")


def test_local_mode_uses_only_configured_scratch_dir(tmp_path, monkeypatch):
    session = session_without_checkpoint_folder("local[2]")
    monkeypatch.setenv(SCRATCH_DIR_ENV_VAR, str(tmp_path))
    assert scratch_path(session, "table").startswith(str(tmp_path))
    monkeypatch.delenv(SCRATCH_DIR_ENV_VAR)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "table")
