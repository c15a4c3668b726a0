"""Test atomic, exactly-once file writes and manifest-based recovery using simulated failures."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, rows_of
from trackyard.sources import managed_folder
from trackyard.sources.managed_folder import ManagedFolder
from trackyard.sources.named_files import StagingWriter
from trackyard.sources.tables import from_records


def pieces(spark, *rows):
    return from_records(spark, rows, "file_name string, page int, content string")


def read_folder_contents(folder: str) -> dict:
    return {
        path.name: path.read_text()
        for path in Path(folder).iterdir()
        if path.name != "_manifest"
    }


def batch(**files):
    return pa.record_batch({"file_name": list(files), "content": list(files.values())})


def test_only_committed_task_attempt_is_published(spark, output):
    def failing_batches():
        yield batch(a=b"first try", b=b"half")
        raise ConnectionError("the executor is lost")

    writer = StagingWriter(f"file:{output}/_manifest/entry-00000001-added_0")
    with pytest.raises(ConnectionError):
        writer.write(failing_batches())
    retry_message = writer.write(
        iter([batch(a=b"second try", b=b"half"), batch(b=b" and whole")])
    )
    writer.write(iter([batch(a=b"speculative", b=b"speculative")]))
    assert read_folder_contents(output) == {}
    writer.commit([retry_message, writer.write(iter([]))])

    assert_rows_equal(ManagedFolder(spark, output).files(), [("a", 10), ("b", 14)])
    assert read_folder_contents(output) == {"a": "second try", "b": "half and whole"}


def test_failed_job_discards_output_of_completed_tasks(spark, output, many_partitions):
    rows = [(f"{i}.txt", page, f"{page};") for i in range(40) for page in (2, 1)]
    with pytest.raises(Exception, match="bytes-like"):
        ManagedFolder(spark, output).add(
            pieces(spark, *rows, ("7.txt", 3, None)), order_by="page"
        )
    assert read_folder_contents(output) == {} and not list(Path(output).rglob("*.txt"))
    assert ManagedFolder(spark, output).add(pieces(spark, *rows), order_by="page") == 40
    assert read_folder_contents(output) == {f"{i}.txt": "1;2;" for i in range(40)}
    assert not list(Path(output).rglob("_staged"))


def test_restart_completes_interrupted_publish_without_directory_listing(
    spark, output, monkeypatch
):
    def move_one_file_then_fail(*_):
        next(Path(output).rglob("a.txt")).rename(Path(output, "a.txt"))
        raise ConnectionError("stopped while moving")

    monkeypatch.setattr(managed_folder, "list_folders", None)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(managed_folder, "publish_files", move_one_file_then_fail)
        ManagedFolder(spark, output).add(
            pieces(spark, ("a.txt", 1, "A"), ("b.txt", 1, "B"))
        )

    folder = ManagedFolder(spark, output)
    requested_df = pieces(spark, ("b.txt", 1, "again"), ("c.txt", 1, "C"))
    assert rows_of(folder.lacking(requested_df, col("file_name"))) == [
        ("c.txt", 1, "C")
    ]
    assert folder.add(requested_df) == 1 and read_folder_contents(output) == {
        "a.txt": "A",
        "b.txt": "B",
        "c.txt": "C",
    }

    compacted_df = ManagedFolder(spark, output, max_entries=1).files()
    assert_rows_equal(compacted_df, [("a.txt", 1), ("b.txt", 1), ("c.txt", 1)])
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1


def test_manifest_picks_up_external_changes_on_first_use_and_rescan(spark, tmp_path):
    folder = tmp_path / "50% [old] reports"
    folder.mkdir()
    (folder / "old.txt").write_text("by hand")
    requested_df = pieces(
        spark,
        *(
            (name, 1, name)
            for name in ["old.txt", "_manifest", "a/b", ".hidden", "line\nbreak"]
        ),
    )
    assert ManagedFolder(spark, str(folder)).add(requested_df) == 4
    contents = read_folder_contents(folder)
    assert sorted(contents.values()) == [
        ".hidden",
        "_manifest",
        "a/b",
        "by hand",
        "line\nbreak",
    ]

    (folder / ".hidden").unlink()
    assert ManagedFolder(spark, str(folder)).add(requested_df) == 0
    assert (
        ManagedFolder(spark, str(folder), rescan=True).add(requested_df) == 1
        and read_folder_contents(folder) == contents
    )
