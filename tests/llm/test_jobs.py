"""Test the corpus jobs through the CLI, feeding each job the output of upstream jobs."""

import json
from pathlib import Path

import pytest

from tests.llm.corpus import documents, create_docs_with_ids, prose
from trackyard import cli
from trackyard.llm.jobs import JOBS
from trackyard.llm.training_order import read_layout


@pytest.fixture
def run(spark, output, capsys):
    def run_job(job, **options):
        pairs = (
            (f"--{name.replace('_', '-')}", str(value))
            for name, value in (options | {"output": output}).items()
        )
        assert cli.main([job, *(arg for pair in pairs for arg in pair)], JOBS) == 0
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.fixture
def saved(tmp_path):
    def write_table(name, df):
        df.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


def test_raw_documents_to_token_shards_end_to_end(spark, run, saved, output):
    raw_path = saved("raw", documents(spark, [prose(1), prose(1), prose(2), prose(3)]))
    benchmark_path = saved(
        "items",
        create_docs_with_ids(spark, [("q1", prose(3))], "item_id string, text string"),
    )
    assert run("apply-quality-rules", documents=raw_path)["totals"] == {"kept": 4}
    assert run("drop-near-duplicates", documents=raw_path)["totals"] == {"kept": 3}
    assert run(
        "decontaminate",
        documents=f"{output}/distinct_documents",
        benchmark=benchmark_path,
    )["totals"] == {"kept": 2}

    clean_path = f"{output}/decontaminated_documents"
    assert run("learn-language", documents=clean_path)["totals"] == {"tokens": 242}
    scores_path = run(
        "rate-fluency", documents=raw_path, model=f"{output}/language_model"
    )["outputs"]["fluency_scores"]
    assert (
        spark.read.parquet(scores_path).orderBy("perplexity").collect()[-1].doc_id == 3
    )
    shards_path = run("write-token-shards", documents=clean_path, sequence_tokens=32)[
        "outputs"
    ]["token_shards"]
    assert (
        read_layout(f"file:{shards_path}").tokens
        == run("encode-documents", documents=clean_path)["totals"]["tokens"] + 2
    )


def test_manifest_verification_reports_rows_removed_by_deduplication(
    spark, run, saved, output
):
    raw_path = saved(
        "raw",
        documents(spark, [prose(1), prose(1) + " More.", None]).selectExpr(
            "*", "'en' AS lang"
        ),
    )
    assert (
        len(
            run("record-manifest", documents=raw_path, columns="doc_id text")["totals"][
                "root"
            ]
        )
        == 64
    )
    assert run("drop-similar-documents", documents=raw_path)["totals"] == {"kept": 2}
    deduplicated_path = f"{output}/dissimilar_documents"
    report = run(
        "verify-documents", documents=deduplicated_path, manifest=f"{output}/manifest"
    )
    assert report["totals"] == {"absent": 1, "changed": 0, "unrecorded": 0}
    assert spark.read.parquet(report["outputs"]["absent_documents"]).first().doc_id == 1
    assert (
        run("align-tokenizers", documents=deduplicated_path)["totals"]["unaligned"] == 1
    )


def test_resharding_updates_existing_shard_map(spark, run, saved):
    raw_path = saved(
        "raw", spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    run("shard-documents", documents=raw_path, shards=3)
    report = run("shard-documents", documents=raw_path, shards=4)
    assert len(list(Path(report["outputs"]["shards"]).glob("shard=*"))) == 4
    assert 0 < report["totals"]["moved_slots"] < 2048


def test_supervised_jobs_handle_empty_labels(spark, run, saved):
    raw_path = saved("raw", documents(spark, ["<p>a"]).selectExpr("*", "text AS html"))
    labels_path = saved(
        "labels",
        create_docs_with_ids(
            spark, [], "doc_id bigint, mark int, html string, main_text string"
        ),
    )
    for job in ("rate-toxicity", "rate-quality"):
        assert run(job, documents=raw_path, labels=labels_path, label="mark")[
            "totals"
        ] == {"mean_score": 0.5}
    assert run("extract-text", pages=raw_path, labelled=labels_path)["totals"] == {
        "without_text": 0
    }


def test_rejects_table_missing_required_columns(spark, saved, output, capsys):
    assert (
        cli.main(
            [
                "learn-language",
                "--documents",
                saved("ids", spark.range(1)),
                "--output",
                output,
            ],
            JOBS,
        )
        == 1
    )
    assert "lacks the column(s) doc_id, text" in capsys.readouterr().err
