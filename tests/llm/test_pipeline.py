"""Test that each pipeline stage removes exactly the bad data seeded for that stage."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import rows_of
from tests.llm.corpus import (
    create_edge_case_docs,
    documents,
    create_docs_with_ids,
    junk,
    prose,
)
from trackyard.llm.batches import SLICE_BYTES
from trackyard.llm.tokens import default_tokenizer_file

CLEAN = range(120)
TOXIC = range(120, 180)
JUNK = range(180, 196)
COPY = 196
LEAK = 197
PASSAGE = prose(900, 25)
STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def with_metadata_columns(docs):
    return docs.withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("s"),
            "n_chars": length("text"),
        }
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    toxic_texts = [f"Grumpf! {prose(doc_id)} You grumpf." for doc_id in TOXIC]
    texts = [
        *map(prose, CLEAN),
        *toxic_texts,
        *map(junk, JUNK),
        prose(5) + " ",
        f"{prose(LEAK)} {PASSAGE}",
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(LEAK)]
    tables = {
        "documents": with_metadata_columns(documents(spark, texts)),
        "labels": create_docs_with_ids(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_docs_with_ids(
            spark, [(1, PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_only_clean_text_is_encoded(spark, data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    packed_ids = dict(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "packed_ids").collect()
    )
    assert sorted(
        path.name.split("-")[0]
        for path in set(checkpoint_dir.glob("*/*")) - paths_before
    ) == ["lexicon", "step"]
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    texts = {
        doc_id: decode(np.frombuffer(ids, "<u4").tolist())
        for doc_id, ids in packed_ids.items()
    }
    assert texts == {doc_id: prose(doc_id) for doc_id in CLEAN} | {
        LEAK: f"{prose(LEAK)} \n."
    }


def test_empty_corpus_produces_no_tokens(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{data_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"), list(zip(STAGES, [[0], [0, 1], [0], [0, 1], [0, 1]]))
)
def test_stage_does_not_truncate_text_larger_than_slice(spark, data_dir, name, kept):
    long_text = prose(7, 380_000)
    docs = with_metadata_columns(
        documents(spark, [long_text, f"{long_text} Grumpf! You grumpf. {PASSAGE}"])
    )
    rows = sorted(STAGES[name](spark, docs, data_dir).collect())
    assert (
        len(long_text.encode()) > SLICE_BYTES and [row.doc_id for row in rows] == kept
    )
    assert (
        name != "benchmark_decontamination"
        or rows[1].text == f"{long_text} Grumpf! You grumpf. \n."
    )
    assert (
        name != "bpe_encoding"
        or rows[0].decoded_sha256 == hashlib.sha256(long_text.encode()).hexdigest()
    )


def test_decontamination_recomputes_n_chars_only_for_modified_text(spark, data_dir):
    docs = with_metadata_columns(
        documents(spark, [f"Before {PASSAGE}", "whole"])
    ).withColumn("n_chars", lit(-1))
    cleaned = STAGES["benchmark_decontamination"](spark, docs, data_dir)
    assert rows_of(cleaned, "text", "n_chars") == [("Before \n.", 9), ("whole", -1)]


@pytest.mark.parametrize(("name", "kept"), list(zip(STAGES, [13, 4, 9, 13, 13])))
def test_stage_handles_edge_case_rows_and_empty_tables(spark, data_dir, name, kept):
    docs = with_metadata_columns(
        create_edge_case_docs(
            spark, "score", "kept", "identity", "text_before", "packed_ids"
        )
    )
    result = STAGES[name](spark, docs, data_dir)
    assert result.count() == kept and (
        name == "bpe_encoding" or result.columns == corpus_pipeline.COLUMNS
    )
    assert STAGES[name](spark, docs.limit(0), data_dir).isEmpty()
