"""Corpus pipeline: toxicity and quality filtering, near-deduplication, benchmark decontamination and tokenization.

Each stage takes the session, the previous stage's output and the data directory, from which it reads only training
or reference data. All stages but the last return the ``documents`` columns and ignore any extra input columns,
regardless of name. Every stage returns empty output for empty input and processes texts without truncation.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from trackyard.llm import quality_rules, tokens
from trackyard.llm.decontamination import remove_contamination
from trackyard.llm.queries import (
    TOXICITY_THRESHOLD,
    load_corpus_table,
    token_digests,
    toxicity_model,
)
from trackyard.llm.simhash import drop_near_duplicates
from trackyard.llm.toxicity import score_toxicity
from trackyard.sources.scratch import materialize, materialize_steps

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null text is scored as empty; duplicates score the same."""
    scored_df = score_toxicity(docs, toxicity_model(spark, sf_dir), COLUMNS)
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select(COLUMNS)


def without_poor_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality rules, with rule weights fitted on ``docs``.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    stats_df = materialize(quality_rules.measure_texts(docs.select(COLUMNS)))
    return (
        quality_rules.judge_quality(stats_df, quality_rules.fit_label_model(stats_df))
        .filter("kept")
        .select(COLUMNS)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group.

    Duplicate rows are reduced to one row, as are texts with no words.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and recompute ``n_chars`` for the modified texts.

    All other rows, including nulls and duplicates, pass through unchanged.
    """
    hashed_df = docs.select(*COLUMNS, xxhash64("text").alias("text_before"))
    cleaned_df = remove_contamination(
        hashed_df, load_corpus_table(spark, sf_dir, "benchmark")
    )
    n_chars = when(xxhash64("text") == col("text_before"), col("n_chars")).otherwise(
        length("text")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into packed 32-bit IDs, with digests of the IDs and decoded text. Null text has no tokens."""
    encoded_df = tokens.round_trip(
        docs, tokens.compile_tokenizer(docs), ["doc_id", "lang", "source"]
    )
    return encoded_df.select("doc_id", *token_digests(), "packed_ids", "lang", "source")


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_poor_quality),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_passages),
    ("bpe_encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    steps = (
        functools.partial(stage, spark, sf_dir=sf_dir) for _, stage in PIPELINE_STAGES
    )
    return materialize_steps(load_corpus_table(spark, sf_dir, "documents"), steps)
