"""Small test corpora. All texts are synthetic, including the toxic and low-quality examples."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_STEMS = [
    "".join(syllables)
    for syllables in itertools.product(
        "ba do fi gu ke la mé no pu ri sa tü vo wa".split(), repeat=3
    )
]
_COMMON_WORDS = "the of and to in is that with for a".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É é\u00a0ß İ\u2003x\x85y \U0001f600 \0 end",
    "a a a a a a\na a a a a a\n\n \na a a a a a",
    "x" * 70_000,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)
    sampled_words = [
        rng.choice(_COMMON_WORDS if rng.random() < 0.3 else _STEMS)
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(sentence).capitalize() + "."
        for sentence in itertools.batched(sampled_words, 17)
    )


def junk(seed: int) -> str:
    """Generate low-quality text: symbol noise, all caps, repeated words or a keyword list."""
    words = prose(seed).split()
    variants = [
        " ".join(word + "#*$%&"[len(word) % 5] * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(30)),
        " | ".join(word for word in words if len(word) > 4),
    ]
    return variants[seed % len(variants)]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's list index as its ``doc_id``."""
    return create_docs_with_ids(spark, list(enumerate(texts)))


def create_docs_with_ids(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def create_edge_case_docs(spark: SparkSession, *conflicting_cols: str) -> DataFrame:
    """Create documents with edge-case texts, a duplicate row, a duplicate ID, null IDs and collision-prone columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, prose(1))] * 2,
        (20, prose(2)),
        (None, prose(3)),
        (None, None),
    ]
    extra_cols = {
        name: lit("mine")
        for name in ("_0", "row", "words", "odd.name", *conflicting_cols)
    }
    return create_docs_with_ids(spark, rows).withColumns(extra_cols)


def assert_rows_preserved(result_df: DataFrame, docs: DataFrame) -> None:
    """Assert that each ``create_edge_case_docs`` row appears once in the result, with passthrough columns intact."""
    columns = ["doc_id", "text", "_0", "row", "words", "`odd.name`"]
    assert sorted(map(repr, result_df.select(columns).collect())) == sorted(
        map(repr, docs.select(columns).collect())
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
