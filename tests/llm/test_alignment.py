"""Test the partitioned merge against a byte-level reference, and full alignments against both tokenizer libraries."""

import hashlib
import itertools
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    create_edge_case_docs,
    documents,
    create_docs_with_ids,
    prose,
)
from trackyard.llm import queries
from trackyard.llm.alignment import (
    OUTPUT_TYPES,
    align_tokens,
    count_links,
    load_tokenizer_pair,
    score_links,
)
from trackyard.llm.pieces import PieceEncoder
from trackyard.llm.structures.merge_path import overlaps, split_diagonals

TRICKY_TEXTS = [
    " ",
    "a  b   c" + " " * 40,
    "<|endoftext|> <s></s><unk> <0x41>",
    "a piece\u2581mark cannot be spelt",
    "It's 12345.67° 日本語 \U0001f9ec\U0001f600 \ufb01 \ufffd\r\n\tdef f(x):\n        return x",
]


@pytest.fixture(scope="module")
def piece_model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def piece_encoder(piece_model):
    return PieceEncoder(piece_model.serialized_model_proto())


@pytest.fixture(scope="module")
def plain_tokens(piece_model):
    """Return a reference encoder that maps a text to (token ID, end offset) pairs for each tokenizer."""
    byte_model = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    byte_model.encode_special_tokens = True

    def piece_length(token: int) -> int:
        return (
            1
            if piece_model.is_byte(token)
            else len(piece_model.id_to_piece(token).replace("\u2581", " ").encode())
        )

    def encode(text):
        if not text or "\u2581" in text:
            return [], []
        a = byte_model.encode(" " + text, add_special_tokens=False)
        b = piece_model.encode(text)
        ends = itertools.accumulate(map(len, a.tokens)), itertools.accumulate(
            map(piece_length, b)
        )
        return list(zip(a.ids, ends[0])), list(zip(b, ends[1]))

    return encode


def reference_overlaps(a_ends: list[int], b_ends: list[int]) -> list[tuple]:
    """Compute (A token index, B token index, overlap length, group index) tuples byte by byte."""
    shared = sorted(set(a_ends) & set(b_ends))
    indices = (
        np.searchsorted(ends, range(max(shared, default=0)), "right").tolist()
        for ends in (a_ends, b_ends, shared)
    )
    return [
        (a, b, length, group)
        for (a, b, group), length in Counter(zip(*indices)).items()
    ]


def reference_groups(
    a_tokens: list[tuple], b_tokens: list[tuple]
) -> list[tuple[list, list]]:
    boundaries = sorted({end for _, end in a_tokens} & {end for _, end in b_tokens})
    groups = [([], []) for _ in boundaries]
    for side, tokens in enumerate((a_tokens, b_tokens)):
        for (token, _), group in zip(
            tokens, np.searchsorted(boundaries, [end for _, end in tokens])
        ):
            groups[group][side].append(token)
    return groups


@settings(deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 20))
def test_overlaps_match_reference_for_any_partition_size(
    a_offsets, b_offsets, piece_steps
):
    a_ends, b_ends = (
        np.array([*sorted(offsets), 61], np.int32) for offsets in (a_offsets, b_offsets)
    )
    assert list(zip(*overlaps(a_ends, b_ends, piece_steps))) == reference_overlaps(
        a_ends, b_ends
    )
    merged = sorted([*((end, "a") for end in a_ends), *((end, "b") for end in b_ends)])
    expected_splits = [0, *itertools.accumulate(side == "a" for _, side in merged)]
    assert (
        split_diagonals(a_ends, b_ends, np.arange(len(merged) + 1)).tolist()
        == expected_splits
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(" \n.,'=-theéя1")
        | st.text(st.characters(codec="utf-8", exclude_characters="\u2581"))
    )
)
def test_chunked_encoding_matches_full_text_encoding(piece_model, piece_encoder, texts):
    prefixed_texts = pa.array([text and " " + text for text in texts], pa.string())
    assert piece_encoder.encode(prefixed_texts).to_pylist() == [
        piece_model.encode(text) for text in texts
    ]


def test_token_alignment_matches_reference(spark, small_tables, tmp_path, plain_tokens):
    sample_texts = [
        row.text
        for row in spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        *sample_texts,
        prose(1, 50_000),
        *TRICKY_TEXTS,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = [plain_tokens(text) for text in texts]
    groups = [reference_groups(*sides) for sides in tokens]
    links = [[(a[-1], b[-1]) for a, b in doc_groups] for doc_groups in groups]
    counts = Counter(itertools.chain.from_iterable(links))
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    def build_expected_row(doc_id):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group)
            for group in groups[doc_id]
        )
        sizes = map(len, (*tokens[doc_id], groups[doc_id], links[doc_id]))
        num_best_links = sum(
            counts[link] == max_counts[link[1]] for link in links[doc_id]
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        return (
            doc_id,
            *sizes,
            num_best_links,
            sum(map(counts.get, links[doc_id])),
            digest,
        )

    assert_rows_equal(
        queries.token_alignment(spark, str(tmp_path)),
        list(map(build_expected_row, range(len(texts)))),
    )


def test_edge_case_rows_are_preserved_with_correct_overlaps(spark, plain_tokens):
    docs = create_edge_case_docs(spark, "links", "A_IDS", "overlaps")
    aligned_df = align_tokens(
        docs, load_tokenizer_pair(spark), outputs=list(OUTPUT_TYPES), piece_steps=3
    )
    assert_rows_preserved(aligned_df, docs)
    for row in aligned_df.collect():
        ends = ([end for _, end in side] for side in plain_tokens(row.text))
        assert list(map(tuple, row.overlaps)) == [
            overlap[:3] for overlap in reference_overlaps(*ends)
        ]


def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark):
    def create_links_df(*rows):
        packed_rows = [
            (doc_id, row and [a << 32 | b for a, b in row])
            for doc_id, row in enumerate(rows)
        ]
        return create_docs_with_ids(
            spark, packed_rows, "doc_id bigint, links array<bigint>"
        )

    counts_df = count_links(
        create_links_df([(1, 7), (2, 7), (3, 7)], [(1, 7), (2, 7), (1, 8)], None)
    )
    assert_rows_equal(
        counts_df, [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (1, 8, 1, True)]
    )
    scored_df = score_links(
        create_links_df([(1, 7), (2, 7), (3, 7), (9, 9)], [], None),
        counts_df,
        ["doc_id"],
    )
    assert_rows_equal(scored_df, [(0, 2, 5), (1, 0, 0), (2, 0, 0)])


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no tokens"])
def test_token_alignment_handles_corpus_without_links(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.token_alignment(spark, str(tmp_path)),
        [(n, *[0] * 6, "") for n in range(len(texts))],
    )
