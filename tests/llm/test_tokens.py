"""Test encoding against the tokenizers library, and verify token shards by reading them back."""

import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    create_edge_case_docs,
    documents,
    create_docs_with_ids,
    prose,
)
from trackyard.errors import InputError
from trackyard.llm import queries, tokens
from trackyard.llm.arrays import get_bytes_and_offsets
from trackyard.llm.byte_pairs import read_vocabulary, decode_token_ids
from trackyard.llm.structures.transducer import Transducer
from trackyard.llm.training_order import (
    feistel,
    read_layout,
    read_sequences,
    write_training_order,
)

END_OF_TEXT = 50256
PIECES = [
    *"astdmlrve' \n\t1!<",
    "'s",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "the",
    " the",
    "=" * 40,
]
PIECES += [
    "é",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "٣",
    "²",
    "字",
    "\U0001f600",
    "\u0301",
]
TEXTS = st.lists(
    st.sampled_from(PIECES) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.default_tokenizer_file())


@pytest.fixture(scope="module")
def tokenizer(spark):
    return tokens.compile_tokenizer(
        documents(spark, [*map(prose, range(20)), "the sat a't 1!"]), lexicon_words=300
    )


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizer.open()


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def transduce_words(transducer, words):
    content, offsets = get_bytes_and_offsets(pa.array(words, pa.binary()))
    ids = np.zeros(len(content), np.int32)
    counts = transducer.translate(content, offsets, ids)
    return [tuple(ids[start : start + count]) for start, count in zip(offsets, counts)]


def test_transducer_shares_suffixes_and_rejects_unknown_words():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": (), b"s": (7,), b"ed": (8,)}
    entries = {
        stem + suffix: (stems[stem], *suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    transducer = Transducer.compile(entries.items())
    unknown_words = [b"w", b"walke", b"talkeds", b"calk"]
    assert transduce_words(transducer, [*unknown_words, *entries]) == [()] * 4 + list(
        entries.values()
    )
    assert len({transducer.start, *transducer.targets}) == 8


def test_partial_match_does_not_corrupt_adjacent_word_output():
    transducer = Transducer.compile(
        [(b"abcdef", (1, 2, 3, 4, 5, 6)), (b"ax", (8,)), (b"z", (9,))]
    )
    assert transduce_words(transducer, [b"ab", b"z", b"ab"]) == [(), (9,), ()]


def test_lexicon_is_memory_mapped_and_contains_most_frequent_words(encoder, library):
    assert not encoder.lexicon.targets.flags.writeable
    assert transduce_words(encoder.lexicon, [b" the", b" zebra"]) == [
        tuple(encode_token_ids(library, " the")),
        (),
    ]


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=600)
def test_encoding_matches_reference_and_round_trips(encoder, library, texts):
    encoded = encoder.encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_token_ids(library, text) for text in texts]
    assert decode_token_ids(encoder.vocabulary, encoded).to_pylist() == texts


def test_bpe_merges_match_reference_for_very_long_word(encoder, library):
    word = "".join(filter(str.isalpha, prose(1, 20_000)))
    assert encoder.encode(pa.array([word])).to_pylist() == [
        encode_token_ids(library, word)
    ]


def test_round_trip_handles_edge_cases_and_empty_input(spark, tokenizer, library):
    docs = create_edge_case_docs(spark, "TOKEN_IDS", "decoded_text")
    result = tokens.decode(tokens.encode(docs, tokenizer), tokenizer)
    assert_rows_preserved(result, docs)
    for row in result.collect():
        assert (row.token_ids, row.decoded_text) == (
            encode_token_ids(library, row.text),
            row.text or "",
        )
    assert tokens.round_trip(
        docs.limit(0), tokens.compile_tokenizer(docs.limit(0))
    ).isEmpty()


def test_decoding_malformed_and_unknown_ids_matches_reference(
    spark, tokenizer, library
):
    malformed_ids = [
        *encode_token_ids(library, "\U0001f600")[:1],
        64,
        99_999,
        END_OF_TEXT,
    ]
    encoded_df = create_docs_with_ids(
        spark, [(malformed_ids,), (None,), ([None, -1, 64],)], "token_ids array<int>"
    )
    expected = [
        (library.decode(malformed_ids, skip_special_tokens=False),),
        ("",),
        ("a",),
    ]
    assert_rows_equal(tokens.decode(encoded_df, tokenizer, keep=[]), expected)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InputError, match="not plain byte-level BPE"):
        read_vocabulary(
            str(Path(tokens.default_tokenizer_file()).with_name("word_bpe_49k.json"))
        )


def test_round_trip_query_checksums_match_reference(spark, small_tables, library):
    docs = rows_of(
        queries.load_corpus_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    packed = [
        (
            doc_id,
            np.array(encode_token_ids(library, text), "<u4").tobytes(),
            text.encode(),
        )
        for doc_id, text in docs
    ]
    expected = [
        (n, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for n, ids, text in packed
    ]
    assert_rows_equal(queries.token_round_trip(spark, small_tables), expected)


@given(st.integers(1, 3000), st.text(max_size=3))
@settings(deadline=None)
def test_feistel_is_invertible_permutation_of_any_range(count, key):
    slots = feistel(np.arange(count), count, key)
    assert (
        sorted(slots)
        == feistel(slots, count, key, inverse=True).tolist()
        == list(range(count))
    )


def test_feistel_permutations_are_uncorrelated_over_large_range():
    first, second = (feistel(np.arange(5000), 10**13, key) for key in "ab")
    assert (
        np.abs(np.corrcoef([np.arange(5000), first, second]) - np.eye(3)).max() < 0.05
        and first.max() < 10**13
    )


def test_shards_contain_full_token_stream_regardless_of_partitioning(
    spark, tokenizer, library, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(30))]
    docs = documents(spark, texts)
    folders = [f"file:{tmp_path}/{name}" for name in ("first", "second")]
    layout_options = {"sequence_tokens": 64, "shard_sequences": 50}
    index = sorted(
        write_training_order(docs, tokenizer, folders[0], **layout_options).collect()
    )
    write_training_order(docs.repartition(5), tokenizer, folders[1], **layout_options)
    stored, repartitioned = (
        np.array(list(read_sequences(folder))) for folder in folders
    )
    assert np.array_equal(stored, repartitioned) and np.array_equal(
        list(read_sequences(folders[0], 123)), stored[123:]
    )

    stream = [
        (doc_id, token)
        for doc_id, text in enumerate(texts)
        for token in [*encode_token_ids(library, text), END_OF_TEXT]
    ]
    sequence_nos = [row.sequence_no for row in index]
    assert (
        sequence_nos
        != sorted(sequence_nos)
        == [row.slot for row in index]
        == list(range(-(-len(stream) // 64)))
    )
    for row, sequence in zip(index, stored, strict=True):
        doc_ids, token_ids = zip(*stream[64 * row.sequence_no :][:64])
        assert sequence.tolist() == [*token_ids, *[END_OF_TEXT] * (64 - len(token_ids))]
        assert (row.n_tokens, row.doc_ids, row.crc32) == (
            len(token_ids),
            sorted(set(doc_ids)),
            zlib.crc32(sequence),
        )
        assert (row.shard, row.byte_offset) == (row.slot // 50, row.slot % 50 * 128)


def test_shard_writer_handles_edge_cases_and_empty_input(
    spark, tokenizer, library, tmp_path
):
    docs = create_edge_case_docs(spark, "file", "position", "n_tokens")
    folder = f"file:{tmp_path}/shards"
    index = (
        write_training_order(docs, tokenizer, folder).orderBy("sequence_no").collect()
    )
    assert sum(row.n_tokens for row in index) == sum(
        len(encode_token_ids(library, row.text)) + 1 for row in docs.collect()
    )
    assert index[0].doc_ids[:3] == [None, None, 0] and index[-1].doc_ids[-1] == 20
    with pytest.raises(InputError, match="needs a new folder"):
        write_training_order(docs, tokenizer, folder)

    assert write_training_order(docs.limit(0), tokenizer, f"{folder}-empty").isEmpty()
    assert read_layout(f"{folder}-empty").shards == 0 and not list(
        read_sequences(f"{folder}-empty")
    )
