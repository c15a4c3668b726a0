"""BPE encoding and decoding, using a precomputed lexicon of the corpus's most frequent words.

Spark counts words across the corpus. The most frequent are BPE-encoded once and compiled, with their token ids, into a
minimal acyclic transducer. Each executor fetches that file once and its workers memory-map it. Words outside the
lexicon fall back to exact BPE merging, so the ids match the tokenizers library regardless of the lexicon's contents.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackyard.llm.arrays import as_binary, get_bytes_and_offsets
from trackyard.llm.batches import add_columns, slice_batches
from trackyard.llm.byte_pairs import (
    LONG_WORD_BYTES,
    BpeMerger,
    PreTokenizer,
    Vocabulary,
    gather_ids,
    read_vocabulary,
    decode_token_ids,
)
from trackyard.llm.frequencies import get_most_frequent
from trackyard.llm.structures.files import mmap_structure, save_structure
from trackyard.llm.structures.transducer import Transducer
from trackyard.sources import locations
from trackyard.sources.scratch import scratch_path

LEXICON_WORDS = 65_536
_SLICES_PER_COUNT = 16


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast vocabulary and the name of a lexicon file, both distributed to the executors of one Spark session."""

    shared_vocabulary: Broadcast
    lexicon_file: str

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(*self.shared_vocabulary.value)

    def open(self) -> Encoder:
        return Encoder(
            self.vocabulary(),
            mmap_structure(Transducer, "file:" + SparkFiles.get(self.lexicon_file)),
        )


class Encoder:
    """Encodes texts within one task. Each distinct word in a batch is looked up or BPE-merged only once."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Transducer):
        self.vocabulary = vocabulary
        self.lexicon = lexicon
        self.splitter = PreTokenizer(vocabulary)
        self.merger = BpeMerger(vocabulary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.encode_words(*self.splitter.split(texts))

    def encode_words(
        self, words: pa.BinaryArray, row_offsets: np.ndarray
    ) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        word_bytes, offsets = get_bytes_and_offsets(dict_encoded.dictionary)
        ids = np.empty(len(word_bytes), np.int32)
        counts = self.lexicon.translate(word_bytes, offsets, ids)
        misses = np.flatnonzero(counts == 0)
        counts[misses] = self.merger.merge(
            word_bytes, offsets[misses], np.diff(offsets)[misses], ids
        )
        word_indices = dict_encoded.indices.to_numpy()
        return gather_ids(ids, offsets[word_indices], counts[word_indices], row_offsets)


def default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level vocabulary, located via the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Load the tokenizer at ``path``, using its own tokens as the lexicon. No corpus scan is needed."""
    vocab_broadcast = _broadcast_vocabulary(spark, path)
    return _build_tokenizer(
        spark, vocab_broadcast, Vocabulary(*vocab_broadcast.value).spellings.to_pylist()
    )


def compile_tokenizer(
    docs: DataFrame, path: str | None = None, lexicon_words: int = LEXICON_WORDS
) -> Tokenizer:
    """Load the tokenizer at ``path`` and compile its lexicon from the most frequent words in ``docs``.

    The lexicon holds at most ``lexicon_words`` words plus the special tokens, or only the special tokens if ``docs``
    is empty. Words with equal counts are either all included or all excluded.
    """
    vocab_broadcast = _broadcast_vocabulary(docs.sparkSession, path)
    words = get_most_frequent(_count_words(docs, vocab_broadcast), lexicon_words).rows[
        "word"
    ]
    return _build_tokenizer(docs.sparkSession, vocab_broadcast, words.to_pylist())


def encode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize each full text in a single scan and add the result as ``token_ids``.

    No special tokens are inserted, but those appearing in the text are encoded as their ids. A null or empty text
    yields no ids. Duplicate rows are preserved, empty input gives empty output, and an existing ``token_ids`` column
    is replaced.
    """

    def make_transform():
        encoder = tokenizer.open()
        return lambda texts: [encoder.encode(texts)]

    return add_columns(docs, ["text"], make_transform, "token_ids array<int>", keep)


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and add or replace the ``decoded_text`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(token_ids: pa.ListArray) -> list[pa.Array]:
        return [decode_token_ids(tokenizer.vocabulary(), token_ids)]

    return add_columns(
        encoded_df, ["token_ids"], lambda: decode_batch, "decoded_text string", keep
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode and decode in one pass. Token ids are returned in ``packed_ids`` as little-endian 32-bit integers."""

    def make_transform():
        encoder = tokenizer.open()

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            packed_ids = as_binary(
                4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            )
            return [packed_ids, decode_token_ids(encoder.vocabulary, ids)]

        return encode_and_decode

    return add_columns(
        docs, ["text"], make_transform, "packed_ids binary, decoded_text string", keep
    )


def _broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(
        tuple(read_vocabulary(path or default_tokenizer_file()))
    )


def _build_tokenizer(
    spark: SparkSession, vocab_broadcast: Broadcast, words: list[bytes]
) -> Tokenizer:
    vocabulary, words = Vocabulary(*vocab_broadcast.value), [
        word for word in words if 0 < len(word) <= LONG_WORD_BYTES
    ]
    base_encoder = Encoder(vocabulary, Transducer.compile([]))
    ids = base_encoder.encode_words(
        pa.array(words, pa.binary()), np.arange(len(words) + 1)
    ).to_pylist()
    entries = dict(zip(words, map(tuple, ids))) | {
        word: (token,) for word, token in vocabulary.specials.items()
    }
    directory = locations.qualify_location(spark, scratch_path(spark, "lexicon"))
    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    save_structure(Transducer.compile(entries.items()), directory, file_name)
    spark.sparkContext.addFile(locations.child(directory, file_name))
    return Tokenizer(vocab_broadcast, file_name)


def _count_words(docs: DataFrame, vocab_broadcast: Broadcast) -> DataFrame:
    """Return the exact ``count`` of each pre-tokenized ``word``, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(Vocabulary(*vocab_broadcast.value))
        batch_counts = (
            pre_tokenizer.split(batch["text"])[0].value_counts()
            for batch in slice_batches(batches)
        )
        for chunk in itertools.batched(batch_counts, _SLICES_PER_COUNT):
            words, counts = pa.concat_arrays(chunk).flatten()
            dict_encoded = words.dictionary_encode()
            totals = np.bincount(
                dict_encoded.indices.to_numpy(), counts.to_numpy()
            ).astype(np.int64)
            yield pa.record_batch({"word": dict_encoded.dictionary, "count": totals})

    partial_counts_df = docs.select(col("text").alias("text")).mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
