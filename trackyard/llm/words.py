"""Vectorized word splitting with ASCII lowercasing."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trackyard.llm.arrays import as_binary, get_bytes_and_offsets

# Byte translation tables that lowercase ASCII letters and map word delimiters to whitespace.
WHITESPACE_SPLIT_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20
    for code in WHITESPACE_SPLIT_TABLE
)


class Words(NamedTuple):
    """The flattened words of a batch of texts, in order, with the word count of each text."""

    values: pa.StringArray
    counts: np.ndarray

    def numbered(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    content, offsets = get_bytes_and_offsets(texts)
    normalized = pc.ascii_trim_whitespace(
        as_binary(offsets, content.tobytes().translate(translation_table)).view(
            pa.string()
        )
    )
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )
    return Words(
        word_lists.flatten(),
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
    )


def hash_strings(values: pa.StringArray, seed: int = 42) -> np.ndarray:
    """Return each string's unsigned XXH64 hash. With the default seed, the bits match Spark's ``xxhash64``."""
    encoded = values.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, itertools.repeat(seed)),
        np.uint64,
        len(values),
    )
