"""Vectorised byte-level BPE driven by a tokenizer file: pre-tokenization, merging and decoding."""

from __future__ import annotations

import heapq
import itertools
import json
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from trackyard.errors import InputError
from trackyard.llm.arrays import (
    as_binary,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# English contraction suffixes that byte-level tokenizers split into separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Longer words are merged individually, because the matrix-based merge is quadratic in word length.
LONG_WORD_BYTES = 48


class Vocabulary(NamedTuple):
    """A BPE vocabulary: bytes per token, token id per byte, merges in rank order and special token ids keyed by bytes.

    Each merge is a row of (left, right, merged) token ids.
    """

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a file of the tokenizers library. One that asks for more than plain byte-level BPE is refused."""
    with open(path, encoding="utf-8") as source:
        config = json.load(source)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise InputError(f"The tokenizer '{path}' is not plain byte-level BPE.")

    # The file stores visible Latin-1 bytes as is and remaps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
    token_to_id = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_token = {
        token_id: token
        for token, token_id in itertools.chain(
            token_to_id.items(), special_tokens.items()
        )
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        [model["vocab"][token] for token in (left, right, left + right)]
        for left, right in pairs
    ]
    return Vocabulary(
        pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        ),
        np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int32),
        np.array(merges, np.int32).reshape(-1, 3),
        special_tokens,
    )


class PreTokenizer:
    """Splits texts into words like the ``ByteLevel`` regex, using the class of each character and its neighbours.

    A word is a special token, a contraction, a run of whitespace, or a run of letters, numbers or other characters
    with an optional leading space.
    """

    def __init__(self, vocabulary: Vocabulary):
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.classes = np.zeros(0x200000, np.uint8)
        self.ascii_classes = (
            self._classes_of(np.arange(128)).tobytes() + bytes([_OTHER]) * 128
        )

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the words of all texts as one flat array, and each text's offset into it."""
        content, offsets = get_bytes_and_offsets(texts)
        raw_bytes = content.tobytes()
        is_hard_boundary = np.zeros(len(content) + 1, bool)
        is_hard_boundary[offsets] = True
        special_spans = []
        if self.special.search(raw_bytes):
            text_bounds = itertools.pairwise(offsets.tolist())
            special_spans = [
                match.span()
                for start, end in text_bounds
                for match in self.special.finditer(raw_bytes, start, end)
            ]
            is_hard_boundary[list(itertools.chain.from_iterable(special_spans))] = True

        classes = self._byte_classes(content, raw_bytes)
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (content[:-1] != 0x20)
        # Split off the last whitespace character before a word: a space joins that word, any other becomes its own word.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        for _ in range(2):
            last_whitespace -= content[last_whitespace] & 0xC0 == 0x80
        is_word_start[last_whitespace] = True

        for start, end in (match.span() for match in _CONTRACTION.finditer(raw_bytes)):
            if (
                is_word_start[start]
                and not is_hard_boundary[start + 1]
                and not is_hard_boundary[end - 1]
            ):
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_starts = np.flatnonzero(is_word_start)
        return as_binary(word_starts, content), np.searchsorted(word_starts, offsets)

    def _byte_classes(self, content: np.ndarray, raw_bytes: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(raw_bytes).translate(self.ascii_classes), np.uint8
        )
        non_ascii_indices = np.flatnonzero(content > 0x7F)
        code_points = np.frombuffer(
            content[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii_indices] = self._classes_of(code_points)[
            np.cumsum(content[non_ascii_indices] >= 0xC0) - 1
        ]
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify and cache code points using ``tokenizers``, since its Unicode tables may differ from Python's."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self.classes[code_points] == _UNKNOWN]):
            matching_classes = (
                char_class
                for char_class, sample in enumerate("a1!", _LETTER)
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self.classes[code_point] = next(matching_classes, _SPACE)
        return self.classes[code_points]


class BpeMerger:
    """Exact BPE: always merges the lowest-rank pair next, breaking ties by leftmost position."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        left, right, self.merged = vocabulary.merges.T
        self.pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self.no_rank = len(left)
        self.rank_by_pair: dict[int, int] = {}

    def merge(
        self,
        content: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out_ids: np.ndarray,
    ) -> np.ndarray:
        """Write each word's token ids to ``out_ids`` at its offset in ``content``, and return the token count per word.

        Words of equal length are processed as a matrix, longest first. Each pass applies one merge per row, shortening
        the rows by one token so they can be batched with the words of that length.
        """
        counts = np.zeros(len(starts), np.int64)
        for word_index in np.flatnonzero(lengths > LONG_WORD_BYTES):
            tokens = self._merge_long(
                content[starts[word_index] : starts[word_index] + lengths[word_index]]
            )
            (
                out_ids[starts[word_index] : starts[word_index] + len(tokens)],
                counts[word_index],
            ) = tokens, len(tokens)

        max_width = int(lengths[lengths <= LONG_WORD_BYTES].max(initial=0))
        word_indices, tokens, ranks = np.zeros(0, np.int64), *np.zeros(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = self.vocabulary.byte_ids[
                content[starts[new_indices, None] + np.arange(width)]
            ]
            new_ranks = np.full_like(new_tokens, self.no_rank)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            word_indices, tokens, ranks = map(
                np.concatenate,
                ([word_indices, new_indices], [tokens, new_tokens], [ranks, new_ranks]),
            )

            merge_positions = ranks.argmin(axis=1)
            is_done = (
                ranks[np.arange(len(word_indices)), merge_positions] == self.no_rank
            )
            done_rows = np.flatnonzero(is_done)
            active_rows = np.flatnonzero(~is_done)
            (
                out_ids[starts[word_indices[done_rows], None] + np.arange(width)],
                counts[word_indices[done_rows]],
            ) = (tokens[done_rows], width)
            word_indices = word_indices[active_rows]
            tokens, ranks = self._merge_at(
                tokens.take(active_rows, axis=0),
                ranks.take(active_rows, axis=0),
                merge_positions[active_rows],
            )
        return counts

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row. ``ranks`` holds the merge rank of each token paired with the next."""
        row_count, width = tokens.shape
        flat_indices = np.arange(row_count) * width + merge_positions
        keep_mask = np.ones(tokens.size, bool)
        keep_mask[flat_indices + 1] = False
        merged_ids = self.merged[ranks.ravel()[flat_indices]]
        tokens = tokens.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        flat_indices = flat_indices - np.arange(row_count)
        tokens[flat_indices], ranks[flat_indices] = merged_ids, self.no_rank
        changed_indices = np.concatenate(
            [
                flat_indices[merge_positions > 0] - 1,
                flat_indices[merge_positions < width - 2],
            ]
        )
        ranks[changed_indices] = self._ranks(
            tokens[changed_indices], tokens[changed_indices + 1]
        )
        return tokens.reshape(row_count, width - 1), ranks.reshape(row_count, width - 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return np.where(ranks < 0, self.no_rank, ranks).reshape(left.shape)

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word in O(n log n), using a heap over a doubly linked list."""
        self.rank_by_pair = self.rank_by_pair or dict(
            zip(self.pairs.tolist(), itertools.count())
        )
        tokens = [*self.vocabulary.byte_ids[word].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def get_rank(pos: int) -> int | None:
            return (
                None
                if tokens[pos] < 0
                else self.rank_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = int(self.merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token >= 0]


def gather_ids(
    ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, row_offsets: np.ndarray
) -> pa.ListArray:
    """Gather the per-word ranges of ``ids`` into one list per row."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts)[row_offsets].astype(np.int32),
        ids[concat_ranges(starts, counts)],
    )


def decode_token_ids(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.StringArray:
    """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    content, offsets = get_bytes_and_offsets(vocabulary.spellings.take(valid_ids))
    text_bytes = as_binary(
        offsets[lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())],
        content,
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )
