"""Detect and remove benchmark contamination in training text, using one FM-index per shard.

Each task reads its documents in shards of a few megabytes, indexes their words once, runs a backward search for every
benchmark window and merges the matches into spans. The corpus is scanned once and never shuffled, regardless of
benchmark size.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is ``window_words``
consecutive words of an item, or the whole item if it is shorter. Words are compared exactly, not by hash.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from trackyard.llm.arrays import as_lists, lengths_to_offsets, concat_ranges
from trackyard.llm.batches import add_columns
from trackyard.llm.benchmark_windows import WindowIndex, save_windows
from trackyard.llm.structures.files import mmap_structure
from trackyard.llm.structures.fm_index import NO_SYMBOL, FmIndex
from trackyard.llm.words import ALPHANUMERIC_TABLE, split_words

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPANS = "array<struct<first_word: bigint, end_word: bigint>>"
_FINDINGS = f"n_words bigint, n_hit bigint, spans {_SPANS}, item_ids array<string>, remaining_text string"
_BETWEEN_DOCUMENTS = 1
_OCCURRENCES_AT_ONCE = 1 << 16
_OPEN_BLOCKS = 4
_SIGHTINGS = pa.schema({"row": pa.int64(), "item": pa.string()})


@dataclass(frozen=True)
class SearchSettings:
    """Search options. Only ``window_words`` affects results; the byte sizes limit the text per index and window file."""

    window_words: int = 10
    shard_bytes: int = 2 << 20
    benchmark_block_bytes: int = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    ``spans`` holds the merged word ranges covered by window matches, ``n_hit`` is the number of matched words out of
    ``n_words``, and ``item_ids`` lists the matching items, sorted as strings. ``remaining_text`` is the text with each
    span replaced by a newline, or null if there are no spans.

    Null and empty texts have no words in either input. Rows with the same item id count as one item, and a null id is
    treated as the empty string. Duplicate documents are preserved, empty input yields empty output, an empty benchmark
    matches nothing, and input columns with the same names as the added columns are replaced.
    """
    block_paths = save_windows(
        benchmark, settings.window_words, settings.benchmark_block_bytes
    )
    return add_columns(
        docs,
        ["text"],
        lambda: _ShardSearcher(block_paths).find,
        _FINDINGS,
        keep,
        settings.shard_bytes,
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Remove contaminated spans from ``text``, dropping documents that are entirely contaminated.

    Modified texts are searched again, since newly adjacent words may form another match. All other rows (including
    null, empty and duplicate documents) and all other columns, regardless of name, are unchanged.
    """
    block_paths = save_windows(
        benchmark, settings.window_words, settings.benchmark_block_bytes
    )
    wrapped_df = docs.select(
        "text", struct("*").withField("text", lit("")).alias("row")
    )
    output_ddl = "remaining_text string, used_up boolean"
    cleaned_df = add_columns(
        wrapped_df,
        ["text"],
        lambda: _ShardSearcher(block_paths).cut,
        output_ddl,
        slice_bytes=settings.shard_bytes,
    )
    cleaned_row = col("row").withField("text", coalesce("remaining_text", "text"))
    return (
        cleaned_df.filter("NOT used_up")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


class _ContaminationResults(NamedTuple):
    n_words: np.ndarray
    n_hit: np.ndarray
    spans: pa.ListArray
    item_ids: pa.ListArray
    remaining_text: np.ndarray


class _ShardSearcher:
    """Searches a task's shards. The first ``_OPEN_BLOCKS`` window blocks stay open, and the rest are streamed."""

    def __init__(self, block_paths: list[str]):
        self.open_blocks = [
            mmap_structure(WindowIndex, path) for path in block_paths[:_OPEN_BLOCKS]
        ]
        self.other_blocks = block_paths[_OPEN_BLOCKS:]

    def find(self, texts: pa.Array) -> _ContaminationResults:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        vocabulary, word_ids = words.numbered()
        doc_offsets = lengths_to_offsets(words.counts + 1)
        sequence = np.insert(
            word_ids + _BETWEEN_DOCUMENTS + 1,
            lengths_to_offsets(words.counts)[1:],
            _BETWEEN_DOCUMENTS,
        )

        # Track the end of the longest match starting at each position.
        match_ends = np.zeros(len(sequence), np.int64)
        item_matches = [_SIGHTINGS.empty_table()]
        for block, starts, window_ids in self._occurrences(vocabulary, sequence):
            np.maximum.at(
                match_ends,
                starts,
                starts + (block.phrases[window_ids] != NO_SYMBOL).sum(axis=1),
            )
            window_doc_pairs = np.unique(
                window_ids * len(texts)
                + np.searchsorted(doc_offsets, starts, side="right")
                - 1
            )
            items, counts = block.items_of(window_doc_pairs // len(texts))
            item_matches.append(
                _distinct(
                    pa.table(
                        [np.repeat(window_doc_pairs % len(texts), counts), items],
                        schema=_SIGHTINGS,
                    )
                )
            )

        is_hit = np.maximum.accumulate(match_ends) > np.arange(len(sequence))
        starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        span_rows = np.searchsorted(doc_offsets, starts, side="right") - 1
        merged_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[span_rows], ends - doc_offsets[span_rows]],
            ["first_word", "end_word"],
        )
        spans = as_lists(np.bincount(span_rows, minlength=len(texts)), merged_spans)
        remaining_texts = np.full(len(texts), None)
        for row in np.unique(span_rows):
            remaining_texts[row] = _remove_spans(texts[row].as_py(), spans[row].as_py())

        item_rows, items = _distinct(pa.concat_tables(item_matches)).sort_by(
            [("row", "ascending"), ("item", "ascending")]
        )
        item_ids = as_lists(
            np.bincount(item_rows.to_numpy(), minlength=len(texts)),
            items.combine_chunks(),
        )
        hit_counts = np.bincount(span_rows, ends - starts, len(texts)).astype(np.int64)
        return _ContaminationResults(
            words.counts, hit_counts, spans, item_ids, remaining_texts
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Remove matches until none remain, re-indexing only the modified texts.

        Return each cleaned text (None if unchanged) and whether all of its words were removed.
        """
        active_rows = np.arange(len(texts))
        remaining_texts = np.full(len(texts), None)
        is_fully_removed = np.zeros(len(texts), bool)
        while len(active_rows):
            results = self.find(texts)
            has_hits = results.n_hit > 0
            active_rows = active_rows[has_hits]
            remaining_texts[active_rows], is_fully_removed[active_rows] = (
                results.remaining_text[has_hits],
                (results.n_hit == results.n_words)[has_hits],
            )
            texts = pa.array(remaining_texts[active_rows], pa.string())
        return remaining_texts, is_fully_removed

    def _occurrences(
        self, vocabulary: pa.StringArray, sequence: np.ndarray
    ) -> Iterator[tuple]:
        """Yield all matches in size-bounded chunks of (block, start positions in ``sequence``, window ids)."""
        fm_index = None
        streamed_blocks = (
            mmap_structure(WindowIndex, path) for path in self.other_blocks
        )
        for block in itertools.chain(self.open_blocks, streamed_blocks):
            block_vocabulary = block.vocabulary.array()
            block_word_ids = (
                pc.index_in(vocabulary, block_vocabulary).fill_null(-1).to_numpy()
            )
            # Benchmark words missing from the shard map to 0. The extra last entry is the slot indexed by NO_SYMBOL.
            symbol_map = np.zeros(len(block_vocabulary) + 1, np.int32)
            symbol_map[block_word_ids] = (
                np.arange(len(block_word_ids)) + _BETWEEN_DOCUMENTS + 1
            )
            symbol_map[NO_SYMBOL] = NO_SYMBOL
            phrases = symbol_map[block.phrases]
            candidate_ids = np.flatnonzero(phrases.all(axis=1))
            if not len(candidate_ids):
                continue

            fm_index = fm_index or FmIndex(sequence)
            first_rows, counts = fm_index.search(phrases[candidate_ids])
            index_rows = concat_ranges(first_rows, counts)
            window_ids = np.repeat(candidate_ids, counts)
            for start in range(0, len(index_rows), _OCCURRENCES_AT_ONCE):
                chunk = slice(start, start + _OCCURRENCES_AT_ONCE)
                yield block, fm_index.locate(index_rows[chunk]), window_ids[chunk]


def _distinct(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _remove_spans(text: str, spans: list[dict]) -> str:
    word_bounds = np.fromiter(
        (match.span() for match in _WORD.finditer(text)), np.dtype((np.int64, 2))
    )
    span_offsets = [
        offset
        for span in spans
        for offset in (
            word_bounds[span["first_word"], 0],
            word_bounds[span["end_word"] - 1, 1],
        )
    ]
    return "\n".join(
        text[start:end]
        for start, end in itertools.batched([0, *span_offsets, len(text)], 2)
    )
