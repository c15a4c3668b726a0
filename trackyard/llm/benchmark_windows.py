"""Benchmark window (word n-gram) indexes, written to shared storage by executors and memory-mapped by each search."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from trackyard.llm.arrays import (
    as_binary,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from trackyard.llm.batches import slice_batches
from trackyard.llm.structures.files import save_structure
from trackyard.llm.structures.fm_index import NO_SYMBOL
from trackyard.llm.words import ALPHANUMERIC_TABLE, split_words
from trackyard.sources import locations
from trackyard.sources.scratch import scoped_path


class StringBuffer(NamedTuple):
    content: np.ndarray
    offsets: np.ndarray

    def array(self) -> pa.StringArray:
        return as_binary(self.offsets, self.content).view(pa.string())


class WindowIndex(NamedTuple):
    """Inverted index from distinct windows, encoded as ``vocabulary`` indices, to the items that contain them."""

    vocabulary: StringBuffer
    width: int
    symbols: np.ndarray
    item_ids: StringBuffer
    holders: np.ndarray
    holder_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, item_ids: pa.Array, width: int) -> Self:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        vocabulary, symbols = words.numbered()
        widths = np.minimum(words.counts, width)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        window_starts = concat_ranges(
            lengths_to_offsets(words.counts)[:-1], window_counts
        )
        item_indices = lengths_to_row_indices(window_counts).astype(np.int32)

        phrases = np.full((len(window_starts), width), NO_SYMBOL, np.int32)
        for offset in range(width):
            in_bounds = widths[item_indices] > offset
            phrases[in_bounds, offset] = symbols[window_starts[in_bounds] + offset]
        keys = phrases.view(f"V{4 * width}").ravel()
        order = np.argsort(keys, kind="stable")
        run_starts, run_lengths = find_runs(keys[order])
        vocabulary, item_ids = (
            StringBuffer(*get_bytes_and_offsets(values))
            for values in (vocabulary, item_ids)
        )
        return cls(
            vocabulary,
            width,
            phrases[order[run_starts]].ravel(),
            item_ids,
            item_indices[order],
            lengths_to_offsets(run_lengths),
        )

    @property
    def phrases(self) -> np.ndarray:
        return self.symbols.reshape(-1, self.width)

    def items_of(self, window_ids: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
        """Return the ids of the items containing the given windows, and the number of ids per window."""
        counts = self.holder_offsets[window_ids + 1] - self.holder_offsets[window_ids]
        return (
            self.item_ids.array().take(
                self.holders[concat_ranges(self.holder_offsets[window_ids], counts)]
            ),
            counts,
        )


def save_windows(benchmark: DataFrame, width: int, block_bytes: int) -> list[str]:
    """Write one window index file per block of items and return the paths. No text is collected to the driver."""
    output_dir = locations.qualify_location(
        benchmark.sparkSession, scoped_path(benchmark.sparkSession, "benchmark-windows")
    )

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, block_bytes):
            filename = f"windows-{uuid.uuid4().hex}.arrow"
            save_structure(WindowIndex.of(*block.columns, width), output_dir, filename)
            yield pa.record_batch({"name": [filename]})

    items_df = benchmark.select(
        "text", coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    ).dropna()
    filenames_df = items_df.hint("rebalance").mapInArrow(write_blocks, "name string")
    return [
        locations.child(output_dir, filename) for (filename,) in filenames_df.collect()
    ]
