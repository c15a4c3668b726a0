"""Byte-level token alignment between two tokenizers, for cross-tokenizer distillation.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. Both encode the text with a leading space. Token
boundaries shared by both encodings split the sequences into groups. A link is a group's last A token and last B token.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, shiftright

from trackyard.llm.arrays import (
    as_binary,
    as_lists,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from trackyard.llm.batches import add_columns, slice_batches
from trackyard.llm.pieces import PieceEncoder
from trackyard.llm.structures.merge_path import overlaps
from trackyard.llm.tokens import (
    Encoder,
    Tokenizer,
    default_tokenizer_file,
    load_tokenizer,
)

PIECE_STEPS = 64
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_sizes": "array<int>",
    "b_sizes": "array<int>",
    "links": "array<bigint>",
    "overlaps": "array<struct<a: int, b: int, length: int>>",
    "listing": "string",
}
GROUP_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes", "links")
_SLICE_BYTES = 1 << 20
_SLICES_PER_COUNT = 16


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers shared with the executors of a Spark session."""

    a: Tokenizer
    b_model: Broadcast

    def open(self) -> tuple[Encoder, PieceEncoder]:
        """Create the encoders for one task. Both treat special token strings as plain text."""
        base_encoder = self.a.open()
        return Encoder(
            base_encoder.vocabulary._replace(specials={}), base_encoder.lexicon
        ), PieceEncoder(self.b_model.value)


def load_tokenizer_pair(
    spark: SparkSession, a_path: str | None = None, b_path: str | None = None
) -> TokenizerPair:
    """By default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    model = Path(
        b_path
        or os.path.join(
            os.path.dirname(default_tokenizer_file()), "piece_bpe_32k.model"
        )
    ).read_bytes()
    PieceEncoder(model)
    return TokenizerPair(
        load_tokenizer(spark, a_path), spark.sparkContext.broadcast(model)
    )


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    keep: Sequence[str] | None = None,
    outputs: Sequence[str] = GROUP_COLUMNS,
    piece_steps: int = PIECE_STEPS,
) -> DataFrame:
    """Encode and align each full text in a single scan, adding the columns listed in ``outputs``.

    ``a_sizes`` and ``b_sizes`` give the number of ``a_ids`` and ``b_ids`` in each group. ``links`` packs each group's
    last A id into the upper 32 bits and its last B id into the lower 32. ``overlaps`` lists the positions and shared
    byte count of every overlapping token pair. ``listing`` formats the groups as ``a1,a2|b1;a3|b2,b3``.

    All outputs are empty if the text is null, empty or fails to round-trip through either tokenizer. Duplicate rows are
    preserved, empty input yields empty output, and input columns with these names are replaced. ``piece_steps`` does not
    affect the result.
    """

    def create_transform():
        return functools.partial(
            _Aligner(*tokenizers.open(), piece_steps).align, outputs
        )

    output_ddl = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return add_columns(docs, ["text"], create_transform, output_ddl, keep, _SLICE_BYTES)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count each linked (``a_id``, ``b_id``) pair and flag the most frequent pairs per B id as ``is_best``.

    When two tokens end at the same offset, one is a suffix of the other. The output size is therefore bounded by the
    vocabularies regardless of corpus size: a token has at most two partners for each of its suffixes.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slice_counts = (
            batch["links"].flatten().value_counts() for batch in slice_batches(batches)
        )
        for chunk in itertools.batched(slice_counts, _SLICES_PER_COUNT):
            grouped = pa.Table.from_struct_array(pa.concat_arrays(chunk)).group_by(
                "values", use_threads=False
            )
            yield from grouped.aggregate([("counts", "sum")]).rename_columns(
                ["link", "count"]
            ).to_batches()

    link = col("link")
    id_cols = shiftright(link, 32).cast("int").alias("a_id"), link.bitwiseAND(
        2**31 - 1
    ).cast("int").alias("b_id")
    grouped_counts = (
        aligned_df.select("links")
        .mapInArrow(compute_partial_counts, "link bigint, count bigint")
        .groupBy(*id_cols)
    )
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return grouped_counts.agg(F.sum("count").alias("count")).withColumn(
        "is_best", is_best
    )


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score each row's links against the ``count_links`` output, adding ``n_best`` (ties included) and ``count_sum``.

    Both are 0 for rows without links, and unseen links contribute nothing. The counts are broadcast.
    """
    counts_table = counts_df.select(
        shiftleft(col("a_id").cast("bigint"), 32) + col("b_id"), "is_best", "count"
    ).toArrow()
    broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in counts_table.columns]
    )

    def create_transform():
        known_links, *metrics = broadcast_counts.value
        index, metrics = pd.Index(known_links), [
            np.append(metric, 0) for metric in metrics
        ]

        def score_batch(links: pa.ListArray) -> list[np.ndarray]:
            link_indices = index.get_indexer(links.flatten().to_numpy())
            row_offsets = lengths_to_offsets(_list_lengths(links))
            return [
                np.diff(lengths_to_offsets(metric[link_indices])[row_offsets])
                for metric in metrics
            ]

        return score_batch

    return add_columns(
        aligned_df, ["links"], create_transform, "n_best bigint, count_sum bigint", keep
    )


class _Aligner:
    """Aligns a task's texts one slice at a time.

    The texts in a slice are aligned as one concatenated sequence. Both encodings have a token boundary at the end of
    each text, so no group spans two texts.
    """

    def __init__(self, a_encoder: Encoder, b_encoder: PieceEncoder, piece_steps: int):
        self.encoders = (a_encoder, b_encoder)
        self.piece_steps = piece_steps
        self.spellings = a_encoder.vocabulary.spellings, b_encoder.spellings
        # Preformat every id with each trailing delimiter: within a side, end of side A, end of group and end of text.
        ids = range(max(map(len, self.spellings)))
        self.numerals = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in ids
                for delimiter in (",", "|", ";", "")
            ]
        )

    def align(self, outputs: Sequence[str], texts: pa.Array) -> list[pa.Array]:
        (a_ids, a_ends), (b_ids, b_ends) = self._encodings(texts)
        token_overlaps = overlaps(a_ends, b_ends, self.piece_steps)
        a_row_offsets = a_ids.offsets.to_numpy()
        group_ends = token_overlaps.closing()
        a_last = token_overlaps.a[group_ends]
        b_last = token_overlaps.b[group_ends]
        links = (
            a_ids.values.to_numpy()[a_last].astype(np.int64) << 32
            | b_ids.values.to_numpy()[b_last]
        )
        group_sizes = [np.diff(last, prepend=np.int32(-1)) for last in (a_last, b_last)]
        group_counts = np.diff(np.searchsorted(a_last, a_row_offsets))
        columns = dict(
            zip(
                GROUP_COLUMNS,
                [
                    a_ids,
                    b_ids,
                    *(
                        as_lists(group_counts, values)
                        for values in (*group_sizes, links)
                    ),
                ],
            )
        )
        if "overlaps" in outputs:
            overlap_counts = np.diff(np.searchsorted(token_overlaps.a, a_row_offsets))
            positions = [
                indices - np.repeat(ids.offsets[:-1], overlap_counts)
                for indices, ids in (
                    (token_overlaps.a, a_ids),
                    (token_overlaps.b, b_ids),
                )
            ]
            pairs = pa.StructArray.from_arrays(
                [*positions, token_overlaps.length], ["a", "b", "length"]
            )
            columns["overlaps"] = as_lists(overlap_counts, pairs)
        if "listing" in outputs:
            columns["listing"] = self._listing(a_ids, b_ids, group_sizes)
        return [columns[name] for name in outputs]

    def _encodings(self, texts: pa.Array) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        """Yield each tokenizer's token ids and their end offsets in the concatenated text.

        Texts that fail to round-trip through either tokenizer are treated as empty.
        """
        texts = texts.cast(pa.string()).fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        ).cast(pa.binary())
        encodings = [encoder.encode(prefixed_texts) for encoder in self.encoders]
        token_buffers = [
            get_bytes_and_offsets(token_bytes.take(ids.values))
            for ids, token_bytes in zip(encodings, self.spellings)
        ]
        decoded_texts = [
            as_binary(offsets[ids.offsets], content)
            for ids, (content, offsets) in zip(encodings, token_buffers)
        ]
        is_lossless = np.logical_and(
            *(pc.equal(decoded, prefixed_texts) for decoded in decoded_texts)
        )
        for ids, (_, offsets) in zip(encodings, token_buffers):
            if not is_lossless.all():
                keep_mask = np.repeat(is_lossless, _list_lengths(ids))
                ids, offsets = as_lists(
                    _list_lengths(ids) * is_lossless, ids.values.filter(keep_mask)
                ), lengths_to_offsets(np.diff(offsets)[keep_mask])
            yield ids, offsets[1:].astype(np.int32)

    def _listing(
        self, a_ids: pa.ListArray, b_ids: pa.ListArray, group_sizes: list[np.ndarray]
    ) -> pa.StringArray:
        side_offsets = lengths_to_offsets(np.stack(group_sizes, axis=1).ravel())
        row_offsets = lengths_to_offsets(_list_lengths(a_ids) + _list_lengths(b_ids))
        codes = np.empty(side_offsets[-1], np.int32)
        for side, ids in enumerate((a_ids, b_ids)):
            codes[concat_ranges(side_offsets[side:-1:2], group_sizes[side])] = (
                4 * ids.values.to_numpy()
            )
        for delimiter_code, ends in enumerate(
            (side_offsets[1::2], side_offsets[2::2], row_offsets[row_offsets > 0]), 1
        ):
            codes[ends - 1] |= delimiter_code
        content, offsets = get_bytes_and_offsets(self.numerals.take(codes))
        return as_binary(offsets[row_offsets], content).view(pa.string())


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
