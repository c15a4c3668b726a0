"""Score texts with a sharded language model, without shuffling the texts or the tries.

Each block of texts sends its integer-encoded trigrams to the shards that own them. A task memory-maps one trie at a
time and returns one partial sum per text. Requests and responses use as many relay stages as the training counts did.
A *text id* identifies a text by its partition, its block within that partition, and its row within that block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, greatest, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from trackyard.llm.arrays import lengths_to_row_indices, find_runs, splitmix64_hash
from trackyard.llm.batches import (
    ColumnSelection,
    select_transform_columns,
    slice_batches,
)
from trackyard.llm.bundles import (
    MESSAGE_SCHEMA,
    AddressedRows,
    BundleCodec,
    MessageHandler,
    build_message_batch,
    shuffle_and_process_messages,
)
from trackyard.llm.language_model import (
    LanguageModel,
    RoutingSettings,
    TokenBlock,
    route_trigrams,
    decode_routed_trigrams,
)
from trackyard.llm.ngram_trie import END, RARE
from trackyard.sources.scratch import materialize, transient_shuffles

_SCORES_SCHEMA = (
    StructType()
    .add("n_tokens", "long")
    .add("n_known", "long")
    .add("base_score", "double")
    .add("score", "double")
)
_ROW_BITS = _BLOCK_BITS = 20


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    routing: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Return the ``keep`` columns of each row along with ``score``, the log10 probability of its full text.

    ``base_score`` is the log10 probability under the unigram model, and ``n_known`` counts how many of the ``n_tokens``
    were seen in training. A null or empty text is scored as a single end token. Identical texts get the same score,
    duplicate rows are preserved, empty input gives empty output, and result columns replace same-named kept columns.

    Each relay stage writes another copy of the requests to disk. For models large enough to need relays, ``docs`` is
    therefore processed in waves, one per copy. All but the last wave are materialized eagerly and their shuffle files
    are removed.
    """
    # Sort so that a retried task builds the same blocks regardless of input order.
    selection = select_transform_columns(
        docs.sortWithinPartitions(xxhash64("text")), ["text"], _SCORES_SCHEMA, keep
    )
    input_df = selection.rows
    num_waves = len(routing.strides(model.unigrams.shards))
    wave_id = pmod(xxhash64(input_df[0]), lit(num_waves))
    *earlier_waves, last_wave = (
        replace(selection, rows=input_df.where(wave_id == wave))
        for wave in range(num_waves)
    )
    with transient_shuffles(docs.sparkSession):
        scored_dfs = [
            materialize(_score_wave(wave, model, routing)) for wave in earlier_waves
        ]
    return functools.reduce(
        DataFrame.union, scored_dfs, _score_wave(last_wave, model, routing)
    ).toDF(*selection.result_names)


def _score_wave(
    selection: ColumnSelection, model: LanguageModel, routing: RoutingSettings
) -> DataFrame:
    strides = routing.strides(model.unigrams.shards)
    names = selection.result_schema.names
    emit_requests = functools.partial(
        _emit_requests, model, routing.block_bytes, strides[0], selection.carried, names
    )
    messages_df = selection.rows.mapInArrow(emit_requests, MESSAGE_SCHEMA)
    for stride in strides[1:]:
        messages_df = shuffle_and_process_messages(
            messages_df, functools.partial(_request_relay, model, stride)
        )

    first_response_stride, *later_response_strides = [*strides[-2::-1], None]
    messages_df = shuffle_and_process_messages(
        messages_df,
        functools.partial(_make_request_handler, model, first_response_stride),
    )
    for stride in later_response_strides:
        messages_df = shuffle_and_process_messages(
            messages_df, functools.partial(_response_relay, stride)
        )
    blocks = messages_df.withColumn(
        "block", greatest("address", bitwise_not("address"))
    ).groupBy("block")
    return blocks.applyInArrow(
        lambda messages: _sum_block_scores(model, messages), selection.result_schema
    )


def _emit_requests(
    model: LanguageModel,
    block_bytes: int,
    stride: int,
    carried: list[int],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's trigram lookup requests, then its rows and local partial scores under a negative address."""
    unigrams, codec = model.unigrams, BundleCodec()
    vocabulary_index = pd.Index(unigrams.hashes)
    probabilities = unigrams.smoothed(unigrams.counts)
    probabilities[RARE] = 1
    log_prob_tables = np.log10(probabilities), model.smoothing.quantised(probabilities)
    for block_id, batch in enumerate(
        slice_batches(batches, block_bytes),
        TaskContext.get().partitionId() << _BLOCK_BITS,
    ):
        block = TokenBlock(batch.column(0), vocabulary_index)
        rows, ids = lengths_to_row_indices(block.lengths), unigrams.ids(block.tokens)
        requests = [
            block.earlier,
            block.contexts,
            block.tokens,
            block_id << _ROW_BITS | rows,
        ]
        yield codec.deal(block_id, route_trigrams(unigrams, stride, requests))

        n_known = (
            block.lengths
            - np.bincount(rows[ids == RARE], minlength=batch.num_rows)
            - (unigrams.counts[END] == 0)
        )
        partial_scores = (
            np.bincount(rows, log_probs[ids]) for log_probs in log_prob_tables
        )
        local_batch = pa.record_batch(
            [
                *(batch.column(index) for index in carried),
                block.lengths,
                n_known,
                *partial_scores,
            ],
            names,
        )
        yield build_message_batch(
            [~block_id], block_id, [_serialise_batch(local_batch)]
        )


def _request_relay(model: LanguageModel, stride: int) -> MessageHandler:
    return lambda _, columns: route_trigrams(
        model.unigrams, stride, decode_routed_trigrams(columns)
    )


def _make_request_handler(model: LanguageModel, stride: int | None) -> MessageHandler:
    """Create a handler that returns a shard's score contribution per text and the counts of its rare context words."""
    unigrams = model.unigrams
    load_trie = functools.lru_cache(1)(model.trie)

    def handle_requests(
        shard: int, columns: list[np.ndarray]
    ) -> Sequence[AddressedRows]:
        *trigrams, text_ids = decode_routed_trigrams(columns)
        keys, inverse = np.unique(unigrams.trigram_keys(*trigrams), return_inverse=True)
        unique_indices = np.empty_like(keys)
        unique_indices[inverse] = np.arange(len(inverse))
        gains = load_trie(shard).gains(
            [tokens[unique_indices] for tokens in trigrams], unigrams, model.smoothing
        )
        run_starts = find_runs(text_ids)[0]
        is_rare = unigrams.is_rare(trigrams[1])
        text_gains = np.add.reduceat(gains[inverse], run_starts)
        rare_counts = load_trie(shard).counts_of(trigrams[1][is_rare], unigrams)
        return _response_relay(stride)(
            shard, [text_ids[run_starts], text_gains, text_ids[is_rare], rare_counts]
        )

    return handle_requests


def _response_relay(stride: int | None) -> MessageHandler:
    """Create a handler that hash-partitions responses by block id across ``stride`` adjacent addresses.

    On the final hop, ``stride`` is None and responses are addressed to the block itself.
    """

    def route_responses(address: int, columns: list[np.ndarray]) -> list[AddressedRows]:
        def assign_addresses(text_ids: np.ndarray, values: np.ndarray) -> AddressedRows:
            block_ids = text_ids >> _ROW_BITS
            if stride:
                return address - address % stride + (
                    splitmix64_hash(block_ids) % stride
                ).astype(np.int64), [text_ids, values]
            return block_ids, [text_ids, values]

        return [assign_addresses(*columns[:2]), assign_addresses(*columns[2:])]

    return route_responses


def _sum_block_scores(model: LanguageModel, messages: pa.Table) -> pa.Table:
    local_payload, *responses = messages.sort_by("address")["bundle"].to_pylist()
    table = pa.ipc.open_stream(local_payload).read_all()
    text_ids, gains, rare_text_ids, rare_counts = map(
        np.concatenate, zip(*map(BundleCodec().unpack, responses))
    )
    count_order = np.argsort(rare_counts)

    def sum_by_text(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(ids % (1 << _ROW_BITS), values, table.num_rows)

    n_known = table["n_known"].to_numpy() + sum_by_text(
        rare_text_ids, rare_counts > 0
    ).astype(np.int64)
    ordered_ids = rare_text_ids[count_order]
    probabilities = model.unigrams.smoothed(rare_counts[count_order])
    base_scores = table["base_score"].to_numpy() + sum_by_text(
        ordered_ids, np.log10(probabilities)
    )
    # Scores are accumulated in whole quantisation steps, so the sum does not depend on response order.
    steps = (
        table["score"].to_numpy()
        + sum_by_text(ordered_ids, model.smoothing.quantised(probabilities))
        + sum_by_text(text_ids, gains)
    )
    return pa.table(
        [*table.columns[:-3], n_known, base_scores, steps / model.smoothing.steps],
        table.column_names,
    )


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
