"""Fit and load a sharded trigram language model that scales with the corpus.

No n-gram is pruned or merged, and only frequent words are broadcast. The model is a folder of Elias-Fano tries,
roughly one per million training tokens. Each block of texts counts its trigrams locally and sends them in bundles to
the owning shards. The number of receivers per sender is capped to avoid small bundles; when there are more shards
than that, bundles are routed through intermediate shuffles that narrow the shard range. The shards then aggregate
the counts of their shared contexts and rare words, and build their tries.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token. Words are identified
by a 64-bit hash. Frequent words are shuffled as compact ids instead, which does not affect scores.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from trackyard.llm.arrays import lengths_to_offsets, find_runs
from trackyard.llm.batches import slice_batches
from trackyard.llm.bundles import (
    MESSAGE_SCHEMA,
    AddressedRows,
    BundleCodec,
    MessageHandler,
    group_by_address,
    shuffle_and_process_messages,
)
from trackyard.llm.frequencies import get_most_frequent
from trackyard.llm.ngram_trie import (
    END,
    FIRST_WORD,
    RARE,
    NgramTrie,
    Smoothing,
    Unigrams,
    split_counts,
)
from trackyard.llm.structures.files import mmap_structure, save_structure
from trackyard.llm.words import WHITESPACE_SPLIT_TABLE, hash_strings, split_words
from trackyard.session import cpu_bound_partition_count
from trackyard.sources import locations
from trackyard.sources.scratch import (
    materialize,
    scoped_path,
    scratch_scope,
    transient_shuffles,
)

_PARTS_PER_SHARD = 16
_SHARDS_PER_TASK = 4
_MAX_UNMERGED_KEYS = 1 << 21


@dataclass(frozen=True)
class RoutingSettings:
    """Text block size and maximum number of receivers per sender. Neither affects the results."""

    block_bytes: int = 4 << 20
    max_receivers: int = 512

    def strides(self, num_shards: int) -> list[int]:
        """Return the number of shards per address at each shuffle stage. The last stride is always 1."""
        num_shuffles = next(
            count
            for count in itertools.count(1)
            if self.max_receivers**count >= num_shards
        )
        return [
            math.ceil(num_shards ** (1 / num_shuffles)) ** power
            for power in reversed(range(num_shuffles))
        ]


@dataclass(frozen=True)
class ModelSettings:
    """Model settings. Only ``smoothing`` affects scores. ``shard_tokens`` is the approximate token count per trie.

    The ``numbered_words`` most frequent words get a broadcast id; the limit is raised if needed to cover all split
    contexts. It trades broadcast size against shuffle size.
    """

    smoothing: Smoothing = Smoothing()
    numbered_words: int = 1_000_000
    shard_tokens: int = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model stored in ``folder``, with its unigram table broadcast to the executors."""

    folder: str
    smoothing: Smoothing
    shared_unigrams: Broadcast

    @property
    def unigrams(self) -> Unigrams:
        return Unigrams(*self.shared_unigrams.value)

    @property
    def train_tokens(self) -> int:
        return self.unigrams.tokens

    def trie(self, shard: int) -> NgramTrie:
        return mmap_structure(
            NgramTrie, locations.child(self.folder, f"trie-{shard}.arrow")
        )


class TokenBlock:
    """A tokenized batch of texts, with the two preceding tokens for each position."""

    def __init__(self, texts: pa.Array, frequent_hashes: pd.Index):
        words = split_words(texts, WHITESPACE_SPLIT_TABLE)
        vocabulary, word_indices = words.numbered()
        hashes = hash_strings(vocabulary).view(np.int64)
        frequent_indices = frequent_hashes.get_indexer(hashes)
        tokens = np.where(frequent_indices < 0, hashes, frequent_indices + FIRST_WORD)[
            word_indices
        ]
        self.lengths = words.counts + 1
        self.tokens = np.insert(tokens, lengths_to_offsets(words.counts)[1:], END)
        self.contexts = np.roll(self.tokens, 1)
        self.earlier = np.where(self.contexts == END, END, np.roll(self.tokens, 2))


def route_trigrams(
    unigrams: Unigrams, stride: int, rows: Sequence[np.ndarray]
) -> list[AddressedRows]:
    """Route (trigram, value) rows to their shards. Rare-word hashes use separate columns to keep the ids compact."""
    *trigrams, values = rows
    addresses = unigrams.shards_of(*trigrams[1:]) // stride
    ids = list(map(unigrams.ids, trigrams))
    rare_indices = (np.flatnonzero(column == RARE) for column in ids)
    return [
        (addresses, [*ids, values]),
        *(
            (addresses[idx], [tokens[idx]])
            for tokens, idx in zip(trigrams, rare_indices)
        ),
    ]


def decode_routed_trigrams(columns: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
    """Decode the rows produced by ``route_trigrams``, restoring rare-word hashes in place."""
    for ids, hashes in zip(columns[:3], columns[4:], strict=True):
        ids[ids == RARE] = hashes
    return columns[:4]


def fit_language_model(
    docs_df: DataFrame,
    folder: str,
    settings: ModelSettings = ModelSettings(),
    routing: RoutingSettings = RoutingSettings(),
) -> LanguageModel:
    """Fit a model on the full text of each row in ``docs_df`` and write it to the new ``folder``.

    Null or empty text counts as one end token, duplicate rows are all counted, and other columns are ignored. A model
    fitted on an empty table scores every text as 0. Each pass removes its shuffle files, so only the model stays on disk.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select("text")
    folder = locations.require_new_folder(spark, folder)
    with scratch_scope(spark), transient_shuffles(spark):
        unigrams = _count_unigrams(texts_df, settings)
        model = LanguageModel(
            folder, settings.smoothing, spark.sparkContext.broadcast(tuple(unigrams))
        )
        tallies = _ShardCountStore(
            locations.qualify_location(spark, scoped_path(spark, "tallies"))
        )
        unigrams = unigrams._replace(
            fan_outs=_count_trigrams(texts_df, model, routing, tallies)
        )
        model = replace(
            model, shared_unigrams=spark.sparkContext.broadcast(tuple(unigrams))
        )
        histories_df = _aggregate_histories(spark, model, routing, tallies)
        written_shards_df = histories_df.mapInArrow(
            functools.partial(_write_tries, model, tallies), "shard bigint"
        )
        written_shards_df.write.format("noop").mode("append").save()

    save_structure(settings.smoothing, folder, "smoothing.arrow")
    save_structure(unigrams, folder, "unigrams.arrow")
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by a previously completed run."""
    folder = locations.qualify_location(spark, folder)
    unigrams = mmap_structure(Unigrams, locations.child(folder, "unigrams.arrow"))
    smoothing = mmap_structure(Smoothing, locations.child(folder, "smoothing.arrow"))
    return LanguageModel(
        folder, smoothing, spark.sparkContext.broadcast(tuple(unigrams))
    )


@dataclass(frozen=True)
class _ShardCountStore:
    """Stages each shard's summed counts in a shared folder while split contexts are aggregated across shards."""

    folder: str

    def save(self, kind: str, shard: int, columns: Sequence[np.ndarray]) -> None:
        save_structure(
            (np.frombuffer(BundleCodec().pack(*columns), np.uint8),),
            self.folder,
            f"{kind}-{shard}.arrow",
        )

    def load(self, kind: str, shard: int) -> list[np.ndarray]:
        return BundleCodec().unpack(
            mmap_structure(
                np.ndarray, locations.child(self.folder, f"{kind}-{shard}.arrow")
            )
        )


class _CountAggregator:
    """Sums counts by key, periodically merging buffered rows so memory scales with the number of distinct keys."""

    def __init__(
        self, num_key_columns: int = 1, key_fn: Callable[..., np.ndarray] = np.asarray
    ):
        self.pieces = [np.zeros((num_key_columns + 1, 0), np.int64)]
        self.waiting = 0
        self.key_of = key_fn

    def add(self, *rows: np.ndarray) -> None:
        self.pieces.append(rows)
        self.waiting += len(rows[0])
        if self.waiting > max(_MAX_UNMERGED_KEYS, len(self.pieces[0][0])):
            self.totals()

    def totals(self) -> list[np.ndarray]:
        self.pieces = [list(map(np.concatenate, zip(*self.pieces)))]
        self.pieces, self.waiting = [_sum_by_key(self.key_of, self.pieces[0])], 0
        return self.pieces[0]


def _sum_by_key(
    key_fn: Callable[..., np.ndarray], rows: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Sum counts by key and sort the result by key. The last column holds the counts; the others form the key."""
    *key_columns, counts = rows
    keys = key_fn(*key_columns)
    order = np.argsort(keys)
    run_starts = find_runs(keys[order])[0]
    unique_indices = order[run_starts]
    return [
        *(column[unique_indices] for column in key_columns),
        np.add.reduceat(counts[order], run_starts),
    ]


def _count_unigrams(texts_df: DataFrame, settings: ModelSettings) -> Unigrams:
    """Compute exact word counts and assign ids to the most frequent words."""
    partial_counts_df = texts_df.mapInArrow(_count_words, "hash bigint, count bigint")
    counts_df = materialize(
        partial_counts_df.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    part_tokens = max(1, settings.shard_tokens // _PARTS_PER_SHARD)
    num_texts = texts_df.count()
    totals_df = counts_df.agg(
        coalesce(F.sum("count"), lit(0)),
        F.count("*"),
        count_if(col("count") >= part_tokens),
    )
    num_words, num_distinct, num_split_contexts = totals_df.first()
    frequent_words = get_most_frequent(
        counts_df, max(settings.numbered_words, num_split_contexts)
    )
    return Unigrams(
        hashes=frequent_words.rows["hash"].to_numpy(),
        counts=np.concatenate(
            [[num_texts, 0], frequent_words.rows["count"].to_numpy()]
        ),
        distinct=num_distinct + (num_texts > 0),
        distinct_rare=frequent_words.other_keys,
        shards=(num_words + num_texts) // settings.shard_tokens + 1,
        part_tokens=part_tokens,
        tokens=num_words + num_texts,
        fan_outs=np.zeros(FIRST_WORD + num_split_contexts, np.int64),
    )


def _count_trigrams(
    texts_df: DataFrame,
    model: LanguageModel,
    routing: RoutingSettings,
    tallies: _ShardCountStore,
) -> np.ndarray:
    """Aggregate and save each shard's trigram counts, and return the fan-outs of the split contexts."""
    first_stride, *relay_strides = routing.strides(model.unigrams.shards)
    counts_df = texts_df.mapInArrow(
        functools.partial(
            _emit_trigram_counts, model, routing.block_bytes, first_stride
        ),
        MESSAGE_SCHEMA,
    )
    for stride in relay_strides:
        counts_df = shuffle_and_process_messages(
            counts_df, functools.partial(_count_relay, model, stride)
        )
    partitioned_df = _partition_by_shard(counts_df, model, columns=7)
    fan_outs_df = partitioned_df.mapInArrow(
        functools.partial(_save_shard_counts, model, tallies),
        "context bigint, fan_out bigint",
    )
    contexts, sums = fan_outs_df.groupBy("context").sum("fan_out").toArrow()
    fan_outs = np.zeros_like(model.unigrams.fan_outs)
    fan_outs[contexts.to_numpy()] = sums.to_numpy()
    return fan_outs


def _aggregate_histories(
    spark: SparkSession,
    model: LanguageModel,
    routing: RoutingSettings,
    tallies: _ShardCountStore,
) -> DataFrame:
    """Return the global counts of the split histories and rare successors that each shard needs.

    The shard that owns a history as a bigram sums its partial counts, then sends the totals to the contributing shards
    and to itself. In both directions, the first column of each row is the destination shard.
    """
    first_stride, *relay_strides = routing.strides(model.unigrams.shards)

    def route_to_shards(messages_df: DataFrame, columns: int) -> DataFrame:
        for stride in relay_strides:
            messages_df = shuffle_and_process_messages(
                messages_df, functools.partial(_shard_relay, stride)
            )
        return _partition_by_shard(messages_df, model, columns)

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            histories = tallies.load("histories", shard)
            owners = model.unigrams.shards_of(*histories[:2])
            yield BundleCodec().deal(
                shard,
                [
                    (
                        owners // first_stride,
                        [owners, np.full_like(owners, shard), *histories],
                    )
                ],
            )

    def emit_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (
            senders,
            earlier_tokens,
            contexts,
            *partial_counts,
        ) in _collect_shard_rows(batches):
            keys = model.unigrams.trigram_keys(
                earlier_tokens, contexts, np.zeros_like(contexts)
            )
            _, unique_indices, history_indices = np.unique(
                keys, return_index=True, return_inverse=True
            )
            sums = (
                np.bincount(history_indices, counts).astype(np.int64)[history_indices]
                for counts in partial_counts
            )
            columns = [
                np.append(column, column[unique_indices])
                for column in (earlier_tokens, contexts, *sums)
            ]
            receivers = np.append(senders, np.full_like(unique_indices, shard))
            yield BundleCodec().deal(
                shard, [(receivers // first_stride, [receivers, *columns])]
            )

    shards_df = spark.range(
        model.unigrams.shards,
        numPartitions=min(model.unigrams.shards, _num_shard_tasks(spark, model)),
    )
    return route_to_shards(
        route_to_shards(
            shards_df.mapInArrow(emit_partials, MESSAGE_SCHEMA), 6
        ).mapInArrow(emit_totals, MESSAGE_SCHEMA),
        5,
    )


def _num_shard_tasks(spark: SparkSession, model: LanguageModel) -> int:
    return max(
        min(cpu_bound_partition_count(spark), model.unigrams.shards),
        model.unigrams.shards // _SHARDS_PER_TASK,
    )


def _partition_by_shard(
    messages_df: DataFrame, model: LanguageModel, columns: int
) -> DataFrame:
    """Partition and sort messages by shard. Each shard also gets a placeholder with ``columns`` empty columns."""
    spark = messages_df.sparkSession
    empty_bundle = BundleCodec().pack(*np.zeros((columns, 0), np.int64))
    placeholders_df = spark.range(model.unigrams.shards).select(
        "id", lit(0), lit(empty_bundle)
    )
    return (
        messages_df.union(placeholders_df)
        .repartition(_num_shard_tasks(spark, model), "address")
        .sortWithinPartitions("address")
    )


def _shard_relay(stride: int) -> MessageHandler:
    return lambda _, columns: [(columns[0] // stride, columns)]


def _collect_shard_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each shard with all rows routed to it, dropping the destination column."""
    codec = BundleCodec()
    for shard, messages in group_by_address(batches):
        _, *columns = zip(*(codec.unpack(bundle) for _, _, bundle in messages))
        yield shard, list(map(np.concatenate, columns))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        aggregator = _CountAggregator()
        for chunk in slice_batches([batch]):
            vocabulary, counts = (
                split_words(chunk.column(0), WHITESPACE_SPLIT_TABLE)
                .values.value_counts()
                .flatten()
            )
            aggregator.add(hash_strings(vocabulary).view(np.int64), counts.to_numpy())
        yield pa.record_batch(list(aggregator.totals()), ["hash", "count"])


def _emit_trigram_counts(
    model: LanguageModel,
    block_bytes: int,
    stride: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = BundleCodec()
    frequent_hashes = pd.Index(model.unigrams.hashes)
    for chunk in slice_batches(batches, block_bytes):
        block = TokenBlock(chunk.column(0), frequent_hashes)
        rows = [block.earlier, block.contexts, block.tokens, np.ones_like(block.tokens)]
        trigrams = _sum_by_key(model.unigrams.trigram_keys, rows)
        yield codec.deal(0, route_trigrams(model.unigrams, stride, trigrams))


def _count_relay(model: LanguageModel, stride: int) -> MessageHandler:
    def aggregate_and_route(_: int, columns: list[np.ndarray]) -> list[AddressedRows]:
        trigrams = _sum_by_key(
            model.unigrams.trigram_keys, decode_routed_trigrams(columns)
        )
        return route_trigrams(model.unigrams, stride, trigrams)

    return aggregate_and_route


def _save_shard_counts(
    model: LanguageModel, tallies: _ShardCountStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = BundleCodec()
    for shard, messages in group_by_address(batches):
        aggregator = _CountAggregator(3, model.unigrams.trigram_keys)
        for _, columns in codec.helpings(messages):
            aggregator.add(*decode_routed_trigrams(columns))
        trigrams = aggregator.totals()
        fan_outs, histories = split_counts(trigrams, model.unigrams)
        tallies.save("trigrams", shard, trigrams)
        tallies.save(
            "histories",
            shard,
            list(
                map(
                    np.append,
                    histories,
                    _count_rare_successors(trigrams, model.unigrams),
                )
            ),
        )
        yield pa.record_batch(fan_outs, ["context", "fan_out"])


def _count_rare_successors(
    trigrams: Sequence[np.ndarray], unigrams: Unigrams
) -> list[np.ndarray]:
    """Count a shard's rare successor words, encoded as histories with the sentinel context ``RARE`` (not a real token).

    The global counts of these words are not broadcast, so they are aggregated along with the real histories.
    """
    is_rare = unigrams.is_rare(trigrams[2])
    hashes, counts = _sum_by_key(
        np.asarray, [column[is_rare] for column in trigrams[2:]]
    )
    return [hashes, np.full_like(hashes, RARE), np.zeros_like(hashes), counts]


def _write_tries(
    model: LanguageModel, tallies: _ShardCountStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, totals in _collect_shard_rows(batches):
        trigrams, is_rare = tallies.load("trigrams", shard), totals[1] == RARE
        rare_successors = (totals[0][is_rare], totals[3][is_rare])
        histories = [column[~is_rare] for column in totals]
        trie = NgramTrie.estimate(
            trigrams, rare_successors, histories, model.unigrams, model.smoothing
        )
        save_structure(trie, model.folder, f"trie-{shard}.arrow")
        yield pa.record_batch({"shard": [shard]})
