"""Near-duplicate detection using SimHash (Charikar, 2002) and sharded BK-trees.

Exact duplicates share a fingerprint and are deduplicated before the search. Distinct fingerprints are sharded so that
any two within the search radius share a shard. Each shard is indexed as a BK-tree, which is joined to its probes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from trackyard.algorithms.graphs import connected_components
from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.ordering import top_per_group
from trackyard.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from trackyard.llm.batches import add_columns, slice_batches
from trackyard.llm.structures.bk_tree import BKForest, build_trees
from trackyard.llm.words import WHITESPACE_SPLIT_TABLE, hash_strings, split_words
from trackyard.session import resize_partitions
from trackyard.sources.scratch import materialize, materialize_counted

_SHINGLES_PER_BATCH = 1 << 15
_PROBES_PER_TASK = 100_000


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. Only the first two affect results; the others cap the nodes per tree and per broadcast."""

    shingle_words: int = 3
    max_distance: int = 2
    max_tree_nodes: int = 4096
    max_broadcast_nodes: int = 500_000


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority vote over the XXH64 hashes of the text's shingles.

    Every occurrence of a shingle counts, and ties resolve to 0. A text shorter than ``shingle_words`` forms a single
    shingle. Null texts and texts without words get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_compute_fingerprints(texts, shingle_words)]

    return add_columns(
        docs, ["text"], lambda: fingerprint_batch, "fingerprint bigint", keep
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and the component id is the minimum ``doc_id``
    in the connected component. Null texts and texts without words are matched normally. Duplicate rows are preserved.
    Rows with null ids belong to a component but are ignored when choosing its id. Empty input returns an empty
    result, and other columns are ignored.
    """
    fingerprinted = materialize(
        with_fingerprints(docs, settings.shingle_words, ["doc_id"])
    )
    return _with_components(fingerprinted, settings).drop("group")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, preserving all columns regardless of name.

    Null ids sort last, ties on id are broken by text hash, and identical rows are deduplicated.
    """
    row_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    keyed_docs = docs.select(row_key.alias("identity"), "doc_id", "text")
    fingerprinted = materialize(
        with_fingerprints(keyed_docs, settings.shingle_words, ["doc_id", "identity"])
    )
    groups = _with_components(fingerprinted, settings).groupBy("group")
    # Serialize the key to a string so the window and the join can share one shuffle of the documents.
    canonical_keys = groups.agg(to_json(F.min("identity")).alias("key"))
    keyed_rows = docs.select(to_json(row_key).alias("key"), struct("*").alias("row"))
    return (
        top_per_group(keyed_rows, ["key"], ["key"], 1)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def find_fingerprint_links(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``high``/``low`` edges between distinct fingerprints with the same connectivity as all matching pairs.

    The trees are broadcast if their total node count is within ``max_broadcast_nodes``; otherwise a sort-merge join
    is used. In both cases, the probes for a large tree are split into several batches.
    """
    members, num_nodes = _shard_members(fingerprints, settings)
    shard_nodes = members.groupBy("shard").agg(
        sort_array(collect_list("fingerprint")).alias("nodes")
    )
    trees = shard_nodes.select("nodes", "shard").mapInArrow(
        _build_tree_batches, "shard bigint, nodes array<bigint>, parents array<int>"
    )
    salt = pmod(
        xxhash64("fingerprint"), ceil(8 * col("members") / settings.max_tree_nodes)
    )
    probes = members.groupBy("shard", salt).agg(
        collect_list("fingerprint").alias("probes")
    )
    trees = resize_partitions(trees, num_nodes)
    trees = (
        broadcast(trees)
        if num_nodes <= settings.max_broadcast_nodes
        else trees.hint("merge")
    )
    search_inputs = resize_partitions(
        probes.join(trees, "shard"), num_nodes, _PROBES_PER_TASK
    )
    search = functools.partial(_search, settings.max_distance)
    return search_inputs.select("nodes", "parents", "probes").mapInArrow(
        search, "high bigint, low bigint"
    )


def _with_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Add ``component_id`` and ``group``, the minimum fingerprint in the row's connected component."""
    distinct = materialize(
        docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_fingerprint_links(distinct, settings)).toDF(
        "fingerprint", "group"
    )
    grouped = distinct.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_join(grouped.drop("first_id"), component_ids, "group")
    return skew_join(docs, component_lookup, "fingerprint").select(
        *docs.columns, "component_id", "group"
    )


def _shard_members(
    fingerprints: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, int]:
    """Return rows of ``shard``, ``fingerprint`` and ``members`` (the shard size, at least 2), and the row count.

    The bits are split into ``max_distance + 1`` blocks, so by the pigeonhole principle two matching fingerprints
    agree on a full block and share its shard. A shard too large for one tree is split recursively on its remaining
    free bits. This terminates because fewer free bits allow fewer distinct fingerprints.
    """
    num_blocks = settings.max_distance + 1
    free_bits = col("free_bits")
    fits_in_tree = col("members") <= max(
        settings.max_tree_nodes, 2**settings.max_distance
    )
    pending = fingerprints.select(
        "fingerprint", lit(-1).cast("bigint").alias("free_bits")
    )
    masks, finalized, num_nodes = [-1], [], 0
    while masks:
        submasks = create_map(
            *(
                lit(x)
                for mask in masks
                for x in (mask, _leave_one_block_out(mask, num_blocks))
            )
        )
        exploded = pending.select(
            "fingerprint", explode(submasks[free_bits]).alias("free_bits")
        )
        exploded = exploded.distinct() if finalized else exploded
        exploded = exploded.withColumn(
            "shard", xxhash64(free_bits, col("fingerprint").bitwiseOR(free_bits))
        )
        shard_sizes = (
            exploded.groupBy("shard")
            .agg(count("*").alias("members"))
            .filter(col("members") > 1)
        )
        level, num_finalized = materialize_counted(
            skew_join(exploded, shard_sizes, "shard", "inner"), fits_in_tree
        )
        finalized.append(level.filter(fits_in_tree))
        num_nodes, pending = num_nodes + num_finalized, level.filter(~fits_in_tree)
        masks = [
            row.free_bits for row in pending.select(free_bits).distinct().collect()
        ]
    return functools.reduce(DataFrame.unionByName, finalized), num_nodes


def _leave_one_block_out(free_bits: int, num_blocks: int) -> np.ndarray:
    """Split ``free_bits`` into blocks and return one mask per block, with that block's bits cleared."""
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    bits = bits[bits & free_bits != 0]
    return np.array(
        [
            free_bits ^ np.bitwise_or.reduce(bits[i::num_blocks])
            for i in range(num_blocks)
        ],
        np.int64,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
    row_indices = lengths_to_row_indices(counts)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        rows = row_indices[batch]
        shingles = as_lists(
            widths[rows], words.values.take(concat_ranges(starts[batch], widths[rows]))
        )
        bits = np.unpackbits(
            hash_strings(pc.binary_join(shingles, " ")).view(np.uint8),
            bitorder="little",
        )
        run_starts = find_runs(rows)[0]
        # Pack four 16-bit counters into each 64-bit word to sum them in a single addition.
        lanes = bits.astype(np.uint16).view(np.uint64).reshape(-1, 16)
        bit_counts[rows[run_starts]] += np.add.reduceat(lanes, run_starts).view(
            np.uint16
        )
    return np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view(
        np.int64
    )


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        nodes, sizes = _flatten_lists(batch["nodes"])
        parents = as_lists(sizes, build_trees(nodes, sizes).astype(np.int32))
        yield pa.record_batch(
            {"shard": batch["shard"], "nodes": batch["nodes"], "parents": parents}
        )


def _search(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        (nodes, sizes), (parents, _), (probes, probe_counts) = map(
            _flatten_lists, batch.columns
        )
        for left, right in BKForest(nodes, parents, sizes).within(
            probes, lengths_to_row_indices(probe_counts), radius
        ):
            yield pa.record_batch(
                _spanning_links(left[left > right], right[left > right]),
                ["high", "low"],
            )


def _spanning_links(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce the pairs to a spanning forest that links each fingerprint to the minimum in its connected component."""
    values, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(values))
    while not np.array_equal(*roots[endpoints]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    has_parent = roots != np.arange(len(values))
    return [values[has_parent], values[roots[has_parent]]]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
