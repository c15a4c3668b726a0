"""Near-duplicate detection with MinHash LSH. Candidates are filtered by odd sketch and verified on full shingle sets.

Texts with identical shingle sets are merged first. Each distinct set is then compared with one leader from its buckets,
which groups even a very large cluster of near-duplicates in linear time. Templated pages can fill a bucket without
being near-duplicates, so buckets that remain oversized are pruned of sets that provably cannot match within them.
Finally, buckets that still contain multiple groups are searched exhaustively, in tiles of bounded size. Bucket size is
never capped, and a bucket's pairs are never materialized as rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from trackyard.algorithms.graphs import connected_components
from trackyard.algorithms.joins import skew_join, with_match_flag
from trackyard.algorithms.membership import bloom_anti_join, possibly_among
from trackyard.algorithms.ordering import top_per_group
from trackyard.llm.arrays import as_lists
from trackyard.llm.batches import add_columns, slice_batches
from trackyard.llm.shingle_sets import (
    MinHashSettings,
    verify_candidate_pairs,
    find_candidate_pairs,
    shingle_lists,
    shingle_sets,
    signatures,
)
from trackyard.session import cpu_bound_partition_count
from trackyard.sources.scratch import materialize, materialize_counted

_SIGNATURE = (
    "n_shingles bigint, set_digest binary, buckets array<bigint>, sketch array<bigint>"
)


def with_signatures(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_shingles``, ``set_digest``, LSH band ``buckets`` and an odd ``sketch`` of each full text, in one scan."""
    return add_columns(
        docs,
        ["text"],
        lambda: functools.partial(signatures, settings=settings),
        _SIGNATURE,
        keep,
    )


def find_similar_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    The similarity threshold is inclusive. Texts that are null or have no words produce no shingles and match nothing.
    Duplicate rows are preserved. A row with a null id joins its group but never supplies the component id. Empty input
    gives empty output, and other columns are ignored.
    """
    rows, sets = _group_shingle_sets(docs, settings)
    component_ids = sets.groupBy("group").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    joined = skew_join(
        rows,
        skew_join(sets.select("set_digest", "group"), component_ids, "group"),
        "set_digest",
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the smallest id in each group and all rows without words.

    Null ids sort last, and ties on id are broken by text hash. Duplicate rows that contain words are reduced to one.
    """
    representatives = (
        _group_shingle_sets(docs, settings)[1]
        .groupBy("group")
        .agg(to_json(F.min("identity")).alias("identity"))
    )
    has_words = coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    keyed = docs.select(
        to_json(_row_identity()).alias("identity"), struct("*").alias("row")
    )
    deduplicated = top_per_group(keyed, ["identity"], ["identity"], 1).join(
        representatives, "identity", "left_semi"
    )
    return deduplicated.select("row.*").union(docs.filter(~has_words))


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with duplicate ids and sorts the row to keep first.

    Joins use its JSON form, so that a window and a join on the key can share one shuffle.
    """
    return struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _group_shingle_sets(
    docs: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their ``set_digest``, and the distinct sets with their ``group`` and first ``identity``."""
    docs = docs.select(_row_identity().alias("identity"), "text")
    doc_signatures = with_signatures(docs, settings, ["identity"])
    doc_signatures = materialize(
        doc_signatures.withColumn("node", monotonically_increasing_id())
    )
    by_digest = doc_signatures.filter("n_shingles > 0").groupBy("set_digest")
    sets = materialize(
        by_digest.agg(F.min(struct("identity", "node")).alias("first")).select(
            "set_digest", "first.*"
        )
    )

    excluded_nodes, count = materialize_counted(
        doc_signatures.select("node").join(sets, "node", "left_anti")
    )
    members = _find_shared_buckets(
        bloom_anti_join(doc_signatures, excluded_nodes, count)
    )
    candidates = _with_texts(
        _prefilter_sets(
            doc_signatures.select("node", "identity", "n_shingles", "sketch"), members
        ),
        docs,
    )
    merges = _iter_group_merges(members, candidates, settings)

    rows = doc_signatures.select("identity.doc_id", "n_shingles", "set_digest")
    return rows, materialize(
        functools.reduce(
            _apply_group_merges, merges, sets.withColumn("group", col("node"))
        )
    )


def _iter_group_merges(
    members: DataFrame, contenders: DataFrame, settings: MinHashSettings
) -> Iterator[DataFrame]:
    """Yield the group merges from each pass over the buckets. Every node starts in its own group."""
    leader_merges = _linked(
        _build_leader_candidates(members, contenders, settings), contenders, settings
    )
    yield leader_merges

    members = _apply_group_merges(
        members.withColumn("group", col("node")), leader_merges
    ).drop("leader")
    members = materialize(members.join(contenders.select("node", "n_shingles"), "node"))
    is_oversized = col("stray_blocks") > settings.tiled_blocks
    plans, oversized_count = materialize_counted(
        _plan_bucket_tiles(members, settings), is_oversized
    )
    if oversized_count:
        members = with_match_flag(
            members, plans.filter(is_oversized).select("bucket"), "packed"
        )
        eligible = _prune_bucket_members(members.filter("packed"), contenders, settings)
        new_leader_merges = _linked(
            _apply_group_merges(
                _build_leader_candidates(eligible, contenders, settings), leader_merges
            ),
            contenders,
            settings,
        )
        yield new_leader_merges
        remaining = (
            members.filter("NOT packed")
            .unionByName(eligible.drop("leader"))
            .drop("packed")
        )
        members = materialize(_apply_group_merges(remaining, new_leader_merges))
        plans = materialize(_plan_bucket_tiles(members, settings))

    panels = _tile_panels(members, plans, contenders, settings)
    yield _linked(panels, _prefilter_sets(contenders, panels), settings)


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's smallest node as its ``leader``."""
    members = sets.select("node", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared, count = materialize_counted(bucket_stats.filter("size > 1").drop("size"))
    return materialize(
        skew_join(
            possibly_among(members, shared.select("bucket"), count),
            shared,
            "bucket",
            "inner",
        )
    )


def _prefilter_sets(sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the sets whose ``node`` is in ``wanted``, without shuffling them. A few false positives may remain."""
    nodes, count = materialize_counted(wanted.select("node").distinct())
    return possibly_among(sets, nodes, count)


def _with_texts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one text to each set. Nearly all other texts are filtered out during the scan."""
    sets, count = materialize_counted(sets.withColumn("identity", to_json("identity")))
    docs = possibly_among(
        docs.withColumn("identity", to_json("identity")), sets.select("identity"), count
    )
    return materialize(
        top_per_group(docs, ["identity"], ["identity"], 1)
        .join(sets, "identity")
        .drop("identity")
    )


def _build_leader_candidates(
    members: DataFrame, contenders: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Pair each set with its nearest leader in a two-node ``panel``, if their sketch distance is within the limit."""
    sketches = contenders.select("node", "sketch")
    pairs = (
        members.filter("node != leader")
        .select("node", "leader")
        .distinct()
        .join(sketches, "node")
    )
    xor_words = (
        col("sketch")[i].bitwiseXOR(col("other")[i])
        for i in range(settings.sketch_words)
    )
    sketch_pairs = skew_join(pairs, sketches.toDF("leader", "other"), "leader", "inner")
    close_pairs = sketch_pairs.withColumn("odd", sum(map(bit_count, xor_words))).filter(
        col("odd") <= settings.most_odd_bits
    )
    nearest = close_pairs.groupBy(col("node").alias("panel")).agg(
        F.min(struct("odd", "leader")).alias("best")
    )
    panels = nearest.select(
        "panel", explode(array("panel", "best.leader")).alias("node")
    )
    return panels.withColumn("group", col("node"))


def _prune_bucket_members(
    members: DataFrame, contenders: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep members that can still match in their bucket, and make its most representative member the new ``leader``.

    A shingle found in no other group is exclusive: it counts toward every union but no intersection. In the best case,
    a set shares all its remaining shingles with a set that has as few exclusive shingles as the leader. This upper
    bound on Jaccard similarity drops no matches, and each member's shingles are counted once across all its buckets.
    """
    nodes = members.select("node", "group").distinct()
    shingle_fn = functools.partial(shingle_lists, settings=settings)
    texts = _prefilter_sets(contenders, nodes).join(nodes, "node")
    sets = materialize(
        add_columns(
            texts, ["text"], lambda: shingle_fn, "shingles array<bigint>", nodes.columns
        )
    )
    node_shingles = sets.select("node", "group", explode("shingles").alias("shingle"))
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("is_shared")
    )
    shared = skew_join(
        node_shingles,
        materialize(shingle_flags.filter("is_shared")),
        "shingle",
        "left_semi",
    )
    shared_counts = materialize(
        members.join(shared.groupBy("node").agg(F.count("*").alias("shared")), "node")
    )

    exclusive_count = (col("n_shingles") - col("shared")).alias("own")
    leaders = shared_counts.groupBy("bucket").agg(
        F.min(struct(exclusive_count, "node")).alias("centre")
    )
    can_match = 100 * col("shared") >= settings.percent * (
        col("n_shingles") + col("centre.own")
    )
    eligible = skew_join(shared_counts, leaders, "bucket", "inner").filter(can_match)
    return materialize(
        eligible.select(*members.columns, col("centre.node").alias("leader"))
    )


def _plan_bucket_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each multi-group bucket's block counts for its largest group (``crowd``) and for the other groups."""
    load = greatest(
        lit(1 / settings.block_sets),
        least(col("n_shingles") / settings.block_shingles, lit(1)),
    )
    group_loads = members.groupBy("bucket", "group").agg(F.sum(load).alias("load"))
    bucket_loads = group_loads.groupBy("bucket").agg(
        F.sum("load").alias("load"), F.max(struct("load", "group")).alias("crowd")
    )
    largest_load = when(col("load") > 1, col("crowd.load")).otherwise(0)
    return bucket_loads.filter(col("load") > col("crowd.load")).select(
        "bucket",
        when(largest_load > 0, col("crowd.group")).alias("crowd"),
        ceil(col("load") - largest_load).alias("stray_blocks"),
        ceil(largest_load).alias("crowd_blocks"),
    )


def _tile_panels(
    members: DataFrame,
    plans: DataFrame,
    contenders: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Build a candidate list (``panel``) per tile from the sets whose sketches suggest a match in another group.

    A large bucket is hash-partitioned into blocks, with its largest group's blocks last. A tile is a pair of blocks,
    the first of which comes from outside that group, so the group's members are never compared with each other again.
    """
    in_largest = col("group") == col("crowd")
    other_blocks = col("stray_blocks")
    largest_blocks = col("crowd_blocks")
    block = when(
        in_largest, other_blocks + pmod(xxhash64("node"), largest_blocks)
    ).otherwise(pmod(xxhash64("node"), other_blocks))
    partner_count = when(in_largest, other_blocks).otherwise(
        other_blocks + largest_blocks
    )
    blocks = (
        skew_join(members, plans, "bucket", "inner")
        .join(contenders.select("node", "sketch"), "node")
        .groupBy("bucket", block.alias("block"), partner_count.alias("partners"))
        .agg(
            collect_list(struct("node", "group", "n_shingles", "sketch")).alias("sets")
        )
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            array(
                "bucket", least("block", "partner"), greatest("block", "partner")
            ).alias("tile"),
            "sets",
        )
    )
    panels = _repartition_and_sort(blocks, "tile").mapInArrow(
        functools.partial(_generate_candidates, settings),
        "panel array<struct<node: bigint, group: bigint>>",
    )
    # Deduplicate: sets that share one band usually share several, so many tiles produce the same candidate list.
    distinct = panels.select(sort_array("panel").alias("sets")).distinct()
    return materialize(
        distinct.withColumn("panel", monotonically_increasing_id()).select(
            "panel", inline("sets")
        )
    )


def _linked(
    panels: DataFrame, contenders: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Verify the candidate pairs in each ``panel`` and map each ``group`` to the smallest group connected to it."""
    texts = skew_join(panels, contenders, "node", "inner")
    candidates = texts.select(
        "text", "panel", struct("group", "n_shingles", "sketch").alias("set")
    )
    edges = _repartition_and_sort(candidates, "panel").mapInArrow(
        functools.partial(_verify_candidates, settings), "one bigint, other bigint"
    )
    return connected_components(edges).toDF("group", "merged")


def _apply_group_merges(rows: DataFrame, merged: DataFrame) -> DataFrame:
    return (
        skew_join(rows, merged, "group")
        .withColumn("group", coalesce("merged", "group"))
        .drop("merged")
    )


def _repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(
        cpu_bound_partition_count(rows.sparkSession), key
    ).sortWithinPartitions(key)


def _generate_candidates(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_panels() -> Iterator[pa.StructArray]:
        blocks = (
            block
            for batch in batches
            for block in zip(batch["tile"].to_pylist(), batch["sets"])
        )
        for _, tile in itertools.groupby(blocks, itemgetter(0)):
            sides = [sets.values for _, sets in tile]
            candidate_mask = find_candidate_pairs(sides[0], sides[-1], settings)
            if candidate_mask.any():
                candidates = pa.concat_arrays(
                    [
                        side.filter(candidate_mask.any(axis))
                        for side, axis in zip(sides, (1, 0))
                    ]
                )
                yield pa.RecordBatch.from_struct_array(candidates).select(
                    ["node", "group"]
                ).to_struct_array()

    for chunk in itertools.batched(iter_panels(), 100):
        yield pa.record_batch(
            {
                "panel": as_lists(
                    [len(panel) for panel in chunk], pa.concat_arrays(chunk)
                )
            }
        )


def _verify_candidates(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in slice_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], settings.shingle_words)
            for row, panel_id in enumerate(batch["panel"].to_pylist()):
                yield panel_id, hashes[offsets[row] : offsets[row + 1]], batch[
                    "set"
                ].slice(row, 1)

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, panel in itertools.groupby(iter_members(), itemgetter(0)):
            _, sets, metadata_rows = zip(*panel)
            metadata = pa.concat_arrays(metadata_rows)
            candidate_mask = find_candidate_pairs(metadata, metadata, settings)
            yield from verify_candidate_pairs(
                sets,
                metadata.field("group").to_numpy(),
                candidate_mask,
                settings.percent,
            )

    for chunk in itertools.batched(iter_edges(), 10_000):
        yield pa.record_batch(list(np.array(chunk).T), ["one", "other"])
