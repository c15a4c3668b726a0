"""Size-balanced sharding using a fixed number of virtual slots.

Each record has a stable hash to one of a few thousand virtual slots. A small versioned map assigns slots to shards,
so rebalancing or changing the shard count updates the map and moves only the records in reassigned slots.

The slot is derived from the text hash, which co-locates identical texts. If the duplicates of one text exceed the
target shard size, co-locating them would cause skew. The map tracks these hot keys, and they are salted by id.
"""

from __future__ import annotations

import heapq
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from trackyard.algorithms.ordering import with_row_number
from trackyard.sources import versions
from trackyard.sources.tables import from_records

VIRTUAL_SLOTS = 4096
_MAP_SCHEMA = "version int, shards int, owners array<int>, spread_texts array<bigint>"


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards, plus the hot text hashes that are salted across all slots."""

    version: int
    shards: int
    owners: tuple[int, ...]
    spread_texts: tuple[int, ...] = ()

    @classmethod
    def round_robin(cls, num_shards: int, num_slots: int = VIRTUAL_SLOTS) -> SlotMap:
        """Create the initial round-robin map, used before slot sizes are known."""
        return cls(0, num_shards, tuple(slot % num_shards for slot in range(num_slots)))

    def virtual_slot(self) -> Column:
        is_salted = col("text_hash").isin(*self.spread_texts)
        key = when(
            is_salted, xxhash64("text_hash", col("doc_id").cast("bigint"))
        ).otherwise(col("text_hash"))
        return pmod(key, lit(len(self.owners))).cast("int")


def with_hash_and_size(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` and ``size``, the text's UTF-8 byte length (0 for null) plus one separator byte."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.withColumns(
        {"text_hash": xxhash64(text), "size": octet_length(text).cast("bigint") + 1}
    )


def rebalance(
    records: DataFrame, current: SlotMap, num_shards: int | None = None
) -> SlotMap:
    """Return the next map version, balancing ``records`` from ``with_hash_and_size`` while moving few slots.

    Only the slot sizes and fewer than ``num_shards`` hot keys are collected to the driver. Empty input is balanced
    by slot count instead. Ties are broken by the lowest slot and shard, so the result is deterministic.
    """
    num_shards = current.shards if num_shards is None else num_shards
    if not 0 < num_shards <= len(current.owners):
        raise ValueError(
            f"The number of shards must be between 1 and {len(current.owners)}, the number of slots."
        )
    sizes = _bytes_per_slot(records, current)
    target_size = sum(sizes) / num_shards
    if oversized_slots := [
        slot for slot, size in enumerate(sizes) if size > target_size
    ]:
        by_text_hash = records.filter(
            current.virtual_slot().isin(oversized_slots)
        ).groupBy("text_hash")
        hot_keys = by_text_hash.agg(F.sum("size").alias("size")).filter(
            col("size") > target_size
        )
        hashes_to_salt = {
            *current.spread_texts,
            *(row.text_hash for row in hot_keys.collect()),
        }
        current = replace(current, spread_texts=tuple(sorted(hashes_to_salt)))
        sizes = _bytes_per_slot(records, current)
    return SlotMap(
        current.version + 1,
        num_shards,
        _rebalance_slots(current.owners, sizes, num_shards),
        current.spread_texts,
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to records from ``with_hash_and_size``, without a shuffle.

    Rows with null ids or texts are assigned normally, and duplicate rows are preserved in the same shard. Empty
    input returns an empty result. Existing columns with these names are overwritten.
    """
    slot_to_shard = from_json(lit(str(list(slot_map.owners))), "array<int>")
    with_slots = records.withColumn("virtual_slot", slot_map.virtual_slot())
    return with_slots.withColumn("shard", slot_to_shard[col("virtual_slot")])


def number_within_shards(records: DataFrame, output_col: str = "position") -> DataFrame:
    """Add consecutive 0-based row numbers per shard, ordered by virtual slot and id, avoiding a single-task sort."""
    order = ["virtual_slot", "doc_id", "text_hash"]
    numbered = with_row_number(
        records.select("shard", *order, struct("*").alias("row")),
        ["shard"],
        order,
        "number",
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in records.columns
        if name.lower() != output_col.lower()
    ]
    return numbered.select(*passthrough_cols, (col("number") - 1).alias(output_col))


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the hashed records whose shard differs between the maps, with ``earlier_shard`` and the new ``shard``."""
    old_assignments = assign_shards(records, old_map).withColumn(
        "earlier_shard", col("shard")
    )
    return assign_shards(old_assignments, new_map).filter(
        col("shard") != col("earlier_shard")
    )


def save_slot_map(spark: SparkSession, slot_map: SlotMap, location: str) -> str:
    """Save the map as a new version at ``location``, retaining earlier versions, and return its directory."""
    return versions.save_version(
        spark, from_records(spark, [astuple(slot_map)], _MAP_SCHEMA).write, location
    )


def load_slot_map(spark: SparkSession, location: str) -> SlotMap:
    """Load the latest map at ``location``, or a specific version if given its directory."""
    row = (
        spark.read.schema(_MAP_SCHEMA)
        .parquet(versions.resolve_current_location(spark, location))
        .first()
    )
    return SlotMap(row.version, row.shards, tuple(row.owners), tuple(row.spread_texts))


def _bytes_per_slot(records: DataFrame, slot_map: SlotMap) -> list[int]:
    size_by_slot = dict(
        records.groupBy(slot_map.virtual_slot()).agg(F.sum("size")).collect()
    )
    return [size_by_slot.get(slot, 0) for slot in range(len(slot_map.owners))]


def _rebalance_slots(
    owners: tuple[int, ...], sizes: list[int], num_shards: int
) -> tuple[int, ...]:
    """Keep each shard's slots up to the target load and move the rest, largest first, to the least-loaded shard."""
    # Add a small constant to each weight so that empty slots are also distributed evenly.
    weights = [size * len(sizes) + 1 for size in sizes]
    target_load = sum(weights) / num_shards
    new_owners = list(owners)
    loads = [0] * num_shards
    unassigned_slots = []
    for slot in sorted(range(len(owners)), key=lambda slot: -weights[slot]):
        owner = owners[slot]
        if owner < num_shards and (
            not loads[owner] or loads[owner] + weights[slot] <= target_load
        ):
            loads[owner] += weights[slot]
        else:
            unassigned_slots.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], new_owners[slot]))
    return tuple(new_owners)
