"""Test that shards are balanced, duplicate texts are co-located where possible, and resharding moves few records."""

import zlib
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql.functions import collect_list, count_distinct

from tests.comparison import rows_of
from tests.llm.corpus import assert_rows_preserved, create_edge_case_docs, documents
from trackyard.llm import queries, sharding
from trackyard.llm.sharding import SlotMap, assign_shards, rebalance, with_hash_and_size


def create_weighted_records(spark, text_expr: str):
    return with_hash_and_size(
        spark.range(20_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


def shard_skew_ratio(records, slot_map) -> float:
    sizes = dict(
        assign_shards(records, slot_map).groupBy("shard").sum("size").collect()
    )
    assert sizes.keys() == set(range(slot_map.shards))
    return max(sizes.values()) / min(sizes.values())


def test_balances_shard_sizes_and_colocates_duplicate_texts(spark):
    records = create_weighted_records(
        spark, "repeat(string(id % 7000), if(id % 7000 < 10, 9000, id % 7000 % 50))"
    )
    slot_map = rebalance(records, SlotMap.round_robin(16))
    assert shard_skew_ratio(records, slot_map) < 1.01
    shards_per_text = (
        assign_shards(records, slot_map)
        .groupBy("text")
        .agg(count_distinct("shard").alias("shards"))
    )
    assert shards_per_text.filter("shards > 1").isEmpty()


def test_spreads_hot_key_across_shards(spark):
    records = create_weighted_records(spark, "if(id % 3 = 0, 'copied', string(id))")
    slot_map = rebalance(records, SlotMap.round_robin(16))
    assert (
        len(slot_map.spread_texts) == 1 and shard_skew_ratio(records, slot_map) < 1.01
    )


@pytest.mark.parametrize(
    ("shards", "most_moved"), [(16, 0.005), (17, 1.1 / 17), (12, 1.1 * 4 / 16)]
)
def test_resharding_data_movement_is_near_minimal(spark, output, shards, most_moved):
    records = create_weighted_records(spark, "string(id)")
    old_map_path = sharding.save_slot_map(
        spark, rebalance(records, SlotMap.round_robin(16)), output
    )
    sharding.save_slot_map(
        spark, rebalance(records, sharding.load_slot_map(spark, output), shards), output
    )
    old_map, new_map = (
        sharding.load_slot_map(spark, path) for path in (old_map_path, output)
    )
    assert (old_map.version, new_map.version) == (1, 2) and shard_skew_ratio(
        records, new_map
    ) < 1.01
    assert (
        sharding.find_moved_records(records, old_map, new_map).count()
        <= most_moved * 20_000
    )


def reference_shard_assignments(
    owners: tuple, sizes: list[int], n_shards: int
) -> list[int]:
    """Return each slot's rebalanced shard. Load is bytes, then slot count; ties go to the lowest slot or shard ID."""
    weights = [size + Fraction(1, len(sizes)) for size in sizes]
    slots_by_size_desc = sorted(
        range(len(sizes)), key=lambda slot: (-sizes[slot], slot)
    )
    assignments = {}

    def get_load(shard):
        return sum(
            weights[slot] for slot, owner in assignments.items() if owner == shard
        )

    for slot in slots_by_size_desc:
        current_load = get_load(owners[slot])
        if owners[slot] < n_shards and (
            current_load == 0
            or (current_load + weights[slot]) * n_shards <= sum(weights)
        ):
            assignments[slot] = owners[slot]
    for slot in slots_by_size_desc:
        assignments.setdefault(slot, min(range(n_shards), key=get_load))
    return [assignments[slot] for slot in range(len(sizes))]


def test_slot_map_matches_reference_with_tied_slot_sizes(spark):
    texts, slot_map = [f"{i:03d}" for i in range(150)], SlotMap.round_robin(4, 64)
    slots = [xxhash.xxh64_intdigest(text.encode(), 42) % 64 for text in texts]
    records = with_hash_and_size(documents(spark, texts))
    for n_shards in (4, 7, 3):
        expected = reference_shard_assignments(
            slot_map.owners, [4 * slots.count(slot) for slot in range(64)], n_shards
        )
        slot_map = rebalance(records, slot_map, n_shards)
        assert list(slot_map.owners) == expected
    assert [
        row.shard for row in sorted(assign_shards(records, slot_map).collect())
    ] == [expected[s] for s in slots]


def test_sharding_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_docs(spark, "size", "SHARD", "position", "number", "_slice")
    records = with_hash_and_size(docs)
    numbered_df = sharding.number_within_shards(
        assign_shards(records, rebalance(records, SlotMap.round_robin(3, 64)))
    )
    assert_rows_preserved(numbered_df, docs)
    assert (
        numbered_df.filter("shard BETWEEN 0 AND 2")
        .select("shard", "position")
        .distinct()
        .count()
        == docs.count()
    )
    assert sorted(rebalance(records.limit(0), SlotMap.round_robin(2, 6), 3).owners) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    with pytest.raises(ValueError, match="between 1 and 6"):
        rebalance(records, SlotMap.round_robin(2, 6), 7)


def test_shard_assignment_query_numbers_rows_without_gaps(
    spark, tmp_path, many_partitions
):
    texts = [None, "", "é", *map(str, range(500))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.shard_assignment(spark, str(tmp_path))
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in enumerate(encoded)
    ]
    assert sorted(rows_of(result, "doc_id", "size", "text_crc32")) == expected
    for _, slots in result.groupBy("shard").agg(collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))
