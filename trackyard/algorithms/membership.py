"""Map-side row filtering with a size-bounded Bloom filter, built and probed using native Spark expressions."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 << 20
FILTER_BYTES_SETTING = "spark.trackyard.maxFilterBytes"

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# With fewer bits per key, the false positive rate would exceed 5/6.
_MIN_BITS_PER_KEY = 2


def possibly_among(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, including null keys, with a false positive rate of about 0.1%.

    ``df`` is not shuffled, so use this before an expensive step or an exact join. The key columns must have the same
    names and types on both sides, and ``key_count`` only sizes the filter. The split-block Bloom filter
    (Putze et al., 2007) has one row per block, is broadcast, and never exceeds ``spark.trackyard.maxFilterBytes``.
    Exceeding its capacity raises the false positive rate; once it would be ineffective, all rows are returned.
    """
    return _probe_bloom_filter(df, keys_df, key_count, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Run an exact anti-join for wide rows with few matches. Scans ``df`` twice and shuffles only likely matches."""
    false_positives_df = possibly_among(df, keys_df, key_count).join(
        keys_df, keys_df.columns, "left_anti"
    )
    return _probe_bloom_filter(df, keys_df, key_count, "left_anti").unionByName(
        false_positives_df
    )


def split_by(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that are ``possibly_among`` the keys and the rest, without shuffling either."""
    return possibly_among(df, keys_df, key_count), _probe_bloom_filter(
        df, keys_df, key_count, "left_anti"
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int, how: str
) -> DataFrame:
    max_bits = 8 * int(
        df.sparkSession.conf.get(FILTER_BYTES_SETTING, str(MAX_FILTER_BYTES))
    )
    if key_count * _MIN_BITS_PER_KEY > max_bits:
        return df if how == "left_semi" else df.limit(0)
    num_blocks = max(1, min(key_count * BITS_PER_KEY, max_bits) // _BLOCK_BITS)

    block, masks = _bloom_positions(
        [keys_df[name] for name in keys_df.columns], num_blocks
    )
    words = (bit_or(mask).alias(f"_word_{index}") for index, mask in enumerate(masks))
    bloom_df = keys_df.groupBy(block.alias("_block")).agg(*words)

    block, masks = _bloom_positions([col(name) for name in keys_df.columns], num_blocks)
    bit_checks = (
        col(f"_word_{index}").bitwiseAND(mask) != 0 for index, mask in enumerate(masks)
    )
    return df.join(
        broadcast(bloom_df),
        functools.reduce(operator.and_, bit_checks, block == col("_block")),
        how,
    )


def _bloom_positions(
    key_cols: list[Column], num_blocks: int
) -> tuple[Column, list[Column]]:
    """Return the key's block index and a single-bit mask for each word in that block."""
    key_hash = xxhash64(lit(1), *key_cols)
    bit_offsets = (
        shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOCK_WORDS)
    )
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    ]
    return pmod(xxhash64(*key_cols), lit(num_blocks)), masks
