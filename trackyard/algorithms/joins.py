"""Joins that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from trackyard.sources.scratch import materialize


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, whose join key may be skewed, with a ``lookup_df`` aggregated on that key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A lookup that was
    just aggregated on the key needs no shuffle, which would silently leave the hot key in a single task. Also
    joining on the key's hash forces the shuffle. Spark still broadcasts a lookup that is below its size threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined_df = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def with_match_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking rows that have a match in ``keys_df``. Duplicate keys do not duplicate rows."""
    flagged_df = skew_join(
        df, keys_df.distinct().withColumn(flag_col, lit(True)), keys_df.columns
    )
    return flagged_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def with_outranked_flag(df: DataFrame, key_col: str, rank_col: str) -> DataFrame:
    """Add ``outranked``: whether another row with the same key has a smaller ``rank_col``. Null ranks are ignored.

    Only keys with multiple distinct ranks are joined back. There are usually few, so wide rows need no shuffle.
    """
    rank_bounds_df = df.groupBy(key_col).agg(
        F.min(rank_col).alias("_first"), F.max(rank_col).alias("_last")
    )
    conflicts_df = materialize(rank_bounds_df.filter("_first != _last").drop("_last"))
    is_outranked = coalesce(col(rank_col) > col("_first"), lit(False))
    return skew_join(df, conflicts_df, key_col).select(
        *df.columns, is_outranked.alias("outranked")
    )
