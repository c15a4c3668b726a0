"""Exact string similarity join on edit distance."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from trackyard.algorithms.joins import skew_join
from trackyard.sources.scratch import materialize_counted


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    max_edits: int = 2,
    skew_threshold: int = 32,
) -> DataFrame:
    """Return all ``left`` and ``right`` string pairs within ``max_edits``, with their distance in ``edits``.

    Each input must have a single column of distinct strings. Two edits leave one of a string's three segments intact,
    so only strings that share a segment are compared (Li et al., Pass-Join, 2011). A bucket is skewed when more than
    ``skew_threshold`` strings on each side share its segment, e.g. songs by one artist. Such buckets are split again
    after removing the shared segment, which keeps the remainders within the same edit distance. This finds every
    pair without an all-pairs comparison of the skewed buckets.
    """
    # `length` is the length of the right string's remainder; explode each left string to every length it could match.
    text_length = F.length("text")
    candidate_lengths = explode(
        sequence(greatest(text_length - max_edits, lit(0)), text_length + max_edits)
    )
    left_texts_df = left_df.toDF("text").select(
        "text", lit(True).alias("is_left"), candidate_lengths.alias("length")
    )
    right_texts_df = right_df.toDF("text").select("text", lit(False), text_length)
    pending_df = left_texts_df.union(right_texts_df).withColumns(
        {"rest": col("text"), "bucket": lit(0)}
    )

    is_skewed = (col("smaller_side") > skew_threshold) & (col("length") > max_edits)
    pair_dfs, skewed_count = [], True
    while skewed_count:
        pending_df = _explode_segment_buckets(pending_df, max_edits)
        smaller_side = least(count_if("is_left"), count_if(~col("is_left"))).alias(
            "smaller_side"
        )
        buckets_df = (
            pending_df.groupBy("bucket").agg(smaller_side).filter("smaller_side > 0")
        )
        matched_df, skewed_count = materialize_counted(
            skew_join(pending_df, buckets_df, "bucket", "inner"), is_skewed
        )
        pair_dfs.append(
            _join_and_verify_pairs(matched_df.filter(~is_skewed), max_edits)
        )
        pending_df = matched_df.filter(is_skewed)
    return functools.reduce(DataFrame.union, pair_dfs).distinct()


def _explode_segment_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Emit one row per potentially intact segment, removing it from ``rest`` and hashing it into ``bucket``.

    For at least one intact segment, the number of edits on each side is at most the number of segments on that
    side. This bounds how far the segment can have shifted in the left string.
    """
    length = col("length")
    segment = col("segment")
    shift = col("shift")
    placements = (
        f"struct({n} AS segment, {offset} AS shift)"
        for n in range(max_edits + 1)
        for offset in range(-n, n + 1)
    )
    start, end = (
        (length * index / (max_edits + 1)).cast("int")
        for index in (segment, segment + 1)
    )
    is_valid_shift = (start + shift >= 0) & (
        F.abs(F.length("rest") - length - shift) <= max_edits - segment
    )
    position, width = start + shift + 1, end - start
    return (
        df.select("*", inline(expr(f"array({', '.join(placements)})")))
        .filter(is_valid_shift & (col("is_left") | (shift == 0)))
        .select(
            "text",
            "is_left",
            (length - width).alias("length"),
            overlay("rest", lit(""), position, width).alias("rest"),
            xxhash64("bucket", length, segment, substr("rest", position, width)).alias(
                "bucket"
            ),
        )
    )


def _join_and_verify_pairs(df: DataFrame, max_edits: int) -> DataFrame:
    left_df = df.filter("is_left").select("bucket", col("text").alias("left"))
    right_df = df.filter("NOT is_left").select("bucket", col("text").alias("right"))
    edits = levenshtein("left", "right", max_edits)
    return (
        left_df.join(right_df, "bucket")
        .select("left", "right", edits.alias("edits"))
        .filter("edits >= 0")
    )
