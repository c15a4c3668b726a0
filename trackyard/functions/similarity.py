"""Token-set similarity of two cleaned titles, from 0 to 100."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    arrow_udf,
    col,
    greatest,
    least,
    length,
    regexp_replace,
    rint,
    sort_array,
    split,
    when,
)

from trackyard.conventions import FAIR_SCORE, GOOD_SCORE

# Labels of the quality bands, from worst to best.
POOR_BAND = "Ruim (<60)"
FAIR_BAND = "Razoável (60-85)"
GOOD_BAND = "Bom (>85)"

_WORD_BITS = 64


def lcs_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common subsequence (LCS) of two non-null string columns."""
    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    return arrow_udf(subsequence_lengths, "int").asNondeterministic()(left, right)


def subsequence_lengths(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    """Compute LCS lengths by the bit-vector method of Crochemore et al. (2001), one bit per right-side character."""
    is_short = pc.less_equal(
        pc.max_element_wise(pc.utf8_length(lefts), pc.utf8_length(rights)), _WORD_BITS
    )
    is_short = is_short.to_numpy(zero_copy_only=False)
    lengths = np.empty(len(lefts), np.int32)
    lengths[is_short] = _lcs_length_vectorized(
        lefts.filter(is_short), rights.filter(is_short)
    )
    lengths[~is_short] = list(
        map(
            _lcs_length_scalar,
            lefts.filter(~is_short).to_pylist(),
            rights.filter(~is_short).to_pylist(),
        )
    )
    return pa.array(lengths)


def with_token_set_score(
    df: DataFrame, left: str, right: str, output_col: str
) -> DataFrame:
    """Add the token-set similarity of two cleaned string columns, ignoring word order and duplicate words.

    The score is the best LCS ratio among three strings: the shared tokens alone, and followed by each side's
    unique tokens. All three have a common prefix, so only the unique tokens need to be compared in Python.
    """
    tokens_df = df.withColumns(
        {
            "_left": _sorted_distinct_words(col(left)),
            "_right": _sorted_distinct_words(col(right)),
        }
    )
    overlap_df = tokens_df.withColumns(
        {
            "_shared": length(array_join(array_intersect("_left", "_right"), " ")),
            "_left": array_join(array_except("_left", "_right"), " "),
            "_right": array_join(array_except("_right", "_left"), " "),
        }
    ).withColumn("_overlap", lcs_length(col("_left"), col("_right")))

    shared_len = col("_shared")
    left_diff_len = length("_left")
    right_diff_len = length("_right")
    prefix_len = shared_len + (shared_len > 0).cast("int")
    min_diff_len = least(left_diff_len, right_diff_len)
    best_ratio = greatest(
        200.0 * shared_len / (shared_len + prefix_len + min_diff_len),
        200.0
        * (prefix_len + col("_overlap"))
        / (2 * prefix_len + left_diff_len + right_diff_len),
    )
    score = (
        when(min_diff_len > 0, rint(best_ratio).cast("int"))
        .when(shared_len > 0, 100)
        .otherwise(0)
    )
    return overlap_df.select(*df.columns, score.alias(output_col))


def quality_band(score: Column) -> Column:
    """Map a score to its quality band. Lower bounds are inclusive, so 85 is good."""
    return (
        when(score < FAIR_SCORE, POOR_BAND)
        .when(score < GOOD_SCORE, FAIR_BAND)
        .when(score <= 100, GOOD_BAND)
    )


def _sorted_distinct_words(cleaned_text: Column) -> Column:
    """Return distinct words in code point order, dropping non-ASCII Latin-1 characters to match existing scores."""
    filtered_text = regexp_replace(cleaned_text, r"[\x80-\xff]", "")
    return sort_array(array_distinct(array_remove(split(filtered_text, " "), "")))


def _lcs_length_scalar(left: str, right: str) -> int:
    """Compute the LCS length of two strings of any length, using Python's arbitrary-precision integers."""
    char_masks: dict[str, int] = {}
    for pos, character in enumerate(right):
        char_masks[character] = char_masks.get(character, 0) | 1 << pos
    unmatched = full_mask = (1 << len(right)) - 1
    for character in left:
        matched = unmatched & char_masks.get(character, 0)
        unmatched = (unmatched + matched) | (unmatched - matched)
    return (~unmatched & full_mask).bit_count()


def _lcs_length_vectorized(lefts: pa.Array, rights: pa.Array) -> np.ndarray:
    """Run the ``_lcs_length_scalar`` algorithm on a batch of strings whose bit vectors fit in a machine word."""

    def to_code_points(texts: pa.Array, padding: int) -> np.ndarray:
        codes = np.array(texts.to_numpy(zero_copy_only=False), f"U{_WORD_BITS}").view(
            np.int32
        )
        in_text = np.arange(_WORD_BITS) < pc.utf8_length(texts).to_numpy()[:, None]
        return np.where(in_text, codes.reshape(-1, _WORD_BITS), padding)

    right = to_code_points(rights, padding=-1)
    unmatched = ~np.zeros(len(rights), np.uint64)
    for characters in to_code_points(lefts, padding=-2).T:
        matched = unmatched & np.packbits(
            right == characters[:, None], bitorder="little"
        ).view("<u8")
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched)
