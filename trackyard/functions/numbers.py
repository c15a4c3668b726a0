"""Numeric predicates, bucketing and formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    exp,
    floor,
    format_string,
    lit,
    nullif,
    pmod,
    sequence,
    sqrt,
    when,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Spark sorts NaN above infinity, so two checks suffice."""
    return (value > float("-inf")) & (value < float("inf"))


def year_to_decade(year: Column) -> Column:
    return (year - pmod(year, 10)).cast("int")


def decade_label(year: Column) -> Column:
    """Format a year as its decade, e.g. ``1990s`` for ``1994``."""
    return concat(year_to_decade(year).cast("string"), lit("s"))


def to_milliseconds(seconds: Column) -> Column:
    """Convert seconds to the nearest whole millisecond, removing floating-point error from time differences."""
    return floor(seconds * 1000 + 0.5)


def zero_padded(number: Column) -> Column:
    """Zero-pad to at least three digits; longer numbers are never truncated."""
    return when(number.isNotNull(), format_string("%03d", number))


def format_percent(count: Column, total: Column) -> Column:
    """Format a ratio of counts like ``12.3%``, rounding half up in integer arithmetic; null when ``total`` is 0."""
    tenths = call_function("div", count * 2000 + total, nullif(total * 2, lit(0)))
    return concat((tenths / 10).cast("decimal(20, 1)").cast("string"), lit("%"))


def chi_square_tail(score: Column) -> Column:
    """Return the p-value of the chi-square statistic ``score`` with one degree of freedom.

    This equals the two-tailed normal probability, computed by Laplace's continued fraction, or a power series near 0.
    """
    z = sqrt(score)
    term_indices = sequence(lit(200), lit(1))
    density = exp(-score / 2) * math.sqrt(2 / math.pi)
    series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * score / (2 * k + 1)
    )
    fraction = aggregate(term_indices, z, lambda acc, k: z + k / acc)
    return when(score < 4, 1 - density * z * series).otherwise(density / fraction)


def holdout_split(label: Column, group_id: Column) -> Column:
    """Assign every fifth group to ``test`` and the rest to ``train``; rows with a null label are ``unlabelled``."""
    return (
        when(label.isNull(), "unlabelled")
        .when(group_id % 5 == 0, "test")
        .otherwise("train")
    )
