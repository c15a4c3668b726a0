"""Unicode-aware text cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substr,
    substring,
    trim,
    upper,
    when,
)

# Words that uploaders add to video titles. They are removed in this order, even inside other words.
NOISE_WORDS = (
    "official",
    "video",
    "audio",
    "lyric",
    "lyrics",
    "hd",
    "4k",
    "remastered",
    "clipe",
    "oficial",
    "full",
    "album",
    "hq",
    "live",
)

# Java's \s and \w cover ASCII only; these classes include no-break spaces and every script.
_SPACE = r"\p{IsWhite_Space}"
_ALPHANUMERIC = r"\p{L}\p{N}"


def empty_if_null(text: Column) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def stripped(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes an empty string."""
    return regexp_replace(
        empty_if_null(text), rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", ""
    )


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only Unicode whitespace."""
    return ~empty_if_null(text).rlike(f"[^{_SPACE}]")


def sentence_case(text: Column) -> Column:
    """Convert to sentence case, e.g. ``hip hop`` to ``Hip hop``."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, or an empty array for null."""
    return array_distinct(
        regexp_extract_all(lower(empty_if_null(text)), lit(f"[{_ALPHANUMERIC}]+"), 0)
    )


def clean_title(text: Column, noise_words: Sequence[str] = NOISE_WORDS) -> Column:
    """Lowercase a title, remove noise words, bracketed text and punctuation, and collapse whitespace."""
    text = lower(empty_if_null(text))
    for word in noise_words:
        text = replace(text, lit(word))
    text = regexp_replace(text, r"\[[^\]\n]*+\]", "")
    text = regexp_replace(text, rf"\([^)\n]*+\)|[^{_ALPHANUMERIC}_{_SPACE}]", "")
    return trim(regexp_replace(text, f"{_SPACE}+", " "))


def year_and_author(credit: Column) -> Column:
    """Split a credit such as ``1963 – A / B`` into a struct of ``ano`` and ``autor``.

    An en dash takes precedence over a hyphen. If there is no year, the whole credit is used as the author. The
    struct is null when the credit has no author, or contains a year in any other format.
    """

    def extract_dated_credit(dash: str) -> Column:
        return regexp_substr(credit, lit(rf"[0-9]{{4}} {dash} [^\n]+"))

    dated_credit = coalesce(extract_dated_credit("–"), extract_dated_credit("-"))
    undated_credit = when(~credit.rlike("[0-9]{4}"), credit)
    author = stripped(
        coalesce(substr(dated_credit, lit(len("1963 - ") + 1)), undated_credit)
    )
    return when(
        author != "",
        struct(substring(dated_credit, 1, 4).alias("ano"), author.alias("autor")),
    )
