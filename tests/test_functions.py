"""Test column functions on known values and against Python reference implementations on random text."""

import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from trackyard.functions import names, numbers, text
from trackyard.functions.similarity import (
    quality_band,
    subsequence_lengths,
    with_token_set_score,
)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    return [
        row[1] for row in sorted(df.select("number", function(col("value"))).collect())
    ]


def scores(spark, pairs):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    return [
        row.score
        for row in sorted(with_token_set_score(df, "a", "b", "score").collect())
    ]


def reference_lcs_length(left, right):
    previous_row = [0] * (len(right) + 1)
    for left_char in left:
        current_row = [0]
        for j, right_char in enumerate(right):
            current_row.append(
                previous_row[j] + 1
                if left_char == right_char
                else max(current_row[-1], previous_row[j + 1])
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            names.short_stem,
            {"Mr.A-B.mp3": "Mr", "plain": "plain", ".mp3": "", "a.": "a"},
        ),
        (
            names.full_stem,
            {
                "Mr.A-B.mp3": "Mr.A-B",
                "plain": "plain",
                ".mp3": ".mp3",
                "a.": "a",
                "a\n.b\n": "a\n",
            },
        ),
        (names.before_last_dot, {"a.b.wav": "a.b", "plain": "plain", ".wav": ""}),
        (
            names.safe_mp3_name,
            {
                'a\\b/c*d?e:f"g<h>i|j': "abcdefghij.mp3",
                "?" + "😀" * 151: "😀" * 150 + ".mp3",
            },
        ),
        (
            names.searched_song,
            {"a audio audio": "a audio", "a audio\n": "a audio\n", "audio": "audio"},
        ),
        (
            names.is_clip_name,
            {"a_parte_0.mp3": True, "a_parte_٣.mp3": False, "a_parte_0.mp3\n": False},
        ),
        (
            text.stripped,
            {None: "", "\u00a0\t a  b\u3000\u0085": "a  b", "\u200ba": "\u200ba"},
        ),
        (text.sentence_case, {"hip hop": "Hip hop", "ÉPICO": "Épico", "": ""}),
        (text.words, {None: [], "Ré, ré_2 ré!": ["ré", "2"]}),
        (
            text.clean_title,
            {
                None: "",
                "My Lyrics (x) Oliver, É": "my s or é",
                "my lyrics video live oliver (x) [y] hdr_a é": "my s or r_a é",
                "x² e\u0301 ΟΔΟΣ": "x² e οδος",
                "(a [b) c] d)e": "e",
                "[a\nb] (c\rd)": "a b",
            },
        ),
        (
            text.year_and_author,
            {
                "1963 – A / B": ("1963", "A / B"),
                "1950 - A\n1963 – B\nC": ("1963", "B"),
                "op. 12345 - A\u2028B": ("2345", "A\u2028B"),
                "A\nB 123": (None, "A\nB 123"),
                "in 1963": None,
                "1963 –  \n1950 - A": None,
                "": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_function(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (numbers.decade_label, {1969: "1960s", 1970: "1970s", -1: "-10s"}),
        (numbers.zero_padded, {7: "007", 1234: "1234", None: None}),
        (
            lambda total: numbers.format_percent(lit(1), total),
            {16: "6.3%", 1: "100.0%", 2001: "0.0%", 0: None},
        ),
        (
            quality_band,
            {
                59: "Ruim (<60)",
                60: "Razoável (60-85)",
                84: "Razoável (60-85)",
                85: "Bom (>85)",
            },
        ),
    ],
)
def test_number_function(spark, function, cases):
    assert apply_column_function(spark, function, cases, "int") == list(cases.values())


def test_song_key_removes_only_ascii_spaces(spark):
    songs = ["Por Quem\u00a0Sonha", None]
    assert apply_column_function(
        spark, lambda song: names.song_key(song, lit("A B")), songs
    ) == ["PorQuem\u00a0Sonha-AB", None]
    assert (
        apply_column_function(
            spark, lambda song: names.song_key(song, lit("A B"), null_as="nan"), songs
        )[1]
        == "nan-AB"
    )


def test_clean_title_matches_python_reference(spark):
    def reference_clean_title(title):
        title = title.lower()
        for pattern in (*text.NOISE_WORDS, r"\[[^\]\n]*\]", r"\([^)\n]*\)"):
            title = re.sub(pattern, "", title)
        return " ".join(
            "".join(c for c in title if c.isalnum() or c.isspace() or c == "_").split()
        )

    fragments = [
        *"[]()\n \u00a0_-'éЯ²😀İ",
        "vi",
        "deo",
        "HD",
        "li",
        "ve",
        "lyrics",
        "e\u0301",
    ]
    rng = random.Random(1)
    titles = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    assert apply_column_function(spark, text.clean_title, titles) == list(
        map(reference_clean_title, titles)
    )


_TEXTS = st.text("abcя😀\0", max_size=150) | st.text("abя", min_size=62, max_size=67)


@given(st.lists(st.tuples(_TEXTS, _TEXTS), min_size=1, max_size=5))
@settings(deadline=None)
def test_subsequence_lengths_match_reference_lcs(pairs):
    actual = subsequence_lengths(*map(pa.array, zip(*pairs)))
    assert actual.to_pylist() == [reference_lcs_length(*pair) for pair in pairs]


def test_token_set_score_matches_known_values(spark):
    cases = {
        ("my song keith jarrett", "keith jarrett my song"): 100,
        ("my song keith jarrett", "keith jarrett my song 1978 belonging"): 100,
        ("autumn leaves joseph kosma", "autumn leaves bill evans"): 70,
        ("so what miles davis", "take five dave brubeck"): 39,
        ("", "abc"): 0,
        ("são paulo", "so paulo"): 100,
        ("blue bossa", "blue monk"): 63,
        ("ab", "abc"): 80,
        ("abc", "xyz"): 0,
        ("abcdefgh", "aijklmno"): 12,
    }
    assert scores(spark, cases) == list(cases.values())


def test_token_set_score_matches_python_reference_and_is_symmetric(spark):
    def reference_token_set_score(left, right):
        a, b = (
            set(re.sub("[\x80-\xff]", "", value).split()) for value in (left, right)
        )
        if not (a and b):
            return 0
        common, x, y = (
            " ".join(sorted(a & b) + sorted(diff)) for diff in (set(), a - b, b - a)
        )
        return round(
            max(
                Fraction(200 * reference_lcs_length(p, q), len(p + q))
                for p, q in ((common, x), (common, y), (x, y))
            )
        )

    rng = random.Random(2)
    vocabulary = [
        "a",
        "ab",
        "ba",
        "abc",
        "é",
        "né",
        "ночь",
        "𠀋",
        "ｚ",
        "blue",
        "blues",
    ]
    pairs = [
        [" ".join(rng.choices(vocabulary, k=rng.randrange(6))) for _ in "ab"]
        for _ in range(2000)
    ]
    expected = [reference_token_set_score(*pair) for pair in pairs]
    assert scores(spark, pairs) == expected
    assert scores(spark, [pair[::-1] for pair in pairs]) == expected
