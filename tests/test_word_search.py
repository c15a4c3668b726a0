"""Test that word search avoids shuffling wide rows and returns exact results for edge-case queries and titles."""

import re

import pytest

from tests.builders import hits, make_records
from tests.comparison import assert_rows_equal
from trackyard.algorithms import word_search
from trackyard.algorithms.membership import FILTER_BYTES_SETTING, split_by
from trackyard.operators.searches import retrieve_videos
from trackyard.sources.schemas import SONG_CATALOGUE, VIDEO_SEARCHES


@pytest.fixture
def retrieve(frame):
    """Return a helper that runs retrieve_videos on synthetic songs and video titles."""

    def run(songs, videos):
        catalogue = frame(SONG_CATALOGUE, make_records("row_id titulo autor", *songs))
        return retrieve_videos(
            catalogue, frame(VIDEO_SEARCHES, [{"hits": hits(*videos)}, {"hits": None}])
        )

    return run


def get_shuffled_columns(plans: list[str]) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_word_shuffles_exclude_query_word_lists(
    retrieve, many_partitions, written_plans
):
    assert_rows_equal(
        retrieve([(1, "Blue Moon", "Bo")], [("a", "Blue Moon, Bo")]),
        [(1, "a", "Blue Moon, Bo", 1)],
    )
    word_shuffles = [
        columns for columns in get_shuffled_columns(written_plans) if "word" in columns
    ]
    assert word_shuffles and not any(
        columns & {"required", "preferred"} for columns in word_shuffles
    )


def test_only_shared_lookups_are_deduplicated_and_joined_back(retrieve, monkeypatch):
    split_counts = []

    def spy_split_by(rows, keys, key_count):
        splits = split_by(rows, keys, key_count)
        split_counts.extend(split.count() for split in splits)
        return splits

    monkeypatch.setattr(word_search, "split_by", spy_split_by)
    songs = [(1, "Moon", "Bo"), (2, "Moon", "Al"), (3, "Moon", "Cy"), (4, "Rain", "Bo")]
    result = retrieve(songs, [("a", "Moon"), ("b", "Moon Bo"), ("c", "Rain Al")])
    assert_rows_equal(
        result.drop("video_title"), [(1, "b", 1), (2, "a", 0), (3, "a", 0), (4, "c", 0)]
    )
    assert split_counts == [3, 4]


@pytest.mark.parametrize("filter_bytes", [1 << 20, 0])
def test_handles_nulls_duplicates_and_ties_with_and_without_filters(
    retrieve, settings, many_partitions, filter_bytes
):
    settings({FILTER_BYTES_SETTING: str(filter_bytes)})
    videos = [
        None,
        (None, "Moon"),
        ("0", None),
        ("1", "?!"),
        *[("c", "Moon Bo")] * 3,
        ("b", "Moon Bo"),
    ]
    videos += [("b", "BO, moon!"), ("a", "Blue Moon Al"), ("", "Rain"), ("d", "Rain")]
    songs = [
        (1, "Moon", None),
        (1, "Moon", None),
        (1, "moon", "Al"),
        (2, "Moon Bo", "Bo Al"),
        (3, "Moon", "Bo"),
    ]
    songs += [
        (None, "Rain", "Nobody"),
        (4, None, "Bo"),
        (5, " ? ", "Bo"),
        (6, "Moon Rain", ""),
        (7, "Sun", "Bo"),
    ]
    expected = [
        *[(1, "b", "BO, moon!", 0)] * 2,
        (1, "a", "Blue Moon Al", 1),
        (None, "", "Rain", 0),
    ]
    expected += [
        (2, "b", "BO, moon!", 1),
        (3, "b", "BO, moon!", 1),
        *((n, None, None, None) for n in range(4, 8)),
    ]
    assert_rows_equal(retrieve(songs, videos), expected)


@pytest.mark.parametrize(
    ("songs", "videos"),
    [
        ([], [("a", "Moon")]),
        ([(1, "Moon", "Bo")], []),
        ([(1, None, "Bo")], [("a", "Bo")]),
    ],
)
def test_empty_input_or_null_title_returns_no_matches(retrieve, songs, videos):
    assert_rows_equal(
        retrieve(songs, videos), [(row_id, None, None, None) for row_id, _, _ in songs]
    )


def test_common_word_candidates_are_pruned_to_possible_best_matches(
    retrieve, monkeypatch
):
    candidate_counts = []

    def spy_candidates(*args, original_candidates=word_search._candidates):
        candidates = original_candidates(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(word_search, "_candidates", spy_candidates)
    videos = [
        (f"a{n}", f"{word} take {n}")
        for n in range(50)
        for word in ("Moon", "Rain", "Blue")
    ]
    videos += [
        ("y", "Moon Al"),
        ("x", "Moon Cy"),
        ("z", "Moon by Bo at home"),
        ("w", "Blue Rain at home"),
    ]
    result = retrieve(
        [(1, "Moon", None), (2, "Moon", "Bo"), (3, "Blue Rain", None)], videos
    )
    assert_rows_equal(
        result.drop("video_title"), [(1, "x", 0), (2, "z", 1), (3, "w", 0)]
    )
    assert candidate_counts == [4]


def test_titles_are_deduplicated_before_tokenization(retrieve, written_plans):
    result = retrieve(
        [(1, "Moon", None)],
        [("c", "Moon"), ("b", "Moon"), ("b", "Moon"), ("d", "MOON"), (None, "Moon")],
    )
    assert_rows_equal(result, [(1, "b", "Moon", 0)])
    assert get_shuffled_columns(written_plans[:1]) == [{"title", "min"}]


def test_query_word_lists_are_strings_in_join_inputs(spark, retrieve, monkeypatch):
    dtypes = set()
    dataframe_cls = type(spark.range(0))

    def spy_join(left, right, on, how="inner", original_join=dataframe_cls.join):
        dtypes.update(
            dtype
            for name, dtype in left.dtypes + right.dtypes
            if name in {"required", "preferred", "tail"}
        )
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    assert_rows_equal(
        retrieve([(1, "Blue Moon", "Bo")], [("a", "Blue Moon, Bo")]),
        [(1, "a", "Blue Moon, Bo", 1)],
    )
    assert dtypes == {"string"}


def test_preserves_word_boundaries_and_title_author_separation(retrieve):
    songs = [
        (1, "a b", "c"),
        (2, "a", "b c"),
        (3, "ab", "c"),
        (4, "a\tb c", " "),
        (5, "月 É", None),
    ]
    result = retrieve(songs, [("x", "a b c"), ("y", "ab"), ("z", "é・月"), ("w", " ")])
    assert_rows_equal(
        result.drop("video_title"),
        [(1, "x", 1), (2, "x", 2), (3, "y", 0), (4, "x", 0), (5, "z", 0)],
    )
