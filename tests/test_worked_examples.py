"""Test queries against hand-computed results to catch bugs shared with their reference SQL."""

from datetime import date, timedelta

import pytest

from tests.builders import at, make_records, write_tables
from tests.comparison import assert_rows_equal, rows_of
from trackyard.conventions import Status
from trackyard.plans import named_queries

US = "United States"


def day(offset: int) -> date:
    return date(2020, 12, 1) + timedelta(offset)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a named query on only the given tables."""
    return lambda name, *options, **tables: named_queries()[name](
        spark, write_tables(tmp_path, **tables), *options
    )


def test_missing_number_ones_excludes_downloaded_song_with_dot_in_title(answer):
    tables = {
        "yearly_chart": make_records(
            "chart_year chart_pos song artist",
            (1970, 1, "Dr. No", "Bo"),
            (1971, 1, "Mr. X", "Bo"),
            (1971, 2, "Second", "Bo"),
            (1972, 1, "Plain", "Bo"),
        ),
        "stored_files": make_records(
            "folder file_name", ("downloaded_audios", "Dr.No-Bo.mp3")
        ),
    }
    assert rows_of(answer("missing_number_ones", **tables), "name_song") == [
        ("Mr.X-Bo",),
        ("Plain-Bo",),
    ]
    assert rows_of(answer("missing_number_ones", 1971, None), "name_song") == [
        ("Mr.X-Bo",),
        ("Second-Bo",),
    ]


def test_daily_totals_count_verified_downloads_as_successes(answer):
    report = make_records(
        "status logged_at",
        (Status.SUCCESS, at(0)),
        (Status.VERIFIED, at(-120)),
        (Status.DOWNLOAD_ERROR, at(0)),
        (Status.NO_TITLE, at(-121)),
    )
    expected = [(date(2025, 3, 9), 2, 1), (date(2025, 3, 8), 0, 1)]
    assert_rows_equal(answer("daily_download_totals", download_report=report), expected)


def test_chart_runs_split_on_gaps_longer_than_seven_days(answer):
    weekly = make_records(
        "chart_id chart_date chart_rank song artist",
        *[(1, day(0), 100, "A", "Bo")] * 2,
        (1, day(7), 9, "A", "Bo"),
        (1, day(7), 4, "A", "Bo"),
        (1, day(10), 0, "A", "Bo"),
        (1, day(11), 101, "A", "Bo"),
        (1, day(15), 1, "A", "Bo"),
        (1, day(8), 2, "a", "Bo"),
        (2, day(8), 3, "A", "Bo"),
        (1, None, 1, "A", "Bo"),
        (1, day(9), 1, "A", None),
    )
    assert_rows_equal(
        answer("chart_runs", weekly_chart=weekly),
        [
            (1, "A", "Bo", 1, day(0), day(7), 2, 4),
            (1, "A", "Bo", 2, day(15), day(15), 1, 1),
            (1, "a", "Bo", 1, day(8), day(8), 1, 2),
            (2, "A", "Bo", 1, day(8), day(8), 1, 3),
        ],
    )


def test_crossovers_count_strictly_later_debuts_of_the_same_song(answer):
    weekly = make_records(
        "market chart_date song artist",
        ("Peru", day(0), "É So", "Bo"),
        ("Peru", day(30), "É So", "Bo"),
        ("Chile", day(7), "éso", "BO"),
        ("Peru", day(0), "Two", "Bo"),
        *[("Chile", day(14), "Two", "Bo")] * 2,
        ("Cuba", day(14), "Two", "Bo"),
        ("Cuba", None, "éso", "Bo"),
        ("Cuba", day(0), None, "Bo"),
        ("Chile", day(1), None, "Bo"),
    )
    expected = [("Peru", "Chile", 2, 10.5, 14), ("Peru", "Cuba", 1, 14.0, 14)]
    assert_rows_equal(answer("crossover_lag", weekly_chart=weekly), expected)


def test_markets_with_equal_shares_have_the_same_rank(answer):
    chart = make_records(
        "market chart_year country",
        *[("Peru", 1970, country) for country in (US, "Peru", "Unknown", None)],
        *[("Chile", 1979, country) for country in (US, US, "chile", "Peru")],
        ("Cuba", 1975, "Cuba"),
        ("Mali", 1975, "Unknown"),
        ("Peru", 1980, US),
        ("Peru", None, US),
    )
    assert_rows_equal(
        answer("market_influence", yearly_chart=chart),
        [
            ("Peru", 1970, 4, 2, 0.5, 0.5, 1),
            ("Chile", 1970, 4, 4, 0.5, 0.0, 1),
            ("Cuba", 1970, 1, 1, 0.0, 1.0, 3),
            ("Mali", 1970, 1, 0, None, None, None),
            ("Peru", 1980, 1, 1, 1.0, 0.0, 1),
        ],
    )


def test_top_country_is_most_frequent_not_lexicographic_max(answer):
    chart = make_records(
        "chart_year country",
        *[(1970, country) for country in ("Brazil", "Brazil", "Zimbabwe")],
        *[(1971, country) for country in ("Unknown", "angola", None, None)],
        (1972, None),
        (None, "Peru"),
    )
    expected = [
        ("Brazil", 1970, 2, "Brazil", "Zimbabwe"),
        ("Brazil", 1971, 1, "Unknown", "angola"),
    ]
    assert_rows_equal(answer("year_top_country", yearly_chart=chart), expected)


def test_chart_survival_uses_max_weeks_on_board(answer):
    entries = [
        ("A", 1),
        ("A", 3),
        ("B", 3),
        ("C", 1),
        ("c", 1),
        ("D", 0),
        ("E", None),
        (None, 9),
    ]
    weekly = make_records(
        "song weeks_on_board artist", *((*entry, "Bo") for entry in entries)
    )
    assert_rows_equal(
        answer("chart_survival", weekly_chart=weekly),
        [("Brazil", 1, 2, 4, 1.0), ("Brazil", 3, 2, 2, 0.5)],
    )


def test_year_end_points_count_a_song_once_a_week_and_break_ties_by_name(answer):
    weekly = make_records(
        "chart_date chart_rank song artist",
        (day(0), 1, "b", "Bo"),
        (day(0), 50, "b", "Bo"),
        (day(0), 2, "Z", "Bo"),
        (day(30), 100, "Z", "Bo"),
        (day(31), 100, "Z", "Bo"),
        (day(7), 101, "Z", "Bo"),
    )
    expected = [
        (1, 2020, 1, "Z", "Bo", 100, 2),
        (1, 2020, 2, "b", "Bo", 100, 1),
        (1, 2021, 1, "Z", "Bo", 1, 1),
    ]
    assert_rows_equal(answer("year_end_chart", weekly_chart=weekly), expected)


def test_acquisition_funnel_counts_songs_remaining_at_each_stage(answer):
    titles = ["Unheard", "Lost", "Wrong", "Whole", "Raw", "Done", "Done", " "]
    clips = ["Raw_parte_000.mp3", "temp_Done_parte_000.mp3", "Wrong_parte_000.mp3"]
    funnel = answer(
        "acquisition_funnel",
        song_catalogue=[
            *({"titulo": title} for title in titles),
            {"titulo": "Done", "autor": "Bo"},
        ],
        download_report=make_records(
            "texto_buscado titulo_video_encontrado",
            ("Lost", None),
            ("Wrong", "Else"),
            *((title, title) for title in ("Whole", "Raw", "Done")),
        ),
        stored_files=[
            {"folder": "busca_completa/clips_divididas", "file_name": name}
            for name in clips
        ],
        clip_latents=make_records(
            "clip_id latent", (1, [1.0] * 63), (2, [0.0] * 64), (3, [1.0] * 64)
        ),
    )
    assert_rows_equal(
        funnel,
        [("busca_por_titulo", 6, 5, 4, 3, 2, 1), ("busca_completa", 1, 0, 0, 0, 0, 0)],
    )
