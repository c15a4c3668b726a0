"""Test turning points against hand-computed values and the chi-square tail probability against math.erfc."""

import math

import pytest
from pyspark.sql.functions import lit, transform

from tests.builders import make_records
from tests.comparison import assert_rows_equal
from trackyard.functions.numbers import chi_square_tail
from trackyard.operators.turning_points import find_turning_points
from trackyard.sources.schemas import YEARLY_CHART

COUNTRIES = {
    "u": "United States",
    "b": "Brazil",
    "p": "Peru",
    "?": "Unknown",
    "-": None,
}


def test_chi_square_tail_matches_erfc(spark):
    scores = [0.0, 1e-9, 0.5, 3.8414588, 3.9999, 4.0, 11.3, 80.0, 5000.0]
    p_values = spark.range(1).select(transform(lit(scores), chi_square_tail)).first()[0]
    assert p_values == pytest.approx(
        [math.erfc(math.sqrt(score / 2)) for score in scores], rel=1e-12, abs=0
    )


def test_turning_points_handle_ties_and_unknown_countries(frame):
    charts_by_market = {
        "Brazil": ["?", "uuuu", "uuuu", "bbbb", "bbbb"],
        "Peru": ["pp", "uu", "--????", "pp"],
        "Chile": ["uu", "??"],
    }
    entries = [
        (market, year, position, COUNTRIES[code])
        for market, charts in charts_by_market.items()
        for year, country_codes in enumerate(charts, 2000)
        for position, code in enumerate(country_codes)
    ]
    chart = frame(
        YEARLY_CHART,
        make_records("market chart_year chart_pos country", *entries, *entries[:5]),
    )
    assert_rows_equal(
        find_turning_points(chart),
        [
            ("Brazil", "us", 2003, 16.0, 1.0, 0.0, True, True),
            ("Brazil", "domestic", 2003, 16.0, 0.0, 1.0, True, True),
            ("Peru", "us", 2001, 1.5, 0.0, 0.5, False, True),
            ("Peru", "domestic", 2001, 1.5, 1.0, 0.5, False, True),
        ],
    )
    null_country_entries = [("Peru", 1999, position, None) for position in range(9)]
    chart = frame(
        YEARLY_CHART,
        make_records(
            "market chart_year chart_pos country", *entries, *null_country_entries
        ),
    )
    assert_rows_equal(
        find_turning_points(chart)
        .filter("market = 'Peru'")
        .select("turning_year", "robust"),
        [(2001, False)] * 2,
    )
