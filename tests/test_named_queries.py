"""Test each named query against its reference SQL on sample, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from trackyard.errors import InputError
from trackyard.plans import named_queries

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
CASES = [
    *(
        (tables, name)
        for tables in ("small_tables", "edge_tables")
        for name in STATEMENTS
    ),
    *(("empty_tables", name) for name in QUERIES if name != "beat_extraction_job"),
]


def check(spark, data_dir, name):
    """Compare a query with its reference SQL. Queries without SQL run only on empty tables and must return no rows."""
    result_df = QUERIES[name](spark, data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Submit all selected test cases to a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, spark, request.getfixturevalue(case["tables"]), case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_equals_its_sql(checks, tables, name):
    checks[tables, name].result()


def test_beat_extraction_raises_on_missing_audio_folder(spark, empty_tables):
    with pytest.raises(InputError, match="audio folder .* is missing"):
        QUERIES["beat_extraction_job"](spark, empty_tables)
