"""Tests that each query with a reference SQL statement matches that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bindery import queries
from bindery.statements import get_statement, list_statement_names
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = sorted(set(queries.__all__) & set(list_statement_names()))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons in a thread pool, as query planning dominates on small data."""

    def compare(name, data):
        actual_df = getattr(queries, name)(spark, data_dirs[data])
        assert_matches_sql(actual_df, get_statement(name), data_dirs[data])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {(case["name"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
