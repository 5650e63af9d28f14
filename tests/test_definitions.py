"""Verify that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skywake.definitions import get_definition, is_defined
from skywake.queries import QUERIES
from tests.compare import assert_same_rows, run_sql

DEFINED_QUERIES = [name for name in QUERIES if is_defined(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case, run concurrently as one query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in ((case["name"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(results, request, name, data):
    expected = run_sql(request.getfixturevalue(data), get_definition(name))
    assert_same_rows(results[name, data].result(), expected)
    assert (
        len(expected) or data == "small_data"
    ), "the awkward data should exercise every query"
