"""Tests that every query expressible in plain SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.queries.index import all_queries, reference_sql
from tests.support import assert_same_rows, run_sql

# Session fixture for each dataset. awkward_dir exercises the code paths for tables too large to broadcast.
SESSION_FIXTURES = {"tiny_dir": "spark", "awkward_dir": "large", "empty_dir": "spark"}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected test case. Cases run concurrently because each leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]

    def run_query(name, session, data_dir):
        return all_queries()[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query,
            case["name"],
            *map(
                request.getfixturevalue, (SESSION_FIXTURES[case["data"]], case["data"])
            )
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FIXTURES)
@pytest.mark.parametrize("name", reference_sql())
def test_query_matches_sql(request, results, name, data):
    actual = results[name, data].result()
    expected = run_sql(reference_sql()[name], request.getfixturevalue(data))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_every_reference_sql_has_registered_query():
    assert set(reference_sql()) <= set(all_queries())


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
