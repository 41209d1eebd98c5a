"""Test built-in queries against their DuckDB reference SQL on typical, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from logweir.cli import get_builtin_queries
from logweir.queries.statements import load_statements
from tests.support import assert_same_rows, run_sql

QUERIES = get_builtin_queries()
STATEMENTS = load_statements()

pytestmark = pytest.mark.parametrize(
    "folder", ["typical_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture(scope="module")
def running(spark, request):
    """Submit all selected queries and yield their futures, keyed by (name, folder).

    Queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_reference_sql(running, request, name, folder):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(folder))
    assert_same_rows(running[name, folder].result(), expected)
    if folder == "awkward_dir":
        assert (
            expected.num_rows
        ), "the awkward folder should give every query something to find"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    running, name, folder
):
    assert (running[name, folder].result().num_rows == 0) == (folder == "empty_dir")
