"""Each query with a reference SQL statement returns the same rows as that statement."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelkin.cli import discover_queries
from tests.tables import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since on tiny tables they mostly wait on Spark."""

    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()
