"""Tests for each query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwatch.expected import statement_files
from shelfwatch.queries import QUERIES, QUERIES_BY_TOPIC

FOLDER_FIXTURES = ("sample_folder", "odd_sample_folder", "odd_folder", "empty_folder")
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in statement_files()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case, keyed by query name and folder fixture.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name: str, path: str):
        return QUERIES[name](spark, path).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty_folder"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, folder):
    assert results[name, folder].result().num_rows == 0


def test_query_names_are_unique_across_topics():
    assert len(QUERIES) == sum(len(queries) for queries in QUERIES_BY_TOPIC.values())
