"""Tests that compare each named query with its DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import paths_for_large_data
from tests.compare import assert_same_rows, run_reference_sql
from ticklake.plans.catalog import named_queries, get_reference_sql

QUERIES = named_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]


@pytest.fixture(scope="class")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Run the selected queries on the class's `folder` concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        return QUERIES[name](spark, str(folder)).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestSampleSnapshot:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(snapshots):
        return snapshots / "sf0.01"

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_result(self, results, folder, name):
        assert_same_rows(
            results[name].result(), run_reference_sql(QUERIES[name], folder)
        )


class TestEdgeCasesWithLargeDataCodePaths:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(awkward):
        with paths_for_large_data():
            yield awkward

    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_result(self, results, folder, name):
        assert results[name].result().num_rows > 0
        assert_same_rows(
            results[name].result(), run_reference_sql(QUERIES[name], folder)
        )


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(empty):
        return empty

    @pytest.mark.parametrize("name", QUERIES)
    def test_no_rows(self, results, name):
        assert results[name].result().num_rows == 0
