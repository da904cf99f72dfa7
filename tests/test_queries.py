"""Test every query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.support import assert_matches_sql, like_a_cluster
from tillhouse.catalog import discover_queries, get_reference_sql

QUERIES = discover_queries()
SQL = {
    name: sql for name, query in QUERIES.items() if (sql := get_reference_sql(query))
}


@contextmanager
def running(request, spark, folder: str):
    """Submit the queries for the selected tests that use the requesting fixture and yield their futures by name.

    Queries run concurrently because Spark planning and scheduling dominate the runtime on such small tables.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample(request, spark, sample):
    with running(request, spark, sample) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward):
    with like_a_cluster(spark), running(request, spark, awkward) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_empty(request, spark, empty):
    with running(request, spark, empty) as futures:
        yield futures


class TestOnTheSample:
    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, on_sample, sample, name):
        assert_matches_sql(on_sample[name].result(), sample, SQL[name])


class TestOnAwkwardRowsWithHotKeysSplit:
    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, on_awkward, awkward, name):
        assert_matches_sql(on_awkward[name].result(), awkward, SQL[name])


class TestOnEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_reference_sql_or_returns_no_rows(self, on_empty, empty, name):
        if name in SQL:
            assert_matches_sql(on_empty[name].result(), empty, SQL[name])
        else:
            assert on_empty[name].result().num_rows == 0
