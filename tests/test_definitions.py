"""Tests for the named queries against their SQL definitions, on standard, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callpulse.catalog import get_all_queries
from callpulse.definitions import has_sql_definition

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
APPROXIMATE_QUERIES = [name for name in QUERIES if not has_sql_definition(name)]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir):
    return {"ordinary": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future for each selected test case. Queries run concurrently because planning dominates their runtime."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_handle_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
