"""Test every registered query on sample, edge-case and empty data, against reference SQL if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from serieslake.plans.registry import QUERIES, get_reference_sql
from tests.compare import assert_same_table, run_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, data_dirs, tables):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""

    def run_query(name: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, data_dirs, tables, name):
    result = results[name].result()
    assert (result.num_rows == 0) == (tables == "empty")
    if sql := get_reference_sql(name):
        assert_same_table(result, run_sql(data_dirs[tables], sql))
