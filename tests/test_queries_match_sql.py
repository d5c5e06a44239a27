"""Tests that each query with reference SQL returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.support import CLUSTER_LIKE_CONF, session_conf
from tickerloom.queries.catalog import all_queries, sql_of

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_of(query)
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Return futures for the selected comparisons, run concurrently to improve CPU utilization."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(query):
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql_of(query)))

    conf = CLUSTER_LIKE_CONF if request.param == "odd_dir" else {}
    with session_conf(spark, conf), ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(compare, QUERIES_WITH_SQL[name])
            for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
