"""Verify that each query with reference SQL returns the same rows in Spark and DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, connect
from tickloom.plans.catalog import all_queries, sql_for

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if sql_for(query)]
MAX_CONCURRENT_QUERIES = 4


def run_selected_queries(request, spark, test_func, data_dir):
    """Run the queries selected for `test_func` concurrently, as planning dominates runtime."""
    selected_items = [
        item for item in request.session.items if item.function is test_func
    ]
    query_names = {item.callspec.params["name"] for item in selected_items}

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_selected_queries(request, spark, test_query_matches_its_sql, data_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(
        request, spark, test_query_copes_with_empty_tables, empty_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_its_sql(results, data_dir, name):
    connection = connect(data_dir)
    sql = sql_for(QUERIES[name])
    assert connection.sql(sql).limit(1).fetchall(), "the tables exercise nothing"
    assert_matches_sql(results[name].result(), connection, sql)


@pytest.mark.parametrize("name", QUERIES)
def test_query_copes_with_empty_tables(empty_results, empty_dir, name):
    result = empty_results[name].result()
    if name in WITH_SQL:
        assert_matches_sql(result, connect(empty_dir), sql_for(QUERIES[name]))
    elif name == "live_latency_benchmark":
        assert result["update_count"].to_pylist() == [0, 0]
    else:
        assert len(result) == 0
