"""Test that every query with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadledger.queries.catalog import get_all_queries
from loadledger.queries.definitions import list_defined_queries, get_sql_definition
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb,
    collect_tuples,
)

QUERIES = get_all_queries()
ORDERED_QUERIES = {
    "anomalies_by_device_week",
    "anomaly_by_week",
    "cost_by_device",
    "daily_energy",
    "device_comparison",
    "high_consumption",
    "live_store_reports",
    "load_curve",
    "peak_by_hour",
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently and yield futures keyed by (name, tables)."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty", "sample"])
@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(results, folders, name, tables):
    result = results[name, tables].result()
    statement = get_sql_definition(name)
    assert_matches_sql(result, statement, folders[tables])
    assert result.num_rows > 0 or tables == "empty"
    if name in ORDERED_QUERIES:
        expected = collect_tuples(run_duckdb(statement, folders[tables]))
        for row, expected_row in zip(collect_tuples(result), expected, strict=True):
            assert_same_rows([row], [expected_row])


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_defined_queries())))
def test_query_without_sql_definition_handles_edge_case_and_empty_tables(
    results, name, tables
):
    summary_row_count = int(name == "price_elasticity")
    assert (results[name, tables].result().num_rows == summary_row_count) == (
        tables == "empty"
    )
