"""Check that every exact query returns the same rows as its equivalent SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelcast import catalog
from panelcast.equivalent_sql import statement_files
from panelcast.operators import partitioning
from panelcast.operators.joins import BROADCAST_ROWS_SETTING
from tests.support import assert_same_rows, expected_rows, physical_plan, settings

EXACT_QUERIES = {
    name: task
    for name, task in catalog.discover_tasks().items()
    if name in statement_files()
}


def run_selected_queries(request, spark, folder):
    """Return a future of (rows, physical plan) for each query under test.

    The queries are small, so running them concurrently is faster.
    """

    def run_query(name):
        df = EXACT_QUERIES[name](spark, folder)
        return df.toArrow(), physical_plan(df)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_folder):
    return run_selected_queries(request, spark, sample_folder)


@pytest.fixture(scope="module")
def large_table_results(request, spark, chain_folder):
    """Run the queries on edge-case data with broadcasts and small-table optimisations disabled."""
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {BROADCAST_ROWS_SETTING: "-1"}
    ):
        patch.setattr(partitioning, "SMALL_TABLE_BYTES", -1)
        return run_selected_queries(request, spark, chain_folder)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_sample_tables(sample_results, sample_folder, name):
    rows, _ = sample_results[name].result()
    assert_same_rows(rows, expected_rows(sample_folder, name))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_edge_cases_without_broadcast(
    large_table_results, chain_folder, name
):
    rows, plan = large_table_results[name].result()

    assert_same_rows(rows, expected_rows(chain_folder, name))
    for operator in ("Broadcast", "CartesianProduct", "EvalPython"):
        assert operator not in plan
