"""Test every query that can be expressed in SQL against its reference SQL."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import all_queries
from ledgerloom.plans.loading.sql import APPENDED_FACTS_WITHOUT_IDS
from ledgerloom.plans.loading.staged import append_new_facts
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

QUERIES = all_queries()

UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

# These are approximate, model-based, iterative or partly arbitrary, and are tested separately.
QUERIES_WITHOUT_SQL = {
    "append_new_facts",
    "approx_heavy_companies",
    "approx_kpi_quantiles",
    "approx_reporting_companies",
    "impute_current_ratio",
    "loss_risk_scores",
    "peer_clusters",
    "revenue_forecast",
    "rolling_refresh_with_backoff",
    "statement_anomaly_scores",
}


def get_reference_sql(name: str) -> str:
    """Return the SQL constant named after the query from its sibling ``sql`` module."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper())


def compare_with_sql(spark, name: str, tables_dir: str) -> None:
    result_df = QUERIES[name](spark, tables_dir)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
    assert_matches_sql(result_df, get_reference_sql(name), tables_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            compare_with_sql, spark, name, request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables",
    [
        "awkward_dir",
        pytest.param("small_dir", marks=pytest.mark.thorough),
        pytest.param("empty_dir", marks=pytest.mark.thorough),
    ],
)
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_appended_facts_match_reference_sql_and_have_unique_ids(spark, awkward_dir):
    appended_df = append_new_facts(spark, awkward_dir)
    assert_matches_sql(appended_df.drop("id"), APPENDED_FACTS_WITHOUT_IDS, awkward_dir)
    ids = collect_sorted_rows(appended_df, "id") + collect_sorted_rows(
        run_sql("FROM financial_statements", awkward_dir), "id"
    )
    assert len(set(ids)) == len(ids)
