"""Test sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.analytics import sketches
from ledgerloom.plans.analytics.sql import PEER_KPI_RANKS
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables_dir):
    kpi_values_sql = f"""
        SELECT fiscal_year, kpi, list_sort(list(kpi_value)) FROM ({PEER_KPI_RANKS}) GROUP BY ALL"""
    exact = collect_sorted_rows(run_sql(kpi_values_sql, tables_dir))
    estimated = collect_sorted_rows(sketches.approx_kpi_quantiles(spark, tables_dir))
    assert [row[:3] for row in estimated] == [
        (*key, len(values)) for *key, values in exact
    ]
    for (_, _, values), (_, _, size, *quantiles) in zip(exact, estimated):
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.005 * size + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * size <= max_rank + tolerance


def test_approx_company_counts_are_within_five_percent(spark, tables_dir):
    counts_sql = """
        SELECT statement_type, metric_name, coalesce(month, 'all'), count(*),
            count(DISTINCT company_id)
        FROM (SELECT *, strftime(staged_at, '%Y-%m') AS month FROM staged_facts)
        GROUP BY statement_type, metric_name, ROLLUP (month)"""
    exact = collect_sorted_rows(run_sql(counts_sql, tables_dir))
    estimated = collect_sorted_rows(
        sketches.approx_reporting_companies(spark, tables_dir)
    )
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], 0.05, 2
    )


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {company_id: estimate for company_id, estimate, _ in heavy_hitters}
    assert {row[-1] for row in heavy_hitters} == {total}
    assert {
        company_id
        for company_id, count in exact_counts.items()
        if count >= 0.002 * total
    } <= estimates.keys()
    for company_id, estimate in estimates.items():
        assert exact_counts[company_id] >= 0.001 * total
        assert abs(estimate - exact_counts[company_id]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, tables_dir):
    exact_counts = run_sql(
        "SELECT company_id, count(*) FROM staged_facts GROUP BY ALL", tables_dir
    )
    heavy_hitters = collect_sorted_rows(
        sketches.approx_heavy_companies(spark, tables_dir)
    )
    assert_heavy_hitters(heavy_hitters, dict(collect_sorted_rows(exact_counts)))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    hot_key = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id < 1_801, -2)
        .when(row_id % 1_100 == 1, -3)
    )
    staged_df = spark.range(600_000).select(
        hot_key.otherwise(row_id).alias("company_id")
    )
    exact_counts = dict(collect_sorted_rows(staged_df.groupBy("company_id").count()))
    heavy_hitters = collect_sorted_rows(sketches.find_heavy_hitters(staged_df))
    assert [company_id for company_id, *_ in heavy_hitters] == [-2, -1]
    assert_heavy_hitters(heavy_hitters, exact_counts)
