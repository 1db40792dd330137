"""Edge case tests for outlier clipping and duplicate company grouping."""

from fractions import Fraction

import pytest

from ledgerloom.plans.analytics.duplicates import group_companies
from ledgerloom.plans.analytics.outliers import clip_margins
from ledgerloom.sources.tables import create_small_dataframe
from tests.support import make_fact_rows, add_row_ids, collect_sorted_rows


def clip_outliers_exact(margins: list[float]) -> tuple[int, int, float]:
    """Apply iterative 3-sigma clipping using exact fractions.

    Return the outlier count, the number of iterations that removed outliers, and the final mean.
    """
    remaining, iterations = [Fraction(margin) for margin in margins], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((margin - mean) ** 2 for margin in remaining) / len(remaining)
        inliers = [
            margin for margin in remaining if (margin - mean) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            return len(margins) - len(remaining), iterations, float(mean)
        remaining, iterations = inliers, iterations + 1


def test_clipping_matches_exact_arithmetic(spark):
    margins_by_year = {
        2020: [0.1] * 30,
        2021: [0.1] * 9 + [0.7],
        2022: [0.1] * 18 + [0.7] * 2,
        2023: [0.1] * 10 + [0.7],
        2024: [*map(float, range(40)), *[(-10.0) ** power for power in range(3, 10)]],
    }
    rows = [
        (year, margin)
        for year, margins in margins_by_year.items()
        for margin in margins
    ]
    bounds_df = clip_margins(
        create_small_dataframe(spark, rows, "fiscal_year INT, margin DOUBLE")
    )
    actual = collect_sorted_rows(
        bounds_df, "fiscal_year", "outliers", "rounds", "mean_pct"
    )
    assert actual == [
        pytest.approx((year, *clip_outliers_exact(margins)))
        for year, margins in margins_by_year.items()
    ]


def test_chained_ticker_changes_form_one_company_group(table):
    def make_statement_rows(company: int, year: int, revenue: int) -> list[tuple]:
        return make_fact_rows(
            company, year, totalRevenue=revenue, operatingIncome=2, netIncome=1
        )

    chain = [7, 3, 9, 5, 8]
    rows = [
        row
        for year, pair in enumerate(zip(chain, chain[1:]), start=2020)
        for company in pair
        for row in make_statement_rows(company, year, 100)
    ]
    # Companies 1 and 2 must not be linked through zero revenue or an unregistered company.
    rows += [*make_statement_rows(1, 2010, 0), *make_statement_rows(2, 2010, 0)]
    rows += [*make_statement_rows(1, 2011, 5), *make_statement_rows(99, 2011, 5)]
    rows += [*make_statement_rows(2, 2012, 5), *make_statement_rows(99, 2012, 5)]
    companies_df = table(
        "companies", [(company, str(company), None, None) for company in [1, 2, *chain]]
    )
    groups_df = group_companies(
        table("financial_statements", add_row_ids(rows)), companies_df
    )
    expected = [(1, 1, 1), (2, 2, 1), *[(company, 3, 5) for company in sorted(chain)]]
    assert (
        collect_sorted_rows(groups_df, "company_id", "group_id", "group_size")
        == expected
    )
