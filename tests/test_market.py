"""Tests for rankings, rollups, trends and report layouts against hand-computed results."""

from datetime import date, timedelta

from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW
from ledgerloom.schemas import INCOME_STATEMENT as INCOME
from tests.support import make_fact_rows, add_row_ids, staged_row, year_end

Y23, Y24 = year_end(2023), year_end(2024)


def test_tied_peers_share_a_rank(answer):
    metrics_by_company = {
        1: (100, 40),
        2: (200, 80),
        3: (100, 10),
        4: (100, -5),
        5: (0, 1),
        6: (100, None),
    }
    facts = []
    for company_id, (revenue, profit) in metrics_by_company.items():
        facts += make_fact_rows(
            company_id, 2024, totalRevenue=revenue, grossProfit=profit
        )
    assert answer("peer_kpi_ranks", financial_statements=add_row_ids(facts)) == [
        (company_id, Y24, "gross_margin_pct", 2024, margin, 4, rank, 25.0)
        for company_id, margin, rank in [
            (1, 40.0, 1),
            (2, 40.0, 1),
            (3, 10.0, 3),
            (4, -5.0, 4),
        ]
    ]


def test_top_revenue_growth_breaks_ties_by_ticker_and_excludes_non_annual_periods(
    answer,
):
    cases = {"short": (349, 900), "long": (381, 900), "y": (350, 400), "z": (380, 300)}
    cases |= dict.fromkeys("aHGFEDCBA", (365, 200))
    facts = []
    for company_id, (days, revenue) in enumerate(cases.values()):
        facts += [(company_id, INCOME, Y24 - timedelta(days), "totalRevenue", 100)]
        facts += make_fact_rows(company_id, 2024, totalRevenue=revenue)
    companies = [
        (company_id, ticker, None, None) for company_id, ticker in enumerate(cases)
    ]
    result = answer(
        "top_revenue_growth",
        financial_statements=add_row_ids(facts),
        companies=companies,
    )
    assert result[0] == (2024, 1, "y", Y24, 400, 100, 300.0)
    assert [row[1:3] for row in result] == list(enumerate("yzABCDEFGH", start=1))


def test_size_bands_begin_at_100_million_and_10_billion(answer):
    small, mid, large = 10**8 - 1, 10**8, 10**10
    facts = make_fact_rows(1, 2023, totalRevenue=small) + make_fact_rows(
        3, 2023, totalRevenue=0, netIncome=-1
    )
    facts += make_fact_rows(1, 2024, totalRevenue=mid, netIncome=-mid)
    facts += make_fact_rows(2, 2024, totalRevenue=large, grossProfit=large)
    assert answer("market_kpi_rollup", financial_statements=add_row_ids(facts)) == [
        (None, "all", 3, 2, 1, small + mid + large, 98.039216, 0.0, -0.980392),
        (None, "large", 1, 1, 0, large, 100.0, 0.0, 0.0),
        (None, "mid", 1, 1, 1, mid, 0.0, 0.0, -100.0),
        (None, "small", 1, 1, 0, small, 0.0, 0.0, 0.0),
        (2023, "all", 1, 1, 0, small, 0.0, 0.0, 0.0),
        (2023, "small", 1, 1, 0, small, 0.0, 0.0, 0.0),
        (2024, "all", 2, 2, 1, mid + large, 99.009901, 0.0, -0.990099),
        (2024, "large", 1, 1, 0, large, 100.0, 0.0, 0.0),
        (2024, "mid", 1, 1, 1, mid, 0.0, 0.0, -100.0),
    ]


def test_trends_skip_periods_without_revenue_and_require_a_full_year(answer):
    revenues = {2016: 100, 2017: 0, 2018: 300, 2020: 1600}
    facts = [
        (1, INCOME, year_end(year), "totalRevenue", value)
        for year, value in revenues.items()
    ]
    facts += make_fact_rows(1, 2018, operatingIncome=500)
    for company_id, span_days in [(2, 364), (3, 365)]:
        facts += [
            (company_id, INCOME, Y24 - timedelta(days), "totalRevenue", 5)
            for days in (span_days, 9, 0)
        ]
    trends = answer("three_period_trends", financial_statements=add_row_ids(facts))
    assert [row[2:] for row in trends[:3]] == [
        (None, None, 0),
        (None, None, 1),
        (100.0, 25.0, 2),
    ]
    assert (trends[5], trends[8]) == ((2, Y24, None, None, 0), (3, Y24, 0.0, 0.0, 0))


def test_common_size_base_depends_on_statement_type(answer):
    facts = make_fact_rows(1, 2024, totalRevenue=200) + make_fact_rows(
        1, 2024, BALANCE_SHEET, bookAssets=0
    )
    facts += make_fact_rows(1, 2020, CASH_FLOW, cash=-100) + make_fact_rows(
        1, 2024, CASH_FLOW, cash=50
    )
    assert answer(
        "common_size_statements", financial_statements=add_row_ids(facts)
    ) == [
        (1, BALANCE_SHEET, Y24, "bookAssets", 0, None, None, None),
        (1, CASH_FLOW, year_end(2020), "cash", -100, None, None, None),
        (1, CASH_FLOW, Y24, "cash", 50, 25.0, -100, 150.0),
        (1, INCOME, Y24, "totalRevenue", 200, 100.0, None, None),
    ]


def test_row_staged_at_cutoff_appears_in_next_monthly_snapshot(answer):
    minutes_to_april = 31 * 24 * 60
    minutes_to_june = 92 * 24 * 60
    rows = [
        staged_row(1, 200, date="2023-12-31"),
        staged_row(2, 50, 1, "2023-12-31", "netIncome"),
    ]
    rows += [
        staged_row(3, 100, date="2023-12-31", minute=minutes_to_april),
        staged_row(4, 7, minute=minutes_to_june),
    ]
    assert answer("point_in_time_margins", staged_facts=rows) == [
        (date(2025, 4, 1), 1, Y23, 200, 50, 25.0),
        (date(2025, 5, 1), 1, Y23, 100, 50, 50.0),
        (date(2025, 7, 1), 1, Y24, 7, None, None),
    ]


def test_company_directory_uses_min_name_from_earliest_date(answer):
    prefixes = [
        "a,Only,2024",
        "Z,Alpha,2024",
        'Z,"Zed, Inc.",2023',
        "Z,zed,2023",
        "Z,,2020",
    ]
    lines = add_row_ids((1, f"{prefix}-12-31,m,1") for prefix in prefixes)
    result = answer("company_directory", export_lines=lines)
    assert result == [("Z", 1, "Zed, Inc. (Z)", 2), ("a", 2, "Only (a)", 1)]
