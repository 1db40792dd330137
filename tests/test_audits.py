"""Tests for response, staging, fact and export audits against hand-computed results."""

import json
from datetime import date

from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW
from ledgerloom.schemas import INCOME_STATEMENT as INCOME
from tests.awkward import LONG_MAX, LONG_MIN
from tests.support import (
    at,
    make_fact_rows,
    add_row_ids,
    report,
    response,
    statement_body,
    year_end,
)

COMPANIES = [(1, "AAA", "A", None)]
Y22, Y23, Y24 = map(year_end, (2022, 2023, 2024))


def test_schema_validation_reports_each_violation_once(answer):
    expected_fields = [
        (INCOME, name, name != "optional")
        for name in ("a", "b", "c", "gone", "optional")
    ]
    body = statement_body(
        report(2024, a=" +7 ", b=None, c="1.5", optional=None, Gone=1)
    )
    payloads = [response(1, "AAA", body)] * 2
    result = answer(
        "validate_schema", payloads=payloads, expected_fields=expected_fields
    )
    violations = [
        ("Gone", "unexpected"),
        ("b", "empty"),
        ("c", "not_integer"),
        ("gone", "missing"),
    ]
    assert result == [
        (1, 1, field, "AAA", INCOME, violation) for field, violation in violations
    ]


def test_dropped_values_audit_counts_only_int64_values_as_kept(answer):
    values = [
        LONG_MAX,
        str(LONG_MIN),
        " 007 ",
        LONG_MAX + 1,
        None,
        "None",
        "none",
        "1e3",
    ]
    payloads = [
        response(1, "AAA", statement_body(*[{"a": value} for value in values]))
    ] * 2
    assert [row[2:] for row in answer("dropped_values_audit", payloads=payloads)] == [
        ("kept", 3, 1, 37.5),
        ("none", 1, 1, 12.5),
        ("not_integer", 2, 1, 25.0),
        ("null", 1, 1, 12.5),
        ("out_of_range", 1, 1, 12.5),
    ]


def test_schema_drift_weeks_start_at_midnight_on_monday(answer):
    minutes_to_monday = 2 * 24 * 60
    payloads = [
        response(1, "AAA", statement_body({"old": None}), minute=minutes_to_monday - 1),
        response(
            2, "AAA", statement_body({"new": 1}, {"new": 2}), minute=minutes_to_monday
        ),
        response(3, "AAA", statement_body(), minute=minutes_to_monday),
    ]
    assert answer("schema_drift", payloads=payloads) == [
        (INCOME, date(2025, 2, 24), "new", 1, 0, None),
        (INCOME, date(2025, 2, 24), "old", 1, 1, None),
        (INCOME, date(2025, 3, 3), "new", 1, 1, "appeared"),
        (INCOME, date(2025, 3, 3), "old", 1, 0, "vanished"),
    ]


def test_ignored_restatements_use_only_latest_fetched_value(answer):
    facts = add_row_ids(make_fact_rows(1, 2024, a=-200, b=0, c=5, d=None))
    payloads = [
        response(
            1, "AAA", statement_body(report(2024, a=-100, b=1, c=5, d=1)), minute=9
        ),
        response(2, "AAA", statement_body(report(2024, a=7, c=6))),
    ]
    tables = {
        "payloads": payloads,
        "companies": COMPANIES,
        "financial_statements": facts,
    }
    assert answer("ignored_restatements", **tables) == [
        ("AAA", INCOME, Y24, "a", -200, -100, 1, 50.0),
        ("AAA", INCOME, Y24, "b", 0, 1, 1, None),
    ]


def test_ticker_with_multiple_currencies_is_flagged(answer):
    currency_by_year = {2021: None, 2022: "XTS", 2023: "USD", 2024: "USD"}
    reports = [
        report(year, reportedCurrency=currency)
        for year, currency in currency_by_year.items()
    ]
    payloads = [response(1, "AAA", statement_body(*reports))]
    payloads.append(response(2, "BBB", statement_body(*reports[:2])))
    assert answer("reporting_currencies", payloads=payloads) == [
        ("AAA", "USD", 2, Y23, Y24, True),
        ("AAA", "XTS", 1, Y22, Y22, True),
        ("BBB", "XTS", 1, Y22, Y22, False),
    ]


def test_staging_audit_counts_duplicates_only_within_a_batch(answer):
    batch_metrics = [(1, "a", 1), (1, "a", 1), (1, "b", 1), (1, "b", 2), (2, "a", 3)]
    rows = [
        (batch_id, at(0), 1, INCOME, "2024-12-31", *metric)
        for batch_id, *metric in batch_metrics
    ]
    rows += [(3, at(0), 9, INCOME, "2023-02-29", "a", 1)] * 2
    result = answer(
        "staging_constraint_audit", staged_facts=add_row_ids(rows), companies=COMPANIES
    )
    assert result == [(1, 4, 0, 0, 2, 1), (3, 2, 2, 2, 0, 0)]


def test_rename_candidates_match_on_value_in_batches_without_old_name(answer):
    values_by_year = {2021: (0, 0), 2022: (7, 1), 2023: (5, 1), 2024: (5, 5)}
    facts = [
        row
        for year, (a, b) in values_by_year.items()
        for row in make_fact_rows(1, year, a=a, b=b)
    ]
    rows = [
        (1, at(0), 1, INCOME, f"{year}-12-31", "new", a)
        for year, (a, _) in values_by_year.items()
    ]
    rows += [rows[-1], (1, at(0), 1, INCOME, "2022-12-31", "a", 7)]
    assert answer(
        "renamed_metric_candidates",
        staged_facts=add_row_ids(rows),
        financial_statements=add_row_ids(facts),
        expected_fields=[(INCOME, "a", True), (INCOME, "b", True)],
    ) == [(INCOME, "new", "a", 2, True), (INCOME, "new", "b", 1, False)]


def test_accounting_identities_are_flagged_only_beyond_tolerance(answer):
    facts = make_fact_rows(1, 2022, grossProfit=1, totalRevenue=1000)
    for year, delta in [(2023, 1), (2024, 2)]:
        cash_flow = {
            "cashFromOperations": 1000,
            "capitalSpend": 500,
            "cashFromFunding": -100,
        }
        balance_sheet = {
            "bookAssets": 1000,
            "bookLiabilities": 700,
            "ownersEquity": 300 - delta,
        }
        facts += make_fact_rows(
            1, year, grossProfit=600 + delta, totalRevenue=1000, costOfSales=400
        )
        facts += make_fact_rows(
            1, year, netIncome=800 + delta, pretaxResult=1000, taxCharge=200
        )
        facts += make_fact_rows(1, year, BALANCE_SHEET, **balance_sheet)
        facts += make_fact_rows(
            1, year, CASH_FLOW, netCashChange=400 + delta, **cash_flow
        )
    assert answer(
        "accounting_identity_breaks", financial_statements=add_row_ids(facts)
    ) == [
        (1, Y24, BALANCE_SHEET, "bookAssets", 1000, 998),
        (1, Y24, CASH_FLOW, "netCashChange", 402, 400),
        (1, Y24, INCOME, "grossProfit", 602, 600),
        (1, Y24, INCOME, "netIncome", 802, 800),
    ]


def test_export_drift_matches_values_from_any_statement_type(answer):
    facts = make_fact_rows(1, 2024, a=1, b=None) + make_fact_rows(
        1, 2024, CASH_FLOW, a=2
    )
    facts += make_fact_rows(1, 2023, a=1)
    metrics = ["a,1", "a,2", "a,2", "a,3", "b,1", "c,1", "a,--"]
    lines = [f"AAA,A,2024-12-31,{metric}" for metric in metrics] + [
        "ZZZ,Z,2024-12-31,a,1"
    ]
    assert answer(
        "export_drift",
        export_lines=add_row_ids((7, line) for line in lines),
        companies=COMPANIES,
        financial_statements=add_row_ids(facts),
    ) == [(7, "AAA", 3, 2, 1, 1), (7, "ZZZ", 0, 0, 1, 0)]


def test_watchlist_audit_reports_issues_with_normalized_ticker(answer):
    tickers = ["TEN.LETTER", "ELEVEN.LONG", " aaa", "Ü", "Ü", None]
    assert answer(
        "watchlist_audit", watchlist=add_row_ids(zip(tickers)), companies=COMPANIES
    ) == [
        (None, "missing", 1, 6, None, None),
        (" aaa", "lower_case", 1, 3, "AAA", 1),
        (" aaa", "padded", 1, 3, "AAA", 1),
        ("ELEVEN.LONG", "too_long", 1, 2, "ELEVEN.LONG", None),
        ("Ü", "not_ascii", 2, 4, "Ü", None),
        ("Ü", "repeated", 2, 4, "Ü", None),
    ]


def test_annual_report_is_reconciled_with_latest_four_consecutive_quarters(answer):
    def make_quarterly_body(*period_ends, **metrics):
        reports = [
            {"fiscalDateEnding": f"2024-{month_day}", **metrics}
            for month_day in period_ends
        ]
        return json.dumps({"quarterlyReports": reports})

    annual_report = report(
        2024, totalRevenue=400, grossProfit=0, operatingIncome=4, netIncome=-200
    )
    base_metrics = {
        "totalRevenue": 100,
        "grossProfit": 0,
        "operatingIncome": 1,
        "netIncome": -50,
    }
    payloads = [
        response(1, "AAA", statement_body(annual_report, report(2023, totalRevenue=1))),
        response(
            2,
            "AAA",
            make_quarterly_body("03-31", "06-30", "09-30", "12-31", **base_metrics),
        ),
        response(
            3,
            "AAA",
            make_quarterly_body(
                "12-31", totalRevenue=104, grossProfit=0, netIncome=-53
            ),
        ),
        response(4, "GAP", statement_body(annual_report)),
        response(
            5,
            "GAP",
            make_quarterly_body("01-31", "06-30", "09-30", "12-31", **base_metrics),
        ),
        response(6, "BIG", statement_body(report(2024, totalRevenue=LONG_MAX))),
        response(
            7,
            "BIG",
            make_quarterly_body(
                "03-31", "06-30", "09-30", "12-31", totalRevenue=LONG_MAX
            ),
        ),
    ]
    assert answer("quarterly_annual_reconciliation", payloads=payloads * 2) == [
        ("AAA", Y24, "grossProfit", 0, 0, None, True),
        ("AAA", Y24, "netIncome", -200, -203, -1.5, False),
        ("AAA", Y24, "totalRevenue", 400, 404, 1.0, True),
        ("BIG", Y24, "totalRevenue", LONG_MAX, 4 * LONG_MAX, 300.0, False),
    ]
