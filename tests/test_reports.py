"""Test KPIs and reports against manually calculated values."""

from pathlib import Path

import pytest

from ledgerloom.operators.kpis import pivot_by_period, with_kpis
from ledgerloom.operators.statements import pivot_max, pivot_mean
from ledgerloom.plans.maintenance.layout import archive_periods, compact_facts
from ledgerloom.plans.reporting import export
from ledgerloom.plans.reporting.csv_report import build_report_from_csv
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW
from tests.support import make_fact_rows, add_row_ids, collect_sorted_rows

REPORT_COLUMNS = ["ticker", "company_name", "period_label", "kpi", "formatted"]


@pytest.fixture
def filled_store(store, table):
    """Return a store of two companies, one with conflicting 2023 net incomes and a 2024 loss."""
    facts = [
        *make_fact_rows(
            1,
            2023,
            totalRevenue=800,
            grossProfit=300,
            operatingIncome=100,
            netIncome=40,
        ),
        *make_fact_rows(1, 2023, CASH_FLOW, netIncome=60),
        *make_fact_rows(
            1, 2023, BALANCE_SHEET, totalCurrentAssets=500, totalCurrentLiabilities=300
        ),
        *make_fact_rows(1, 2024, totalRevenue=1000, grossProfit=250, netIncome=-5),
        *make_fact_rows(2, 2024, totalRevenue=10),
    ]
    store.companies.replace(
        table("companies", [(1, "AAA", "A", None), (2, "BBB", "B", None)])
    )
    store.facts.replace(table("financial_statements", add_row_ids(facts)))
    return store


def collect_pivoted_report(report_df):
    pivoted_df = pivot_by_period(report_df).drop("ticker", "company_name")
    return [tuple(pivoted_df.columns), *pivoted_df.collect()]


def expected_report(net_margins):
    return [
        ("kpi", "2023-12-31", "2024-12-31"),
        ("gross_margin_pct", "37.50%", "25.00%"),
        ("operating_margin_pct", "12.50%", "0.00%"),
        ("net_margin_pct", *net_margins),
        ("current_ratio", "1.67", "0.00"),
        ("revenue_yoy_growth_pct", "N/A", "25.00%"),
    ]


def test_csv_report_averages_duplicate_metrics_and_shows_losses(
    spark, filled_store, tmp_path
):
    export.export_store(filled_store, str(tmp_path / "csv"))
    report_df = build_report_from_csv(spark, str(tmp_path / "csv"), "AAA")
    assert collect_pivoted_report(report_df) == expected_report(["6.25%", "-0.50%"])


def test_growth_skips_missing_years_and_handles_zero_revenue_per_mode(table):
    revenues = [(2019, 100), (2020, 0), (2023, 50)]
    rows = [
        row
        for year, value in revenues
        for row in make_fact_rows(1, year, totalRevenue=value)
    ]
    facts_df = table("financial_statements", add_row_ids(rows))

    def collect_growth(kpis_df):
        return [
            pct
            for _, pct in collect_sorted_rows(
                kpis_df, "fiscal_date_ending", "revenue_yoy_growth_pct"
            )
        ]

    assert collect_growth(with_kpis(pivot_mean(facts_df))) == pytest.approx(
        [None, -100, 5e12]
    )
    assert collect_growth(with_kpis(pivot_mean(facts_df), epsilon=None)) == [
        None,
        -100,
        None,
    ]
    assert collect_growth(with_kpis(pivot_max(facts_df))) == [None, -50]


def test_ship_export_creates_byte_identical_copy(spark, filled_store, table, tmp_path):
    filled_store.companies.upsert(
        table("companies", [(2, "BBB", 'Two\n"lines"', None)])
    )
    export_dir = tmp_path / "csv"
    copy_dir = tmp_path / "copy"
    assert (
        export.ship_export(filled_store, str(export_dir), str(copy_dir)).count() == 11
    )
    contents = [
        sorted(map(Path.read_bytes, directory.rglob("part-*")))
        for directory in (export_dir, copy_dir)
    ]
    assert contents[0] == contents[1]
    reports = [
        collect_sorted_rows(build_report_from_csv(spark, str(directory)))
        for directory in (export_dir, copy_dir)
    ]
    assert reports[0] == reports[1]


def test_ship_export_raises_when_copy_is_missing_records(
    filled_store, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        export, "copy_export", lambda _spark, _export, copy_dir: Path(copy_dir).mkdir()
    )
    with pytest.raises(
        export.ExportVerificationError, match="11 records exported, 0 read"
    ):
        export.ship_export(filled_store, str(tmp_path / "csv"), str(tmp_path / "copy"))
