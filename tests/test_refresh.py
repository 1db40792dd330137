"""Test that the scheduled refresh jobs recover from interrupted runs."""

from datetime import datetime, timedelta, timezone

import pytest

from ledgerloom.plans.refresh import backoff, rolling
from ledgerloom.plans.refresh.monthly import refresh_all, report_table
from ledgerloom.schemas import STATEMENT_TYPES
from ledgerloom.sources.long_csv import get_current_export
from tests.support import (
    at,
    report,
    response,
    collect_sorted_rows,
    statement_body,
    stop_before_commit,
)

BODY = statement_body(report(2024, totalRevenue=200, netIncome=-10))
COMPLETE_RUN = [
    response(i, "AAA", BODY, statement_type)
    for i, statement_type in enumerate(STATEMENT_TYPES)
]


def test_rolling_refresh_commits_facts_before_sync_times(store, table):
    companies = [(1, "AAA", "A", None), (2, "BBB", "B", at(0)), (3, "CCC", "C", at(1))]
    store.companies.replace(table("companies", companies))
    partial_runs = [response(5, "BBB", BODY), response(6, "CCC", BODY)]
    payloads_df = table("payloads", COMPLETE_RUN + partial_runs)
    midnight_utc = datetime(2025, 7, 1)
    run_time = datetime(2025, 7, 1, 2, tzinfo=timezone(timedelta(hours=2)))

    with stop_before_commit("companies"):
        rolling.refresh_stalest(store, payloads_df, run_time, budget=7)
    assert (
        store.facts.read().count(),
        collect_sorted_rows(store.companies.read()),
    ) == (8, companies)

    outcomes_df = rolling.refresh_stalest(store, payloads_df, run_time, budget=7)
    assert collect_sorted_rows(outcomes_df) == [
        ("AAA", 3, 0, midnight_utc),
        ("BBB", 1, 0, at(0)),
    ]
    assert store.facts.read().count() == 8
    assert collect_sorted_rows(store.companies.read()) == [
        (1, "AAA", "A", midnight_utc),
        *companies[1:],
    ]


def test_failing_companies_back_off_and_daily_runs_are_idempotent(store, table):
    failing_companies = [(i, f"F{i}", None, None) for i in range(2, 10)]
    store.companies.replace(
        table("companies", [(1, "AAA", "A", at(0)), *failing_companies])
    )
    payloads_df = table("payloads", [*COMPLETE_RUN, response(5, "F2", BODY)])

    def run_refresh(day):
        outcomes_df = backoff.refresh_due(store, payloads_df, datetime(2025, 7, day))
        rows = collect_sorted_rows(
            outcomes_df, "ticker", "facts_inserted", "failures", "due_date"
        )
        return [(*row, due_date.day) for *row, due_date in rows]

    with stop_before_commit("financial_statements"):
        run_refresh(1)
    assert run_refresh(1) == [
        ("F2", 2, 1, 3),
        *[(f"F{i}", 0, 1, 3) for i in range(3, 10)],
    ]
    with stop_before_commit("companies"):
        run_refresh(2)
    assert run_refresh(2) == [("AAA", 6, 0, 3)]
    assert run_refresh(3) == [(f"F{i}", 0, 2, 7) for i in range(2, 10)]
    assert store.facts.read().count() == 8
    assert collect_sorted_rows(store.companies.read()) == [
        (1, "AAA", "A", datetime(2025, 7, 2)),
        *failing_companies,
    ]
    failed_statements = (
        backoff.attempt_table(store).read().where("ticker = 'F2'").first().failed
    )
    assert failed_statements == [
        ("BALANCE_SHEET", "No response"),
        ("CASH_FLOW", "No response"),
    ]


def test_rejects_budget_too_small_for_one_company():
    with pytest.raises(ValueError, match="budget"):
        rolling.companies_per_day(2)


def test_advance_sync_times_is_idempotent(store, table):
    store.companies.replace(table("companies", [(1, "AAA", "A", None)]))
    syncs_df = rolling.get_latest_complete_syncs(table("payloads", COMPLETE_RUN))
    assert [rolling.advance_sync_times(store, syncs_df) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(store.companies.read(), "last_synced_at") == [(at(2),)]


def test_monthly_refresh_reruns_only_stale_steps(spark, store, table, tmp_path):
    export_dir = str(tmp_path / "export")
    watchlist_df = table("watchlist", [(1, "AAA")])

    def run_refresh(responses):
        report_df = refresh_all(
            store, watchlist_df, table("payloads", responses), export_dir
        )
        margins = collect_sorted_rows(
            report_df.where("kpi = 'net_margin_pct'"), "period_label", "formatted"
        )
        return (
            margins,
            get_current_export(spark, export_dir).number,
            report_table(store).version(),
        )

    with stop_before_commit("kpi_report"):
        run_refresh(COMPLETE_RUN)
    assert (
        run_refresh(COMPLETE_RUN)
        == run_refresh(COMPLETE_RUN)
        == ([("2024-12-31", "-5.00%")], 1, 2)
    )

    next_year_response = response(
        9, "AAA", statement_body(report(2025, totalRevenue=100)), run=2
    )
    assert run_refresh([next_year_response]) == (
        [("2024-12-31", "-5.00%"), ("2025-12-31", "0.00%")],
        2,
        3,
    )
