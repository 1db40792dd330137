"""Tests for request, ingest run and load views against hand-computed results."""

from datetime import date, datetime, timedelta

from ledgerloom.plans.fetching.responses import (
    archive_changed_responses,
    response_archive,
)
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, OVERVIEW, STATEMENT_TYPES
from ledgerloom.schemas import INCOME_STATEMENT as INCOME
from tests.support import (
    at,
    make_fact_rows,
    add_row_ids,
    response,
    collect_sorted_rows,
    staged_row,
    statement_body,
    year_end,
)

VALID_BODY = statement_body()


def test_quota_usage_flags_26th_call_and_allows_15_second_intervals(answer):
    minutes = [i / 4 for i in range(26)] + [24 * 60 - 0.2, 24 * 60]
    minutes += [24 * 60 + 1 + i for i in range(24)]
    payloads = [
        response(i, "AAA", None, minute=minute) for i, minute in enumerate(minutes)
    ]
    payloads += [payloads[0], response(99, "AAA", None, run=2)]
    runs = [(1, "main", at(0), None, None)]
    assert answer("api_quota_usage", payloads=payloads, ingest_runs=runs) == [
        ("main", date(2025, 3, 1), 27, 2, at(6.25), 0),
        ("main", date(2025, 3, 2), 25, 0, None, 1),
    ]


def test_run_summary_looks_up_other_successful_runs_as_of_start_time(answer):
    runs = [
        ("main", at(5), at(5), 0),
        ("main", at(5), None, None),
        ("main", at(4), at(9), 1),
    ]
    endpoints = [*STATEMENT_TYPES, OVERVIEW]
    payloads = [
        response(i, "AAA", VALID_BODY, endpoint) for i, endpoint in enumerate(endpoints)
    ]
    payloads += [
        payloads[0],
        response(7, "BBB", VALID_BODY),
        response(8, "BBB", None, CASH_FLOW),
    ]
    assert answer("run_summary", ingest_runs=add_row_ids(runs), payloads=payloads) == [
        (1, "main", "succeeded", 6, 2, 4, 1, None),
        (2, "main", "unfinished", 0, 0, 0, 0, at(5)),
        (3, "main", "failed", 0, 0, 0, 0, None),
    ]


def test_failure_streak_requires_two_distinct_consecutive_failures(answer):
    bodies = [None, VALID_BODY, "{}", "<html>", VALID_BODY, None, None, None]
    payloads = [response(i, "AAA", body) for i, body in enumerate(bodies)]
    assert answer("failure_streaks", payloads=payloads + payloads[:1]) == [
        ("AAA", INCOME, 2, at(2), at(3), 2, at(4)),
        ("AAA", INCOME, 5, at(5), at(7), 3, None),
    ]


def test_archive_keeps_first_of_consecutive_duplicate_bodies(store, table):
    bodies = [VALID_BODY, None, VALID_BODY, f"{VALID_BODY} ", VALID_BODY]
    payloads = [response(i, "AAA", body) for i, body in enumerate(bodies)]
    archive_changed_responses(store, table("payloads", payloads * 2))
    archived_df = response_archive(store).read()
    assert collect_sorted_rows(
        archived_df, "response_id", "body", "last_fetched_at", "responses"
    ) == [
        (0, VALID_BODY, at(2), 2),
        (3, f"{VALID_BODY} ", at(3), 1),
        (4, VALID_BODY, at(4), 1),
    ]


def test_manifest_follows_watchlist_order_and_adds_overview_for_unknown_tickers(answer):
    watchlist = add_row_ids(zip(["ZZZ", None, "", "ZZZ"]))
    assert answer(
        "request_manifest", watchlist=watchlist, companies=[(8, "ZZZ", None, None)]
    ) == [
        ("", BALANCE_SHEET, None, 6),
        ("", CASH_FLOW, None, 7),
        ("", INCOME, None, 5),
        ("", OVERVIEW, None, 4),
        ("ZZZ", BALANCE_SHEET, 8, 2),
        ("ZZZ", CASH_FLOW, 8, 3),
        ("ZZZ", INCOME, 8, 1),
    ]


def test_request_is_outstanding_until_any_response_is_loadable(answer):
    payloads = [response(1, "AAA", VALID_BODY), response(2, "AAA", None)]
    payloads += [
        response(response_id, "AAA", "{}", CASH_FLOW) for response_id in (3, 3, 4)
    ]
    assert answer(
        "outstanding_requests", watchlist=[(1, "AAA")], payloads=payloads
    ) == [
        ("AAA", BALANCE_SHEET, 0, None),
        ("AAA", CASH_FLOW, 2, at(4)),
    ]


def test_late_arriving_response_does_not_regress_sync_status(answer):
    payloads = [
        response(i, "AAA", VALID_BODY, statement)
        for i, statement in enumerate(STATEMENT_TYPES, start=10)
    ]
    payloads += [response(20, "AAA", None), response(5, "BBB", VALID_BODY)]
    payloads += [response(30, "AAA", VALID_BODY, minute=6)]
    assert answer("stream_sync_status", payloads=payloads) == [
        ("AAA", at(10), at(11), at(12), at(10), at(20)),
        ("BBB", at(5), None, None, None, at(5)),
    ]


def test_refresh_rotation_schedules_ninth_company_on_second_day(answer):
    last_synced_at = datetime(2025, 7, 1) - timedelta(microseconds=1)
    companies = [(ticker, None, last_synced_at) for ticker in "aZBCDEFG"] + [
        ("never", None, None)
    ]
    assert answer("refresh_rotation", companies=add_row_ids(companies))[-3:] == [
        ("Z", last_synced_at, 8, 1, 1),
        ("a", last_synced_at, 9, 2, 2),
        ("never", None, 1, 1, None),
    ]


def test_load_counts_reconcile_and_include_total_even_for_empty_input(answer):
    rows = [
        staged_row(1, 1),
        staged_row(2, 1, metric="new"),
        staged_row(3, 2, metric="new"),
    ]
    rows += [
        staged_row(4, 1, date="soon"),
        staged_row(5, 1, company=9),
        staged_row(6, 1, 2, None),
    ]
    assert answer(
        "load_counts",
        staged_facts=rows,
        companies=[(1, "AAA", None, None), (2, "BBB", None, None)],
        financial_statements=add_row_ids(make_fact_rows(1, 2024, totalRevenue=None)),
    ) == [
        (False, "AAA", INCOME, 4, 4, 1, 1, 2),
        (False, "BBB", INCOME, 1, 1, 1, 0, 0),
        (True, None, None, 5, 5, 2, 1, 2),
    ]
    assert answer("load_counts") == [(True, None, None, 0, 0, 0, 0, 0)]


def test_reverted_value_creates_new_fact_version(answer):
    updates = [(5, 0), (5, 1), (9, 3), (5, 3), (7, 2)]
    rows = [
        staged_row(i, value, minute=minute) for i, (value, minute) in enumerate(updates)
    ]
    key = (1, INCOME, year_end(2024), "totalRevenue")
    assert answer("fact_version_history", staged_facts=rows) == [
        (*key, 1, 5, at(0), at(2)),
        (*key, 2, 7, at(2), at(3)),
        (*key, 3, 5, at(3), None),
    ]
