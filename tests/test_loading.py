"""Tests for load output, idempotency and recovery after an interrupted run."""

import json

import pytest

from ledgerloom.plans.loading import reviews, screening, validation
from ledgerloom.plans.loading.inserts import skipped_table
from ledgerloom.plans.loading.staged import append_staged, rejected_table
from ledgerloom.schemas import INCOME_STATEMENT
from tests.awkward import LONG_MAX
from tests.support import (
    at,
    add_row_ids,
    report,
    response,
    collect_sorted_rows,
    staged_row,
    statement_body,
    stop_before_commit,
)

FOUR_YEAR_BODY = statement_body(
    *[report(year, totalRevenue=year) for year in (2022, 2024, 2021, 2023)]
)


def read_stored_values(store):
    return collect_sorted_rows(
        store.facts.read(), "company_id", "metric_name", "metric_value"
    )


def test_append_staged_rejects_invalid_rows_and_is_idempotent(store, table):
    store.companies.replace(table("companies", [(1, "AAA", "A", None)]))
    staged_df = table(
        "staged_facts",
        [
            staged_row(1, 10),
            staged_row(2, 20),
            staged_row(3, 30, date="2024"),
            staged_row(4, 40, company=9),
        ],
    )
    assert [append_staged(store, staged_df) for _ in range(2)] == [1, 0]
    assert read_stored_values(store) == [(1, "totalRevenue", 10)]
    rejected_rows = collect_sorted_rows(
        rejected_table(store).read(), "row_id", "reason"
    )
    assert rejected_rows == [(3, "bad_date"), (4, "unknown_company")]


def test_quarantined_reports_are_not_loaded_until_released(store, table):
    expected_fields_df = table(
        "expected_fields", [(INCOME_STATEMENT, "totalRevenue", True)]
    )
    reports = [
        report(2024, totalRevenue=10),
        report(2023, totalRevenue=-5, grossProfit=1),
        report(2022, revenueTotal=8),
    ]
    payloads_df = table(
        "payloads",
        [response(1, "AAA", statement_body(*reports)), response(2, "BBB", None)],
    )
    results = [
        validation.ingest_validated(store, payloads_df, expected_fields_df)
        for _ in range(2)
    ]
    assert [(result.inserted, result.quarantined) for result in results] == [
        (1, 2),
        (0, 0),
    ]
    assert read_stored_values(store) == [(1, "totalRevenue", 10)]
    assert collect_sorted_rows(
        skipped_table(store).read(), "response_id", "reason"
    ) == [(2, "Malformed")]
    quarantined_rows = collect_sorted_rows(
        validation.quarantine_table(store).read(), "reasons", "content"
    )
    assert [
        (reasons, json.loads(content)) for reasons, content in quarantined_rows
    ] == [
        ("missing_field", reports[2]),
        ("negative_revenue,gross_above_revenue", reports[1]),
    ]

    renames = {"revenueTotal": "totalRevenue"}
    assert [
        validation.release_renamed(store, expected_fields_df, renames) for _ in range(2)
    ] == [1, 0]
    assert read_stored_values(store) == [
        (1, "totalRevenue", 8),
        (1, "totalRevenue", 10),
    ]


def test_approved_report_loads_once_and_others_stay_quarantined_for_review(
    store, table
):
    report_jsons = [
        json.dumps(report(2024, a="--", b=2)),
        '{"a": "5"}',
        json.dumps(report(2022, a=1)),
    ]
    quarantined_rows = add_row_ids(
        (at(0), "NEW", INCOME_STATEMENT, "not_integer", text) for text in report_jsons
    )
    reviews.review_table(store).replace(table("quarantined_reports", quarantined_rows))
    decisions = [
        (1, 1, at(2), "approve", [("a", "0"), ("a", "1"), (None, "9")]),
        (2, 1, at(1), "reject", None),
        (3, 2, at(1), "approve", []),
        (4, 3, at(1), "reject", None),
    ]

    def apply_reviews():
        inserted_count = reviews.release_reviewed(
            store, table("quarantine_reviews", decisions)
        )
        return inserted_count, collect_sorted_rows(
            reviews.review_table(store).read(), "review_id", "outcome"
        )

    with stop_before_commit("quarantined_reports"):
        apply_reviews()
    assert apply_reviews() == (0, [(1, "released"), (3, "unloadable"), (4, "rejected")])
    decisions.append((5, 2, at(3), "approve", [("fiscalDateEnding", "2023-12-31")]))
    assert apply_reviews() == (1, [(1, "released"), (4, "rejected"), (5, "released")])
    assert read_stored_values(store) == [(1, "a", 1), (1, "a", 5), (1, "b", 2)]
    assert collect_sorted_rows(reviews.review_table(store).read(), "report") == sorted(
        zip(report_jsons)
    )


def test_screening_quarantines_entire_inconsistent_statement_and_is_idempotent(
    store, table
):
    store.companies.replace(table("companies", [(1, "AAA", "A", None)]))
    batches = [
        [
            ("grossProfit", -2),
            ("totalRevenue", LONG_MAX),
            ("costOfSales", -LONG_MAX),
            ("x", 1),
        ],
        [
            ("grossProfit", 3),
            ("totalRevenue", 5),
            ("costOfSales", 2),
            ("grossProfit", 4),
        ],
        [("grossProfit", 9), ("y", 1)],
    ]
    rows = add_row_ids(
        (batch_id, at(0), 1, INCOME_STATEMENT, "2024-12-31", *metric)
        for batch_id, metrics in enumerate(batches)
        for metric in metrics
    )
    columns = ["batch_id", "rules_checked", "broken_rules", "facts_inserted"]
    for insert_counts in ([3, 1], [0, 0]):
        outcomes = collect_sorted_rows(
            screening.screen_and_load(store, table("staged_facts", rows)), *columns
        )
        assert outcomes == [
            (0, 1, "gross_profit", 0),
            (1, 1, None, insert_counts[0]),
            (2, 0, None, insert_counts[1]),
        ]
    violations = [{"rule": "gross_profit", "reported": -2, "derived": 2 * LONG_MAX}]
    quarantined_rows = collect_sorted_rows(
        screening.failed_statements_table(store).read(), "row_id", "broken"
    )
    assert quarantined_rows == [(row_id, violations) for row_id in (1, 2, 3, 4)]
    assert collect_sorted_rows(store.facts.read(), "metric_value") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
