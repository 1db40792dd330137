"""Tests that maintenance jobs are idempotent and lose no data when interrupted."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.plans.loading.staged import append_staged
from ledgerloom.plans.maintenance import consolidation, layout, repairs
from ledgerloom.plans.maintenance.restatements import merge_staged
from ledgerloom.schemas import OVERVIEW
from ledgerloom.sources.store import CompactionError
from tests.support import (
    at,
    make_fact_rows,
    add_row_ids,
    response,
    collect_sorted_rows,
    staged_row,
    stop_before_commit,
)


@pytest.fixture
def store(store, table):
    """Seed the store with five years of revenue for one company, with the highest ID on the oldest."""
    store.companies.replace(table("companies", [(1, "AAA", "AAA", at(0))]))
    facts = [
        row
        for year in range(2024, 2019, -1)
        for row in make_fact_rows(1, year, totalRevenue=year)
    ]
    store.facts.replace(table("financial_statements", add_row_ids(facts)))
    return store


def test_merge_is_atomic_and_preserves_ids(store, table):
    original_rows = collect_sorted_rows(store.facts.read(), "id", "metric_value")
    rows = [
        staged_row(1, 7, minute=9),
        staged_row(2, 8),
        staged_row(3, 9, metric="new"),
    ]
    staged_df = table("staged_facts", rows)
    with stop_before_commit("financial_statements"):
        merge_staged(store, staged_df)
    assert (
        collect_sorted_rows(store.facts.read(), "id", "metric_value") == original_rows
    )

    assert collect_sorted_rows(merge_staged(store, staged_df), "merge_action") == [
        ("inserted",),
        ("updated",),
    ]
    assert collect_sorted_rows(merge_staged(store, staged_df)) == []
    *existing_rows, (_, inserted_value) = collect_sorted_rows(
        store.facts.read(), "id", "metric_value"
    )
    assert (existing_rows, inserted_value) == ([(1, 7), *original_rows[1:]], 9)


def test_archiving_recovers_from_interruption_between_writes(store, table):
    with stop_before_commit("financial_statements"):
        layout.archive_periods(store)
    assert (store.facts.read().count(), store.archived_facts.read().count()) == (5, 2)

    layout.archive_periods(store)
    assert layout.archive_periods(store) == 0
    assert collect_sorted_rows(store.facts.read(), "id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(store.archived_facts.read(), "id") == [(4,), (5,)]

    new_and_archived_rows = [
        staged_row(1, 1, metric="new"),
        staged_row(2, 2, date="2020-12-31"),
    ]
    assert append_staged(store, table("staged_facts", new_and_archived_rows)) == 1
    assert collect_sorted_rows(store.facts.read(), "id")[-1] == (6,)


def test_restating_or_renaming_archived_fact_preserves_id_without_duplicates(
    store, table
):
    old_metric_rows = [*make_fact_rows(1, 2020, old=1), *make_fact_rows(1, 2019, old=2)]
    store.facts.append(
        table(
            "financial_statements",
            [(10, *old_metric_rows[0]), (11, *old_metric_rows[1])],
        )
    )
    layout.archive_periods(store)
    changes_df = merge_staged(
        store, table("staged_facts", [staged_row(1, 7, date="2020-12-31")])
    )
    assert collect_sorted_rows(changes_df, "id", "merge_action", "previous_value") == [
        (5, "updated", 2020)
    ]

    append_staged(
        store,
        table("staged_facts", [staged_row(2, 3, date="2021-12-31", metric="old")]),
    )
    outcomes = collect_sorted_rows(repairs.rename_metric(store, "old", "totalRevenue"))
    assert [outcome for _, outcome in outcomes] == ["conflict", "renamed", "conflict"]
    revenue_df = store.all_facts().where("metric_name = 'totalRevenue'")
    assert collect_sorted_rows(revenue_df, "id", "metric_value", "is_archived") == [
        *[(1, 2024, False), (2, 2023, False), (3, 2022, False)],
        *[(4, 2021, True), (5, 7, True), (11, 2, True)],
    ]


def test_compaction_partitions_by_statement_and_fiscal_year(spark, store):
    original_rows = collect_sorted_rows(store.facts.read())
    path = layout.compact_facts(store)
    assert collect_sorted_rows(store.facts.read()) == original_rows
    partition_df = spark.read.parquet(
        f"{path}/statement=INCOME_STATEMENT/fiscal_year=2022"
    )
    assert collect_sorted_rows(partition_df, "metric_value") == [(2022,)]


def test_compaction_is_not_committed_when_rows_are_lost(store, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_and_delete_one_file(writer, path):
        original_write(writer, path)
        next(Path(path).rglob("*.parquet")).unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_one_file)
    with pytest.raises(CompactionError):
        layout.compact_facts(store)
    assert store.facts.read().count() == 5


def test_rename_metric_skips_conflicts_and_is_idempotent(store, table):
    old_metric_rows = [
        (10 + i, *row) for i, row in enumerate(make_fact_rows(1, 2024, old=1))
    ]
    old_metric_rows += [
        (20 + i, *row) for i, row in enumerate(make_fact_rows(1, 2010, old=2))
    ]
    store.facts.append(table("financial_statements", old_metric_rows))
    outcomes = [
        collect_sorted_rows(repairs.rename_metric(store, "old", "totalRevenue"))
        for _ in range(2)
    ]
    assert outcomes == [[(10, "conflict"), (20, "renamed")], [(10, "conflict")]]
    metric_counts_df = store.facts.read().groupBy("metric_name").count()
    assert collect_sorted_rows(metric_counts_df) == [("old", 1), ("totalRevenue", 6)]


def test_repair_names_is_idempotent_and_preserves_sync_timestamp(store, table):
    payloads_df = table("payloads", [response(1, "AAA", '{"Name": "Real"}', OVERVIEW)])
    assert [repairs.repair_names(store, payloads_df) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(store.companies.read()) == [(1, "AAA", "Real", at(0))]


def test_consolidation_records_rejected_lines_and_skips_headers(store, table):
    header = "ticker,company_name,fiscal_date_ending,metric_name,metric_value"
    lines = [header, "A,A,2024-12-31,m,1", "A,,2024-12-31,m,1", "A,A,2024-12-31,m,--"]
    lines_df = table("export_lines", add_row_ids((1, line) for line in lines))
    assert consolidation.consolidate(store, lines_df, table("expected_fields", [])) == 1
    rejected_rows = collect_sorted_rows(
        consolidation.rejected_lines_table(store).read(), "line_id", "reason"
    )
    assert rejected_rows == [(3, "empty_field"), (4, "malformed")]
