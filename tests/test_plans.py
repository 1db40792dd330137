"""Test the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import responses
from ledgerloom.operators.responses import extract_valid_reports, extract_report_facts
from ledgerloom.plans.analytics.market import top_revenue_growth
from ledgerloom.plans.loading.staged import load_counts, rejected_rows
from ledgerloom.plans.maintenance.restatements import merge_staged
from ledgerloom.plans.quality.responses import ignored_restatements, value_verdicts
from ledgerloom.session import settings
from ledgerloom.sources.long_csv import parse_complete_lines
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table
from tests.support import (
    make_fact_rows,
    add_row_ids,
    get_physical_plan,
    report,
    response,
    collect_sorted_rows,
    get_shuffle_schemas,
    staged_row,
    stages_run,
    statement_body,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_top_ten_limit_is_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_revenue_growth(spark, small_dir)
    )


def test_flattening_parses_body_once_without_shuffle(spark, small_dir):
    facts_df = extract_report_facts(
        extract_valid_reports(read_table(spark, small_dir, "payloads"), latest=3)
    )
    plan = get_physical_plan(facts_df.where(F.col("metric_value") > 0))
    # The second parse determines the failure reason and only runs on bodies that failed.
    assert plan.count('concat({"items":[, body#') == 2
    assert "Exchange" not in plan


def test_csv_line_is_split_once_regardless_of_filters(spark, small_dir):
    parsed_df = parse_complete_lines(read_table(spark, small_dir, "export_lines"))
    assert (
        get_physical_plan(parsed_df.where("ticker = 'NA' AND metric_value > 0")).count(
            "split("
        )
        == 1
    )


@pytest.mark.parametrize("job", [value_verdicts])
def test_reports_are_sorted_only_within_bounded_partitions(table, monkeypatch, job):
    monkeypatch.setattr(responses, "RESPONSES_PER_TASK", 2)
    body = statement_body(report(2024, a=1))
    plan = get_physical_plan(
        job(table("payloads", [response(i, "AAA", body) for i in range(1_000)]))
    )
    after_shuffle, before_shuffle = re.split(
        r"Exchange hashpartitioning\(response_id#\d+L, 501\)", plan
    )
    assert "Sort" in after_shuffle and "Sort" not in before_shuffle


def test_heavily_duplicated_responses_are_deduplicated_before_shuffle(spark, table):
    frequent_response = response(
        1, "AAA", statement_body(report(2024, a=1), report(2023, a=None))
    )
    rare_response = response(2, "BBB", statement_body(report(2024, a=2)))
    payloads_df = table(
        "payloads", [frequent_response] * 3_000 + [rare_response] * 2
    ).coalesce(3)
    with stages_run(spark) as stages:
        verdicts = collect_sorted_rows(
            value_verdicts(payloads_df), "verdict", "entries", "tickers"
        )
    assert verdicts == [("kept", 2, 2), ("none", 1, 1)]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_staging_queries_avoid_redundant_scans(spark, small_dir):
    unknown_companies_df = spark.range(3).toDF("company_id")
    rejected_df = rejected_rows(
        read_table(spark, small_dir, "staged_facts"), unknown_companies_df
    )
    assert get_shuffle_schemas(rejected_df) == []
    assert get_physical_plan(rejected_df).count("staged_facts.parquet") == 1
    assert get_physical_plan(load_counts(spark, small_dir)).count("FileScan") == 4


def test_ignored_restatements_shuffles_facts_once(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONF):
        shuffle_schemas = get_shuffle_schemas(ignored_restatements(spark, small_dir))
    assert (
        sum(
            "metric_value" in schema and "response_id" not in schema
            for schema in shuffle_schemas
        )
        == 1
    )


@pytest.fixture
def compacted(store, table):
    """Return a compacted store with two statement types for each of five years."""
    facts = [
        row
        for year in range(2020, 2025)
        for row in make_fact_rows(1, year, totalRevenue=1)
        + make_fact_rows(1, year, "CASH_FLOW", netIncome=1)
    ]
    store.companies.replace(table("companies", [(1, "AAA", "A", None)]))
    store.facts.replace(table("financial_statements", add_row_ids(facts)))
    store.facts.compact()
    return store


def test_statement_type_filter_prunes_partitions(compacted):
    plan = get_physical_plan(
        compacted.facts.read().where("statement_type = 'CASH_FLOW'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*\(statement#\d+ = CASH_FLOW\)", plan)


def test_small_load_prunes_by_statement_and_date_without_shuffling_facts(
    compacted, table
):
    incoming_df = table(
        "financial_statements", add_row_ids(make_fact_rows(1, 2023, totalRevenue=9))
    )
    existing_df = compacted.counterparts(materialize(incoming_df))
    partition_filters = re.search(
        r"PartitionFilters: \[[^]]*INCOME_STATEMENT[^]]*",
        get_physical_plan(existing_df),
    )[0]
    assert ">= 2023" in partition_filters and "<= 2023" in partition_filters
    assert "GreaterThanOrEqual(fiscal_date_ending,2023-12-31)" in get_physical_plan(
        existing_df
    )
    assert get_shuffle_schemas(existing_df) == []
    assert collect_sorted_rows(existing_df, "id") == [(7,)]


def test_upsert_is_merged_only_with_affected_date_range(compacted, table):
    merge_staged(
        compacted, table("staged_facts", [staged_row(1, 9, date="2023-12-31")])
    )
    facts_df = compacted.facts.read()
    assert collect_sorted_rows(facts_df, "id", "metric_value") == [
        (i, 9 if i == 7 else 1) for i in range(1, 11)
    ]
    merged_scan = re.search(
        r"LeftAnti.*?FileScan[^\n]*", get_physical_plan(facts_df), re.DOTALL
    )[0]
    assert "GreaterThanOrEqual(fiscal_date_ending,2023-12-31)" in merged_scan
