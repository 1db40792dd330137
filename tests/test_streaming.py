"""Test streaming jobs with mid-batch failures and out-of-order data."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.schemas import INGEST_RUNS_SCHEMA, PAYLOADS_SCHEMA, STAGED_FACTS_SCHEMA
from ledgerloom.session import settings
from ledgerloom.sources.tables import create_small_dataframe
from ledgerloom.streaming import alerts, heartbeats, loading, monitoring
from ledgerloom.streaming.runner import read_file_stream
from tests.awkward import THROTTLED_BODY
from tests.support import (
    at,
    make_fact_rows,
    add_row_ids,
    report,
    response,
    collect_sorted_rows,
    staged_row,
    stages_run,
    statement_body,
    stop_before_commit,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that appends input rows and runs a streaming job on all available data."""

    def append_and_run(job, rows, schema=PAYLOADS_SCHEMA):
        input_dir = str(tmp_path / "inbox")
        if rows:
            create_small_dataframe(spark, rows, schema).write.parquet(
                input_dir, mode="append"
            )
        job(
            store, read_file_stream(spark, input_dir, schema, "parquet")
        ).awaitTermination()

    return append_and_run


def test_batch_interrupted_after_company_registration_is_replayed_once(store, deliver):
    batch = [
        response(1, "AAA", statement_body(report(2024, a=1))),
        response(2, "AAA", None),
    ]
    store.create_tables()
    with stop_before_commit("financial_statements"):
        deliver(loading.start_ingest, batch)
    restated_response = response(3, "AAA", statement_body(report(2024, a=2, b=3)))
    deliver(loading.start_ingest, [*batch, restated_response])
    assert collect_sorted_rows(store.companies.read(), "id", "ticker") == [(1, "AAA")]
    facts = collect_sorted_rows(
        store.facts.read(), "metric_name", "metric_value", "source_id"
    )
    assert facts == [("a", 1, 1), ("b", 3, 3)]


def test_restated_revenue_updates_next_period_growth_after_restart(store, deliver):
    def collect_growth():
        return collect_sorted_rows(
            loading.live_kpi_table(store).read(), "revenue_yoy_growth_pct"
        )

    job = loading.start_kpi_updates
    prior_period = "2023-12-31"
    deliver(
        job,
        [staged_row(1, 100, date=prior_period), staged_row(2, 150)],
        STAGED_FACTS_SCHEMA,
    )
    assert collect_growth() == [(None,), (50.0,)]
    late_stale_row = staged_row(4, 999, minute=0)
    with stop_before_commit("live_kpis"):
        deliver(
            job,
            [staged_row(3, 50, date=prior_period), late_stale_row],
            STAGED_FACTS_SCHEMA,
        )
    deliver(job, [], STAGED_FACTS_SCHEMA)
    assert collect_growth() == [(None,), (200.0,)]


def test_health_counts_include_late_responses_and_exclude_duplicates(store, deliver):
    throttled_response = response(1, "AAA", THROTTLED_BODY)
    deliver(
        monitoring.start_health,
        [throttled_response, response(2, "AAA", None, minute=600_000)],
    )
    deliver(
        monitoring.start_health,
        [throttled_response, response(3, "AAA", statement_body())],
    )
    counts_df = monitoring.health_table(store).read().drop("api_function")
    assert collect_sorted_rows(counts_df) == [
        (at(0), 2, 1, 1, 0),
        (at(600_000), 1, 0, 0, 1),
    ]


def test_retries_match_across_batches_in_either_order(store, deliver):
    def collect_outcomes():
        return collect_sorted_rows(
            monitoring.retry_table(store).read(), "ticker", "outcome"
        )

    early_retry = response(2, "BBB", None, attempt=2, minute=9)
    deliver(monitoring.start_retries, [response(1, "AAA", THROTTLED_BODY), early_retry])
    assert collect_outcomes() == [("AAA", "owed")]
    late_retry = response(3, "AAA", statement_body(), attempt=2)
    deliver(monitoring.start_retries, [late_retry, response(4, "BBB", THROTTLED_BODY)])
    assert collect_outcomes() == [("AAA", "recovered"), ("BBB", "failed")]


def test_bad_data_alert_is_emitted_once_with_source_report(store, deliver):
    for i in (1, 2):
        body = statement_body(report(2024, totalRevenue=-i))
        deliver(alerts.start_bad_data_alerts, [response(i, "AAA", body)])
    assert collect_sorted_rows(
        alerts.bad_data_table(store).read(), "rule_name", "content"
    ) == [("negative_revenue", '{"fiscalDateEnding":"2024-12-31","totalRevenue":"-1"}')]


@pytest.mark.parametrize("tier", ["facts", "archived_facts"])
def test_restatement_alert_is_emitted_once_per_value(store, table, deliver, tier):
    facts_df = table(
        "financial_statements", add_row_ids(make_fact_rows(1, 2024, totalRevenue=1))
    )
    getattr(store, tier).replace(facts_df)
    for values in ([1, 2, 2], [2, 3]):
        rows = [staged_row(i, value) for i, value in enumerate(values)]
        deliver(alerts.start_restatement_alerts, rows, STAGED_FACTS_SCHEMA)
    assert collect_sorted_rows(
        alerts.restatement_table(store).read(), "staged_value"
    ) == [(2,), (3,)]


def test_batch_spanning_full_key_range_shuffles_only_matching_facts(
    store, table, deliver
):
    companies_df = store.spark.range(1, 5_001).withColumn("company_id", F.col("id"))
    fact_df = table(
        "financial_statements", add_row_ids(make_fact_rows(1, 2024, totalRevenue=1))
    )
    store.facts.replace(companies_df.crossJoin(fact_df.drop("id", "company_id")))
    rows = [
        staged_row(1, 2),
        staged_row(2, 1, company=70),
        staged_row(3, 3, company=5_000),
    ]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(store.spark, no_broadcast_conf), stages_run(store.spark) as stages:
        deliver(alerts.start_restatement_alerts, rows, STAGED_FACTS_SCHEMA)
    alerts_df = alerts.restatement_table(store).read()
    assert collect_sorted_rows(alerts_df, "company_id", "staged_value") == [
        (1, 2),
        (5_000, 3),
    ]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_missed_heartbeat_alert_is_triggered_by_other_accounts_and_cleared_by_late_data(
    store, deliver
):
    def process_runs(*runs):
        rows = [
            (run_id, account, at(60 * hour), at(60 * hour), exit_code)
            for run_id, account, hour, exit_code in runs
        ]
        deliver(heartbeats.start_heartbeat_alerts, rows, INGEST_RUNS_SCHEMA)
        return collect_sorted_rows(
            heartbeats.heartbeat_alerts(store).drop("overdue_at")
        )

    assert (
        process_runs((1, "quiet", 0, 0), (2, "quiet", 1, 1), (3, "busy", 25, 0)) == []
    )
    with stop_before_commit("silences"):
        process_runs((4, "busy", 26, 0))
    assert process_runs() == [("quiet", at(0), None, 1)]
    assert process_runs((5, "quiet", 30, 0)) == [("quiet", at(0), at(30 * 60), 1)]
    assert process_runs((6, "quiet", 5, 0)) == []
