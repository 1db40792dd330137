"""Streaming jobs that ingest facts from responses and update live KPIs from staged facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.facts import filter_valid_dates, latest_per_key
from ledgerloom.operators.joins import with_company
from ledgerloom.operators.kpis import period_kpis
from ledgerloom.operators.responses import (
    LATEST_REPORTS,
    explode_reports,
    filter_statement_payloads,
)
from ledgerloom.operators.statements import is_measure
from ledgerloom.operators.tickers import distinct_tickers
from ledgerloom.plans.loading.companies import register_tickers
from ledgerloom.plans.loading.inserts import load_reports, record_skips
from ledgerloom.schemas import FACT_KEY, FACT_KEY_SCHEMA, PERIOD_KEY, PERIOD_KPIS_SCHEMA
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runner import replay, start_job


def ingest_batch(store: Store, payloads: DataFrame) -> int:
    """Load a batch of responses for any ticker or attempt and return the number of facts inserted.

    Facts are deduplicated against the store, so replaying a batch is idempotent.
    """
    reports_df = materialize(
        explode_reports(filter_statement_payloads(payloads), LATEST_REPORTS),
        store.spark,
    )
    register_tickers(store, distinct_tickers(reports_df, "response_id"), payloads)
    record_skips(store, reports_df)
    return load_reports(store, reports_df)


def start_ingest(
    store: Store, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that loads responses into the store, keeping the first write of each fact."""
    store.create_tables()
    return start_job(
        store,
        "ingest",
        payloads,
        lambda batch_df: ingest_batch(store, batch_df),
        interval,
    )


def live_measure_table(store: Store) -> Table:
    """Return the table holding the latest streamed value of each fact that the KPIs use."""
    return store.table(
        "live_measures", f"{FACT_KEY_SCHEMA}, metric_value BIGINT", FACT_KEY
    )


def live_kpi_table(store: Store) -> Table:
    """Return the table of KPIs per streamed period, computed from the latest fact values."""
    return store.table("live_kpis", PERIOD_KPIS_SCHEMA, PERIOD_KEY)


def start_kpi_updates(
    store: Store, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates live KPIs as staged facts and restatements arrive in any order.

    Streaming state tracks the latest value of each fact. Each batch then recomputes all periods of
    the affected companies, because a revenue change also affects the next period's growth.
    """
    # Non-measure metrics only show that their period exists, so they share one blank state key.
    keyed_facts_df = filter_valid_dates(staged).withColumns(
        {
            name: F.when(is_measure(), F.col(name)).otherwise("")
            for name in ("statement_type", "metric_name")
        }
    )
    measure_table = live_measure_table(store)

    def update_kpis(latest_df: DataFrame) -> None:
        latest_df = materialize(latest_df, store.spark)
        if latest_df.isEmpty():
            return
        measure_table.upsert(latest_df)
        live_kpi_table(store).upsert(
            period_kpis(measure_table.read_touched_by(latest_df, "company_id"))
        )

    return start_job(
        store, "kpi_updates", latest_per_key(keyed_facts_df), update_kpis, interval
    )


def stream_ingest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all responses as a stream and return the inserted facts with their response ids."""
    store = create_scratch_store(spark, tables_dir)
    replay(
        store, start_ingest, read_table(spark, tables_dir, "payloads"), "response_id"
    )
    return with_company(store.facts.written_since(0), store.companies.read()).select(
        "ticker", *FACT_KEY[1:], "metric_value", F.col("source_id").alias("response_id")
    )


def stream_kpi_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all staged rows as a stream and return the resulting live KPIs."""
    store = create_scratch_store(spark)
    replay(
        store,
        start_kpi_updates,
        read_table(spark, tables_dir, "staged_facts"),
        "row_id",
    )
    return live_kpi_table(store).read()
