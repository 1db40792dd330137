"""Rolling refresh that allocates the daily API call budget to the stalest companies."""

import logging
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import filter_by_batch_keys
from ledgerloom.operators.ordering import add_row_numbers
from ledgerloom.operators.responses import (
    LATEST_REPORTS,
    has_all_statements,
    loadable,
    extract_valid_reports,
    filter_statement_payloads,
)
from ledgerloom.plans.fetching.runs import DAILY_CALL_QUOTA
from ledgerloom.plans.loading.inserts import load_reports
from ledgerloom.schemas import STATEMENT_TYPES
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store, create_scratch_store
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Fixed run time for the queries below, so that their results are reproducible.
TRIAL_RUN_TIME = datetime(2025, 7, 1)

# Nulls sort first, so companies that have never been synced take priority.
_STALEST_FIRST = ["last_synced_at", "ticker"]


def companies_per_day(budget: int) -> int:
    """Return the number of companies that a daily API call budget can fully refresh."""
    if budget < len(STATEMENT_TYPES):
        raise ValueError(
            f"A budget of {budget} calls doesn't cover one company's statements"
        )
    return budget // len(STATEMENT_TYPES)


def select_stalest_companies(
    companies: DataFrame, budget: int = DAILY_CALL_QUOTA
) -> DataFrame:
    """Return the least recently synced companies that fit within the API call budget."""
    return companies.orderBy(*_STALEST_FIRST).limit(companies_per_day(budget))


def plan_rotation(
    companies: DataFrame, start_date: date, budget: int = DAILY_CALL_QUOTA
) -> DataFrame:
    """Return each company's queue position, 1-based refresh day and staleness on that day."""
    queue = add_row_numbers(
        companies.select(*_STALEST_FIRST), _STALEST_FIRST, "queue_position"
    )
    day_offset = F.expr(f"(queue_position - 1) div {companies_per_day(budget)}")
    initial_days_stale = F.datediff(F.lit(start_date), F.to_date("last_synced_at"))
    return queue.select(
        "ticker",
        "last_synced_at",
        "queue_position",
        (day_offset + 1).alias("refresh_day"),
        (initial_days_stale + day_offset).alias("days_stale"),
    )


def get_latest_complete_syncs(payloads: DataFrame) -> DataFrame:
    """Return ``synced_at`` per ticker: the time of its latest loadable response in a complete run.

    A run is complete for a ticker if all three of its statements are loadable.
    """
    is_loadable = F.col("loadable")
    return (
        filter_statement_payloads(payloads)
        .select("run_id", "ticker", "api_function", "fetched_at", loadable())
        .groupBy("run_id", "ticker")
        .agg(
            has_all_statements(is_loadable).alias("complete"),
            F.max(F.when(is_loadable, F.col("fetched_at"))).alias("synced_at"),
        )
        .where("complete")
        .groupBy("ticker")
        .agg(F.max("synced_at").alias("synced_at"))
    )


def advance_sync_times(store: Store, sync_times: DataFrame) -> int:
    """Advance companies' ``last_synced_at`` to ``synced_at`` and return the number updated."""
    last_synced_at = F.col("last_synced_at")
    synced_at = F.col("synced_at")
    updated_count = store.companies.upsert(
        store.companies.read()
        .join(sync_times, "ticker")
        .where(last_synced_at.isNull() | (last_synced_at < synced_at))
        .withColumn("last_synced_at", synced_at)
    )
    log.info("Advanced the sync time of %d companies", updated_count)
    return updated_count


def get_latest_responses(payloads: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the latest response per company and statement. ``companies`` must be materialized."""
    return (
        filter_by_batch_keys(filter_statement_payloads(payloads), companies, "ticker")
        .groupBy("ticker", "api_function")
        .agg(F.max(F.struct("response_id", "body")).alias("newest"))
        .select("ticker", "api_function", "newest.*")
    )


def refresh_stalest(
    store: Store,
    payloads: DataFrame,
    run_time: datetime,
    budget: int = DAILY_CALL_QUOTA,
) -> DataFrame:
    """Load the latest responses for the stalest companies and return each company's outcome.

    Companies with all three statements loaded are marked as synced at ``run_time``, but only after
    their facts are committed. A restart in between selects the same companies and inserts nothing.
    """
    selected = materialize(select_stalest_companies(store.companies.read(), budget))
    latest_responses = materialize(get_latest_responses(payloads, selected))
    load_reports(store, extract_valid_reports(latest_responses, LATEST_REPORTS))

    statement_counts = latest_responses.groupBy("ticker").agg(
        F.count_if(loadable()).alias("statements")
    )
    insert_counts = (
        store.staging.read().groupBy(F.col("company_id").alias("id")).count()
    )
    is_complete = F.col("statements") == len(STATEMENT_TYPES)
    now = to_utc_ntz(run_time)
    outcomes = (
        selected.join(statement_counts, "ticker", "left")
        .join(insert_counts, "id", "left")
        .withColumn(
            "last_synced_at",
            F.when(is_complete, now).otherwise(F.col("last_synced_at")),
        )
    )
    synced_count = store.companies.upsert(outcomes.where(is_complete))
    log.info("Marked %d companies as synced", synced_count)
    return outcomes.select(
        "ticker",
        F.zeroifnull("statements").cast("int").alias("statements_loaded"),
        F.zeroifnull("count").alias("facts_inserted"),
        "last_synced_at",
    )


def to_utc_ntz(timestamp: datetime) -> Column:
    """Convert a datetime to the UTC ``timestamp_ntz`` used in tables. Naive values count as UTC."""
    naive_utc = (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def stalest_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the companies to fetch with today's API call budget."""
    return select_stalest_companies(read_table(spark, tables_dir, "companies"))


def rolling_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one daily refresh and return the outcome for each selected company."""
    payloads = read_table(spark, tables_dir, "payloads")
    return refresh_stalest(
        create_scratch_store(spark, tables_dir), payloads, TRIAL_RUN_TIME
    )


def refresh_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each company's scheduled day in a full refresh cycle."""
    return plan_rotation(
        read_table(spark, tables_dir, "companies"), TRIAL_RUN_TIME.date()
    )


def mark_synced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance sync times from the landed responses and return all companies."""
    store = create_scratch_store(spark, tables_dir)
    advance_sync_times(
        store, get_latest_complete_syncs(read_table(spark, tables_dir, "payloads"))
    )
    return store.companies.read_flagging_changes("advanced")
