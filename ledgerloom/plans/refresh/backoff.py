"""Daily refresh with per-company exponential backoff, so failures don't block the backlog."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.responses import LATEST_REPORTS, explode_reports
from ledgerloom.operators.tickers import per_statement
from ledgerloom.plans.fetching.runs import DAILY_CALL_QUOTA
from ledgerloom.plans.loading.inserts import (
    commit_staging,
    stage_facts,
    deduplicate_report_facts,
)
from ledgerloom.plans.refresh.rolling import (
    TRIAL_RUN_TIME,
    get_latest_responses,
    select_stalest_companies,
    to_utc_ntz,
)
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

NO_RESPONSE = "No response"
TRIAL_DAYS = 7

_ATTEMPTS_SCHEMA = (
    "run_date DATE, ticker STRING, facts_inserted BIGINT, failures INT, "
    "last_synced_at TIMESTAMP_NTZ, due_date DATE, "
    "failed ARRAY<STRUCT<statement_type: STRING, reason: STRING>>"
)


def attempt_table(store: Store) -> Table:
    """Return the table of refresh attempts and their ``failed`` statements.

    A company's latest attempt holds its current backoff state.
    """
    return store.table("refresh_picks", _ATTEMPTS_SCHEMA, ["run_date", "ticker"])


def get_due_companies(
    companies: DataFrame, attempts: DataFrame, run_date: Column
) -> DataFrame:
    """Return the companies due on ``run_date``, with their prior consecutive ``failures``."""
    backoff_state = (
        attempts.where(F.col("run_date") < run_date)
        .groupBy("ticker")
        .agg(
            *[
                F.max_by(name, "run_date").alias(name)
                for name in ("failures", "due_date")
            ]
        )
    )
    return (
        companies.join(backoff_state, "ticker", "left")
        .where(F.isnull("due_date") | (F.col("due_date") <= run_date))
        .select(*companies.columns, F.zeroifnull("failures").alias("failures"))
    )


@scratch_scope()
def refresh_due(
    store: Store,
    payloads: DataFrame,
    run_time: datetime,
    budget: int = DAILY_CALL_QUOTA,
) -> DataFrame:
    """Load the latest responses for the stalest due companies and return the day's attempts.

    Attempts are committed first, then facts, then sync times. A rerun on the same day reuses the
    recorded attempts and only completes whichever of the other two writes is missing.
    """
    now = to_utc_ntz(run_time)
    table = attempt_table(store)
    companies = store.companies.read()
    is_today = F.col("run_date") == F.to_date(now)
    is_first_run = table.read().where(is_today).isEmpty()
    if is_first_run:
        selected = select_stalest_companies(
            get_due_companies(companies, table.read(), F.to_date(now)), budget
        )
    else:
        selected = companies.join(table.read().where(is_today), "ticker", "left_semi")
    selected = materialize(selected)
    reports = materialize(
        explode_reports(get_latest_responses(payloads, selected), LATEST_REPORTS)
    )
    staged = stage_facts(store, deduplicate_report_facts(reports, selected))
    if is_first_run:
        table.append(_compute_outcomes(selected, reports, store.staging.read(), now))
    commit_staging(store, staged)

    attempts = table.read().where(is_today)
    sync_times = attempts.where(F.col("failures") == 0).select(
        "ticker", "last_synced_at"
    )
    synced_count = store.companies.upsert(
        selected.drop("last_synced_at").join(sync_times, "ticker")
    )
    log.info("Marked %d companies as synced", synced_count)
    return attempts


def _compute_outcomes(
    companies: DataFrame, reports: DataFrame, staging: DataFrame, now: Column
) -> DataFrame:
    request_key = ["ticker", "api_function"]
    responses = reports.select(*request_key, "response_id", "skip_reason").distinct()
    reason = F.when(F.isnull("response_id"), NO_RESPONSE).otherwise(
        F.col("skip_reason")
    )
    failure = F.struct(
        F.col("api_function").alias("statement_type"), reason.alias("reason")
    )
    insert_counts = staging.groupBy(F.col("company_id").alias("id")).count()
    is_complete = F.size("failed") == 0
    failure_count = F.when(is_complete, 0).otherwise(F.col("failures") + 1)
    return (
        per_statement(companies, "api_function")
        .join(responses, request_key, "left")
        .groupBy(*companies.columns)
        .agg(
            F.sort_array(F.collect_list(F.when(reason.isNotNull(), failure))).alias(
                "failed"
            )
        )
        .join(insert_counts, "id", "left")
        .select(
            F.to_date(now).alias("run_date"),
            "ticker",
            F.zeroifnull("count").alias("facts_inserted"),
            failure_count.alias("failures"),
            F.when(is_complete, now)
            .otherwise(F.col("last_synced_at"))
            .alias("last_synced_at"),
            F.date_add(
                F.to_date(now), F.pow(F.lit(2), failure_count).cast("int")
            ).alias("due_date"),
            "failed",
        )
    )


def rolling_refresh_with_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a week of daily refreshes and return each attempt with the resulting company state."""
    store = create_scratch_store(spark, tables_dir)
    payloads = read_table(spark, tables_dir, "payloads")
    for day in range(TRIAL_DAYS):
        refresh_due(store, payloads, TRIAL_RUN_TIME + timedelta(days=day))
    return attempt_table(store).read().drop("failed")
