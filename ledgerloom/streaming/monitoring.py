"""Streaming API monitoring: hourly response health, per-ticker freshness, and retry matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.bodies import is_loadable, is_throttled
from ledgerloom.operators.ordering import OrderedGroups, reverse_running_min
from ledgerloom.operators.responses import loadable, filter_statement_payloads
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT, REQUEST_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runner import replay, start_job

# Maximum delay between a throttled call and its retry.
RETRY_WINDOW = timedelta(minutes=10)

_LOADED_AT_COLUMNS = {
    "income_at": INCOME_STATEMENT,
    "balance_at": BALANCE_SHEET,
    "cash_flow_at": CASH_FLOW,
}

_OUTCOME_SCHEMA = (
    "response_id BIGINT, hour_start TIMESTAMP_NTZ, api_function STRING, outcome STRING"
)
_HEALTH_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, api_function STRING, "
    "responses BIGINT, throttled BIGINT, loadable BIGINT, failed BIGINT"
)
_STATUS_SCHEMA = (
    "ticker STRING, income_at TIMESTAMP_NTZ, balance_at TIMESTAMP_NTZ, cash_flow_at TIMESTAMP_NTZ, "
    "synced_through TIMESTAMP_NTZ, last_tried_at TIMESTAMP_NTZ"
)
_CALL_SCHEMA = "response_id BIGINT, run_id BIGINT, ticker STRING, api_function STRING"
_RETRY_CALL_SCHEMA = (
    f"{_CALL_SCHEMA}, attempt INT, fetched_at TIMESTAMP_NTZ, loadable BOOLEAN"
)
_RETRY_MATCH_SCHEMA = f"{_CALL_SCHEMA}, retry_response_id BIGINT, retried_at TIMESTAMP_NTZ, outcome STRING"


def health_table(store: Store) -> Table:
    """Return the table of throttled, loadable and failed response counts per hour and statement."""
    return store.table(
        "response_health", _HEALTH_SCHEMA, ["hour_start", "api_function"]
    )


def outcome_table(store: Store) -> Table:
    """Return the table of deduplicated ``response_outcomes`` counted in the health table."""
    return store.table("response_outcomes", _OUTCOME_SCHEMA, ["response_id"])


def response_outcomes(payloads: DataFrame) -> DataFrame:
    """Return each response's hour and outcome. Throttled takes precedence over loadable."""
    body = F.col("body")
    fetched_at = F.col("fetched_at")
    # Avoid date_trunc, which converts through the session time zone.
    hour = F.to_date(fetched_at).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(fetched_at)
    )
    outcome = F.when(is_throttled(body), "throttled").when(
        is_loadable(body), "loadable"
    )
    return filter_statement_payloads(payloads).select(
        "response_id",
        hour.alias("hour_start"),
        "api_function",
        outcome.otherwise("failed").alias("outcome"),
    )


def hourly_health(outcomes: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``response_outcomes`` into counts per hour and statement."""
    return outcomes.groupBy("hour_start", "api_function").agg(
        F.count("*").alias("responses"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in ("throttled", "loadable", "failed")
        ],
    )


def start_health(
    store: Store, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the health job. Late responses count in their event-time hour, duplicates only once.

    Duplicates are dropped map-side, and counted responses are tracked in a table rather than in
    streaming state. Each micro-batch recomputes the hours it affects.
    """
    seen_outcomes = outcome_table(store)

    def upsert_hourly_health(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct(), store.spark)
        if not batch_df.isEmpty():
            seen_outcomes.insert_absent(batch_df)
            health_table(store).upsert(
                hourly_health(seen_outcomes.read_touched_by(batch_df, "hour_start"))
            )

    return start_job(
        store,
        "hourly_health",
        response_outcomes(payloads),
        upsert_hourly_health,
        interval,
    )


def status_table(store: Store) -> Table:
    """Return the per-ticker table of last statement loads, synced-through time and last attempt."""
    return store.table("sync_status", _STATUS_SCHEMA, ["ticker"])


def compute_freshness(payloads: DataFrame) -> DataFrame:
    """Aggregate payloads into one sync status row per ticker."""

    def last_loaded_at(statement: str) -> Column:
        is_loaded = F.col("loadable") & (F.col("api_function") == statement)
        return F.max(F.when(is_loaded, F.col("fetched_at")))

    load_times = F.array(*_LOADED_AT_COLUMNS)
    return (
        filter_statement_payloads(payloads)
        .select("ticker", "api_function", "fetched_at", loadable())
        .groupBy("ticker")
        .agg(
            *[
                last_loaded_at(statement).alias(name)
                for name, statement in _LOADED_AT_COLUMNS.items()
            ],
            F.max("fetched_at").alias("last_tried_at"),
        )
        .withColumn(
            "synced_through",
            F.when(~F.exists(load_times, F.isnull), F.array_min(load_times)),
        )
    )


def start_status(
    store: Store, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the sync status job. Late responses never move a timestamp backwards."""
    return start_job(
        store,
        "status",
        compute_freshness(payloads),
        status_table(store).upsert,
        interval,
    )


def retry_table(store: Store) -> Table:
    """Return the table of throttled first attempts matched to their retries.

    The outcome is 'owed' until a matching retry arrives, then 'recovered' or 'failed'.
    """
    return store.table("retry_matches", _RETRY_MATCH_SCHEMA, ["response_id"])


def call_table(store: Store) -> Table:
    """Return the table of throttled first attempts and retries received so far."""
    return store.table("retry_calls", _RETRY_CALL_SCHEMA, ["run_id", "response_id"])


def match_retries(
    calls: DataFrame, retry_window: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Match each first attempt in ``calls`` to the earliest retry within ``retry_window`` after it.

    Uses a single ordered pass over each request's calls, avoiding a join of attempts to retries.
    """
    retry_struct = F.when(
        F.col("attempt") == 2, F.struct("fetched_at", "response_id", "loadable")
    )
    is_within_window = F.col("next.fetched_at") - retry_window <= F.col("fetched_at")
    retry = F.when(is_within_window, F.col("next"))
    outcome = F.when(retry.isNull(), "owed").when(retry["loadable"], "recovered")
    return (
        OrderedGroups.of(calls, REQUEST_KEY, ["fetched_at", "attempt", "response_id"])
        .with_columns(next=reverse_running_min(retry_struct))
        .rows.where(F.col("attempt") == 1)
        .select(
            "response_id",
            *REQUEST_KEY,
            retry["response_id"].alias("retry_response_id"),
            retry["fetched_at"].alias("retried_at"),
            outcome.otherwise("failed").alias("outcome"),
        )
    )


def start_retries(
    store: Store, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the retry matching job.

    A stream-stream join can only report a missing retry once the watermark evicts the attempt.
    Calls are persisted in a table instead, and each micro-batch rematches the runs it affects.
    """
    attempt = F.col("attempt")
    relevant_payloads = filter_statement_payloads(payloads).where(
        (attempt == 2) | ((attempt == 1) & is_throttled(F.col("body")))
    )
    calls = relevant_payloads.select(
        "response_id", *REQUEST_KEY, attempt, "fetched_at", loadable()
    )
    seen_calls = call_table(store)

    def upsert_retry_matches(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct(), store.spark)
        if not batch_df.isEmpty():
            seen_calls.insert_absent(batch_df)
            retry_table(store).upsert(
                match_retries(seen_calls.read_touched_by(batch_df, "run_id"))
            )

    return start_job(store, "retries", calls, upsert_retry_matches, interval)


def stream_response_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all responses through the health job and return the resulting table."""
    store = create_scratch_store(spark)
    replay(
        store, start_health, read_table(spark, tables_dir, "payloads"), "response_id"
    )
    return health_table(store).read()


def stream_sync_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all responses through the sync status job and return the resulting table."""
    store = create_scratch_store(spark)
    replay(
        store, start_status, read_table(spark, tables_dir, "payloads"), "response_id"
    )
    return status_table(store).read()


def stream_retry_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all responses through the retry matching job and return the resulting table."""
    store = create_scratch_store(spark)
    replay(
        store, start_retries, read_table(spark, tables_dir, "payloads"), "response_id"
    )
    return retry_table(store).read()
