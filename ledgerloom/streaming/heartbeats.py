"""Alerts for accounts whose next successful run is overdue, even if they never run again.

The current time is the maximum event time in the run log. A heartbeat gap extends from an account's
first run start, or from a successful finish, to its next successful finish.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.ordering import OrderedGroups, lead_value, running_max
from ledgerloom.schemas import INGEST_RUNS_SCHEMA
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runner import replay, start_job

# The daily schedule plus a one-hour grace period.
HEARTBEAT_TIMEOUT = timedelta(hours=25)

_HEARTBEAT_GAP_KEY = ["account", "silent_since"]
_HEARTBEAT_GAP_SCHEMA = (
    "account STRING, silent_since TIMESTAMP_NTZ, overdue_at TIMESTAMP_NTZ, "
    "recovered_at TIMESTAMP_NTZ, failed_runs BIGINT, status STRING"
)


def run_table(store: Store) -> Table:
    """Return the table of runs logged so far."""
    return store.table("logged_runs", INGEST_RUNS_SCHEMA, ["run_id"])


def heartbeat_gap_table(store: Store) -> Table:
    """Return the gap table; ``status`` is 'alert', 'waiting' (not yet overdue) or 'withdrawn'."""
    return store.table("silences", _HEARTBEAT_GAP_SCHEMA, _HEARTBEAT_GAP_KEY)


def heartbeat_alerts(store: Store) -> DataFrame:
    """Return the gaps that exceeded the timeout; ``recovered_at`` is null while a gap is open."""
    return (
        heartbeat_gap_table(store)
        .read()
        .where(F.col("status") == "alert")
        .drop("status")
    )


def silences(runs: DataFrame) -> DataFrame:
    """Compute the heartbeat gaps per account, counting the failed runs that started in each."""
    succeeded = F.col("exit_code").eqNullSafe(0) & F.isnotnull("finished_at")

    def build_event_columns(event_time: Column, is_gap_start: bool) -> list[Column]:
        return [event_time.alias("time"), F.lit(is_gap_start).alias("is_mark")]

    events_df = (
        runs.groupBy("account")
        .agg(*build_event_columns(F.min("started_at"), True))
        .union(
            runs.where(succeeded).select(
                "account", *build_event_columns(F.col("finished_at"), True)
            )
        )
        .union(
            runs.where(~succeeded).select(
                "account", *build_event_columns(F.col("started_at"), False)
            )
        )
        .groupBy("account", "time")
        .agg(
            F.max("is_mark").alias("is_mark"),
            F.count_if(~F.col("is_mark")).alias("failed"),
        )
    )
    gap_start = running_max(F.when(F.col("is_mark"), F.col("time")))
    return (
        OrderedGroups.of(materialize(events_df), ["account"], ["time"])
        .with_columns(silent_since=gap_start, next_time=lead_value("time"))
        .rows.groupBy(*_HEARTBEAT_GAP_KEY)
        .agg(
            F.max_by("next_time", "time").alias("recovered_at"),
            F.sum("failed").alias("failed_runs"),
        )
    )


def start_heartbeat_alerts(
    store: Store,
    runs: DataFrame,
    interval: str | None = None,
    allowed: timedelta = HEARTBEAT_TIMEOUT,
) -> StreamingQuery:
    """Start a query that updates the heartbeat gap table as runs arrive, possibly out of order.

    Each batch recomputes the gaps of the accounts it contains. For other accounts, it only checks
    whether the maximum event time has passed the deadline of a waiting gap.
    """
    run_log = run_table(store)
    gap_table = heartbeat_gap_table(store)

    def update_gaps(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct(), store.spark)
        if batch_df.isEmpty():
            return
        run_log.insert_absent(batch_df)
        is_overdue = F.col("overdue_at") < F.coalesce(
            "recovered_at", _update_max_event_time(store, batch_df)
        )
        recomputed_df = materialize(
            silences(run_log.read_touched_by(batch_df, "account"))
            .withColumn("overdue_at", F.col("silent_since") + allowed)
            .where(is_overdue | F.isnull("recovered_at"))
            .withColumn("status", F.when(is_overdue, "alert").otherwise("waiting"))
        )
        active_df = gap_table.read().where(F.col("status") != "withdrawn")
        obsolete_df = active_df.join(batch_df, "account", "left_semi").join(
            recomputed_df, _HEARTBEAT_GAP_KEY, "left_anti"
        )
        overdue_df = active_df.where((F.col("status") == "waiting") & is_overdue)
        gap_table.upsert(
            recomputed_df.unionByName(
                obsolete_df.withColumn("status", F.lit("withdrawn"))
            ).unionByName(
                overdue_df.join(batch_df, "account", "left_anti").withColumn(
                    "status", F.lit("alert")
                )
            )
        )

    return start_job(store, "heartbeat_alerts", runs, update_gaps, interval)


def _update_max_event_time(store: Store, batch_df: DataFrame) -> Column:
    """Persist the maximum event time across all batches so far and return it as a literal."""
    table = store.table("run_log_clock", "time TIMESTAMP_NTZ")
    event_times_df = batch_df.select(
        F.greatest("started_at", "finished_at").alias("time")
    )
    table.replace(event_times_df.union(table.read()).agg(F.max("time").alias("time")))
    return F.lit(table.read().select(F.col("time").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )


def stream_missed_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full run log as a stream and return the resulting heartbeat alerts."""
    store = create_scratch_store(spark)
    replay(
        store,
        start_heartbeat_alerts,
        read_table(spark, tables_dir, "ingest_runs"),
        "run_id",
    )
    return heartbeat_alerts(store)
