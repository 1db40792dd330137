"""Fetch run summaries and per-account API quota usage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import (
    OrderedGroups,
    previous,
    running_count,
    running_max,
)
from ledgerloom.operators.responses import (
    deduplicate_responses,
    has_all_statements,
    loadable,
)
from ledgerloom.schemas import STATEMENT_TYPES
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_tables

# The provider's per-account rate limits.
DAILY_CALL_QUOTA = 25
MIN_CALL_INTERVAL = timedelta(seconds=15)


def summarize_runs(runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each run's outcome, call and result counts, and its account's last success time."""
    is_loadable_statement = F.col("loadable") & F.col("api_function").isin(
        *STATEMENT_TYPES
    )
    run_stats = (
        deduplicate_responses(payloads, "run_id", "ticker", "api_function", loadable())
        .groupBy("run_id", "ticker")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_loadable_statement).alias("loadable"),
            has_all_statements(F.col("loadable")).alias("complete"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("tickers"),
            F.sum("loadable").alias("loadable"),
            F.count_if("complete").alias("complete_tickers"),
        )
    )
    count_columns = ["calls", "tickers", "loadable", "complete_tickers"]
    exit_code = F.col("exit_code")
    outcome = (
        F.when(exit_code == 0, "succeeded")
        .when(exit_code.isNull(), "unfinished")
        .otherwise("failed")
    )
    return (
        runs.join(run_stats, "run_id", "left")
        .join(find_last_successful_runs(runs), "run_id")
        .fillna(0, count_columns)
        .select(
            "run_id",
            "account",
            outcome.alias("outcome"),
            *count_columns,
            "last_success_at",
        )
    )


def find_last_successful_runs(runs: DataFrame) -> DataFrame:
    """Find the latest successful finish of another run on the same account, as of each run's start.

    This as-of lookup unions start and finish events into one timeline to avoid a self-join.
    """
    successful_runs = runs.where(
        (F.col("exit_code") == 0) & F.col("finished_at").isNotNull()
    )
    finish_events = (
        OrderedGroups.of(successful_runs, ["account"], ["finished_at", "run_id"])
        .with_columns(finished_before=previous("finished_at"))
        .rows.select(
            "account",
            "run_id",
            F.col("finished_at").alias("time"),
            F.lit(False).alias("is_start"),
            F.struct("finished_at", "run_id", "finished_before").alias("success"),
        )
    )
    start_events = runs.select(
        "account",
        "run_id",
        F.col("started_at").alias("time"),
        F.lit(True).alias("is_start"),
    )
    timeline = materialize(
        finish_events.unionByName(start_events, allowMissingColumns=True)
    )
    # A run logged with finished_at <= started_at can match itself; use the previous success instead.
    is_self_match = F.col("latest.run_id") == F.col("run_id")
    last_success_at = F.when(is_self_match, F.col("latest.finished_before")).otherwise(
        F.col("latest.finished_at")
    )
    return (
        OrderedGroups.of(timeline, ["account"], ["time", "is_start", "run_id"])
        .with_columns(latest=running_max(F.col("success")))
        .rows.where("is_start")
        .select("run_id", last_success_at.alias("last_success_at"))
    )


def compute_quota_usage(
    runs: DataFrame,
    payloads: DataFrame,
    quota: int = DAILY_CALL_QUOTA,
    min_interval: timedelta = MIN_CALL_INTERVAL,
) -> DataFrame:
    """Count total calls, calls over quota and ``min_interval`` violations per account and day."""
    account_day_key = ["account", "call_date"]
    fetched_at = F.col("fetched_at")
    calls = materialize(
        deduplicate_responses(payloads, "run_id", "fetched_at")
        .join(runs, "run_id")
        .select(
            "account",
            F.to_date(fetched_at).alias("call_date"),
            "fetched_at",
            "response_id",
        )
    )
    daily_usage = (
        OrderedGroups.of(calls, account_day_key, ["fetched_at", "response_id"])
        .with_columns(
            previous_at=previous("fetched_at"), call=running_count(F.lit(True))
        )
        .rows.groupBy(*account_day_key)
        .agg(
            F.count("*").alias("calls"),
            F.max(F.when(F.col("call") == quota + 1, fetched_at)).alias(
                "first_excess_at"
            ),
            F.count_if(fetched_at - min_interval < F.col("previous_at")).alias(
                "hasty_within_day"
            ),
            F.min(fetched_at).alias("first_at"),
            F.max(fetched_at).alias("last_at"),
        )
    )
    previous_call_at = F.lag("last_at").over(
        Window.partitionBy("account").orderBy("call_date")
    )
    first_call_violation = F.when(
        F.col("first_at") - min_interval < previous_call_at, 1
    ).otherwise(0)
    return daily_usage.select(
        *account_day_key,
        "calls",
        F.greatest(F.col("calls") - quota, F.lit(0)).alias("excess_calls"),
        "first_excess_at",
        (F.col("hasty_within_day") + first_call_violation).alias("hasty_calls"),
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a summary of each fetch run, including its account's last prior success."""
    return summarize_runs(*read_tables(spark, tables_dir, "ingest_runs", "payloads"))


def api_quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each account's daily calls with the provider's quota and minimum call interval."""
    return compute_quota_usage(
        *read_tables(spark, tables_dir, "ingest_runs", "payloads")
    )
