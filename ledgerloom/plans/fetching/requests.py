"""Planned and outstanding API requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import with_company_id
from ledgerloom.operators.ordering import add_row_numbers
from ledgerloom.operators.responses import (
    deduplicate_responses,
    loadable,
    filter_statement_payloads,
)
from ledgerloom.operators.tickers import distinct_tickers, per_statement
from ledgerloom.schemas import OVERVIEW, STATEMENT_TYPES
from ledgerloom.sources.tables import read_tables


def plan_requests(watchlist: DataFrame, companies: DataFrame) -> DataFrame:
    """List a full run's calls in watchlist order: overview (new tickers only), then three statements."""
    steps = F.posexplode(F.lit([OVERVIEW, *STATEMENT_TYPES])).alias(
        "step", "api_function"
    )
    calls = (
        with_company_id(distinct_tickers(watchlist), companies, "left")
        .select("*", steps)
        .where((F.col("api_function") != OVERVIEW) | F.col("company_id").isNull())
    )
    numbered_calls = add_row_numbers(calls, ["first_seen", "step"], "call_number")
    return numbered_calls.select("ticker", "api_function", "company_id", "call_number")


def find_outstanding_requests(watchlist: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return watchlist statements that have no loadable response yet, with their attempt counts."""
    statement_key = ["ticker", "api_function"]
    attempt_stats = (
        deduplicate_responses(
            filter_statement_payloads(payloads),
            *statement_key,
            "fetched_at",
            loadable()
        )
        .groupBy(*statement_key)
        .agg(
            F.count("*").alias("tries"),
            F.max("fetched_at").alias("last_tried_at"),
            F.bool_or("loadable").alias("met"),
        )
    )
    return (
        per_statement(distinct_tickers(watchlist), "api_function")
        .join(attempt_stats, statement_key, "left")
        .fillna({"tries": 0, "met": False})
        .where(~F.col("met"))
        .select(*statement_key, "tries", "last_tried_at")
    )


def request_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every API call required for a full run over the watchlist."""
    return plan_requests(*read_tables(spark, tables_dir, "watchlist", "companies"))


def outstanding_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return outstanding statement requests so a restart uses no quota on completed ones."""
    return find_outstanding_requests(
        *read_tables(spark, tables_dir, "watchlist", "payloads")
    )
