"""Watchlist audit. Each distinct spelling of a ticker creates a company and consumes API calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.rules import broken_rules
from ledgerloom.operators.joins import with_company_id
from ledgerloom.operators.tickers import MAX_TICKER_LENGTH
from ledgerloom.sources.tables import read_tables


def find_ticker_issues(watchlist: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per ticker and ``problem``, with the normalized ticker and its company ID."""
    ticker = F.col("ticker")
    issue_conditions = {
        "missing": ticker.isNull() | (F.trim(ticker) == ""),
        "repeated": F.col("entries") > 1,
        "padded": ticker != F.trim(ticker),
        "lower_case": ticker.rlike("[a-z]"),
        "not_ascii": F.octet_length(ticker) > F.length(ticker),
        "too_long": F.length(ticker) > MAX_TICKER_LENGTH,
    }
    issues = (
        watchlist.groupBy("ticker")
        .agg(F.count("*").alias("entries"), F.min("entry_id").alias("first_entry_id"))
        .select(
            ticker.alias("listed_as"),
            F.explode(broken_rules(issue_conditions)).alias("problem"),
            "entries",
            "first_entry_id",
            F.upper(F.trim(ticker)).alias("ticker"),
        )
    )
    return with_company_id(issues, companies, "left").select(
        *issues.columns[:-1], ticker.alias("usual_spelling"), "company_id"
    )


def watchlist_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the watchlist entries to correct before the next run."""
    return find_ticker_issues(*read_tables(spark, tables_dir, "watchlist", "companies"))
