"""Measure drift between deployed CSV files and the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import prepare_for_skew_join, with_company_id
from ledgerloom.schemas import PERIOD_KEY
from ledgerloom.sources.long_csv import parse_complete_lines
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_tables

_FILE_COMPANY_KEY = ["file_id", "ticker", "company_id"]


def compare_with_store(
    lines: DataFrame, companies: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count matching, differing and unstored lines, and missing periods, per file and ticker.

    Lines are matched to stored facts with semi joins, so duplicates on either side don't cause
    join fan-out.
    """
    metric_key = [*PERIOD_KEY, "metric_name"]
    value_key = [*metric_key, "metric_value"]
    line_counts = (
        parse_complete_lines(lines).groupBy("file_id", "ticker", *value_key[1:]).count()
    )
    export_rows = materialize(with_company_id(line_counts, companies, "left"))
    export_dates = export_rows.groupBy(*_FILE_COMPANY_KEY, "fiscal_date_ending").agg(
        F.sum("count").alias("lines")
    )
    stored_dates = materialize(facts.select(*PERIOD_KEY).dropna().distinct())
    period_counts = stored_dates.groupBy("company_id").agg(
        F.count("*").alias("periods")
    )

    def count_matching_lines(join_key: list[str], output_col: str) -> DataFrame:
        matched_rows = export_rows.join(facts, join_key, "left_semi")
        return matched_rows.groupBy("file_id", "ticker").agg(
            F.sum("count").alias(output_col)
        )

    return (
        export_dates.join(stored_dates.withColumn("held", F.lit(1)), PERIOD_KEY, "left")
        .groupBy(*_FILE_COMPANY_KEY)
        .agg(F.sum("lines").alias("lines"), F.count("held").alias("shared_periods"))
        .join(prepare_for_skew_join(period_counts), "company_id", "left")
        .join(count_matching_lines(metric_key, "stored"), ["file_id", "ticker"], "left")
        .join(
            count_matching_lines(value_key, "matching_lines"),
            ["file_id", "ticker"],
            "left",
        )
        .fillna(0, ["periods", "stored", "matching_lines"])
        .select(
            "file_id",
            "ticker",
            "matching_lines",
            (F.col("stored") - F.col("matching_lines")).alias("differing_lines"),
            (F.col("lines") - F.col("stored")).alias("unstored_lines"),
            (F.col("periods") - F.col("shared_periods")).alias("missing_periods"),
        )
    )


def export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each deployed file against the store and return the drift counts."""
    tables = read_tables(
        spark, tables_dir, "export_lines", "companies", "financial_statements"
    )
    return compare_with_store(*tables)
