"""Consolidate overlapping CSV exports into a single typed table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.facts import all_not_null
from ledgerloom.operators.joins import prepare_for_skew_join
from ledgerloom.schemas import EXPORT_LINES_SCHEMA, LONG_COLUMNS
from ledgerloom.sources.long_csv import parse_complete_lines, parse_lines
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_tables

log = logging.getLogger(__name__)

_METRIC_KEY = ["ticker", "fiscal_date_ending", "metric_name"]
_CONSOLIDATED_SCHEMA = (
    "ticker STRING, fiscal_date_ending DATE, metric_name STRING, metric_value BIGINT, "
    "statement_type STRING, line_count BIGINT, file_count BIGINT, has_conflict BOOLEAN"
)


def consolidated_table(store: Store) -> Table:
    """Return the table of distinct exported values per ticker, date and metric."""
    return store.table("consolidated_exports", _CONSOLIDATED_SCHEMA)


def rejected_lines_table(store: Store) -> Table:
    """Return the table of rejected non-header lines; ``reason`` is 'malformed' or 'empty_field'."""
    return store.table("rejected_lines", f"{EXPORT_LINES_SCHEMA}, reason STRING")


def aggregate_distinct_values(lines: DataFrame) -> DataFrame:
    """Count the source lines and files for each distinct ticker, date, metric and value."""
    return (
        parse_complete_lines(lines)
        .groupBy(*_METRIC_KEY, "metric_value")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def annotate_values(values: DataFrame, expected_fields: DataFrame) -> DataFrame:
    """Add ``has_conflict``, and ``statement_type`` for metrics that map to exactly one type."""
    conflicts = values.groupBy(*_METRIC_KEY).agg(
        (F.count("*") > 1).alias("has_conflict")
    )
    unique_type = F.when(
        F.count_distinct("statement_type") == 1, F.min("statement_type")
    )
    statement_types = expected_fields.groupBy("metric_name").agg(
        unique_type.alias("statement_type")
    )
    return (
        values.join(
            prepare_for_skew_join(conflicts.where("has_conflict")), _METRIC_KEY, "left"
        )
        .join(prepare_for_skew_join(statement_types), "metric_name", "left")
        .fillna({"has_conflict": False})
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed or incomplete non-header lines with a rejection ``reason``."""
    status = F.col("line_status")
    return (
        parse_lines(lines)
        .where((status != "header") & ~all_not_null(*LONG_COLUMNS))
        .withColumn(
            "reason", F.when(status == "ok", "empty_field").otherwise("malformed")
        )
    )


@scratch_scope()
def consolidate(store: Store, lines: DataFrame, expected_fields: DataFrame) -> int:
    """Overwrite the consolidated and rejected-lines tables; return the consolidated row count."""
    rejected_count = rejected_lines_table(store).replace(get_rejected_lines(lines))
    values = annotate_values(
        materialize(aggregate_distinct_values(lines)), expected_fields
    )
    consolidated_count = consolidated_table(store).replace(values)
    log.info(
        "Consolidated %d values and rejected %d lines",
        consolidated_count,
        rejected_count,
    )
    return consolidated_count


def consolidate_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the consolidated table from all exported lines and return its rows."""
    store = create_scratch_store(spark)
    consolidate(
        store, *read_tables(spark, tables_dir, "export_lines", "expected_fields")
    )
    return consolidated_table(store).read()
