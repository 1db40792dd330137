"""Export the store as long-format CSV, and parse CSV lines back into typed rows."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import exact_sum
from ledgerloom.operators.facts import all_not_null
from ledgerloom.operators.joins import with_company
from ledgerloom.plans.loading.staged import append_staged
from ledgerloom.schemas import LONG_COLUMNS
from ledgerloom.sources.long_csv import (
    Export,
    copy_export,
    get_current_export,
    parse_lines,
    read_long_csv,
    read_external_csv,
    write_export,
)
from ledgerloom.sources.scratch import scratch_location
from ledgerloom.sources.store import Store, create_scratch_store
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)


class ExportVerificationError(RuntimeError):
    """Raised when a copied export has a record count mismatch or rejected lines."""


def to_long_rows(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Join facts to their company's ticker and name, and select the long-format columns.

    The statement type is dropped, so the result can contain duplicates.
    """
    return with_company(facts, companies).select(*LONG_COLUMNS)


def export_store(store: Store, location: str) -> int:
    """Export all stored facts, superseding any previous export, and return the row count.

    Raises if the store is missing, so a mistyped path can't replace a valid export with an empty one.
    """
    if not store.facts.exists():
        raise FileNotFoundError(f"There is no store at {store.location}")
    long_rows = to_long_rows(store.facts.read(), store.companies.read())
    return write_export(long_rows, location, _fingerprint(store))


def export_if_outdated(store: Store, location: str) -> Export:
    """Export the store unless it is unchanged since the last export; return the current export."""
    export = get_current_export(store.spark, location)
    if export and export.label == _fingerprint(store):
        log.info("The export is up to date")
        return export
    export_store(store, location)
    return get_current_export(store.spark, location)


def ship_export(store: Store, location: str, destination: str) -> DataFrame:
    """Refresh the export if stale, copy its files to a new folder, and return the copied records.

    The copy is verified by reading it back as external CSV. The job fails if the record count
    differs or any line is rejected.
    """
    export = export_if_outdated(store, location)
    copy_export(store.spark, export, destination)
    result = read_external_csv(store.spark, destination)
    read_count = result.records.count()
    summary = f"{export.records} records exported, {read_count} read and {result.rejected} lines rejected"
    if read_count != export.records or result.rejected:
        raise ExportVerificationError(
            f"The copy at {destination} is not whole: {summary}"
        )
    log.info("Shipped to %s: %s", destination, summary)
    return result.records


def _fingerprint(store: Store) -> str:
    """Return a hash that changes whenever the store's companies or facts are written."""
    state = f"{store.location} {store.companies.version()} {store.facts.version()}"
    return hashlib.sha256(state.encode()).hexdigest()[:16]


def export_long_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the store's facts to CSV and read them back."""
    store = create_scratch_store(spark, tables_dir)
    location = f"{store.location}/export"
    export_store(store, location)
    return read_long_csv(spark, location)


def ship_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export, load staged facts, ship a refreshed export and return its control totals per company."""
    store = create_scratch_store(spark, tables_dir)
    location = f"{store.location}/export"
    export_store(store, location)
    append_staged(store, read_table(spark, tables_dir, "staged_facts"))
    shipped_records = ship_export(store, location, scratch_location(spark, "shipped"))
    return shipped_records.groupBy("ticker", "company_name").agg(
        F.count("*").alias("records"),
        F.count_if(all_not_null(*LONG_COLUMNS)).alias("complete_records"),
        F.count_distinct("fiscal_date_ending").alias("periods"),
        exact_sum(F.col("metric_value")).alias("value_sum"),
    )


def scan_long_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the parse status of every CSV line, with typed fields for valid lines."""
    lines = parse_lines(read_table(spark, tables_dir, "export_lines"))
    return lines.select("line_id", "line_status", *LONG_COLUMNS)
