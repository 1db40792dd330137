"""End-to-end monthly pipeline: ingest, export, report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.loading.ingest import ingest
from ledgerloom.plans.reporting.csv_report import build_report_from_csv
from ledgerloom.plans.reporting.export import export_if_outdated
from ledgerloom.sources.scratch import scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_tables

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "ticker STRING, company_name STRING, period_label STRING, kpi STRING, formatted STRING"


def report_table(store: Store) -> Table:
    """Return the table holding the KPI report from the latest monthly run."""
    return store.table("kpi_report", _REPORT_SCHEMA)


@scratch_scope()
def refresh_all(
    store: Store, watchlist: DataFrame, payloads: DataFrame, export: str
) -> DataFrame:
    """Ingest responses, export the store to ``export``, then publish and return the KPI report.

    Each step commits independently, and the export and report record their source version. A
    restart therefore reruns only outdated steps, and neither is rewritten if there is no new data.
    """
    ingest(store, watchlist, payloads)
    export_result = export_if_outdated(store, export)
    report = report_table(store)
    if report.label() == export_result.label:
        log.info("The report is up to date")
    else:
        cell_count = report.replace(
            build_report_from_csv(store.spark, export), export_result.label
        )
        log.info("Published a report of %d cells", cell_count)
    return report.read()


def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and export the landed responses, then return the KPI report."""
    watchlist, payloads = read_tables(spark, tables_dir, "watchlist", "payloads")
    store = create_scratch_store(spark, tables_dir)
    return refresh_all(store, watchlist, payloads, f"{store.location}/export")
