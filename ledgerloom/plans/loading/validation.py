"""Validate reports before ingesting them, and quarantine invalid ones for review."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.bodies import (
    DATE_KEY,
    REPORT_WITH_ENTRIES,
    is_empty_value,
    report_integer,
)
from ledgerloom.functions.evaluation import with_pushdown_barrier
from ledgerloom.functions.parsing import parse_date
from ledgerloom.functions.rules import broken_rules, business_rules
from ledgerloom.operators.expectations import with_expectations
from ledgerloom.operators.responses import (
    LATEST_REPORTS,
    explode_reports,
    filter_statement_payloads,
)
from ledgerloom.operators.tickers import distinct_tickers
from ledgerloom.plans.loading.companies import register_tickers
from ledgerloom.plans.loading.inserts import load_reports, record_skips
from ledgerloom.schemas import MEASURES
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_tables

log = logging.getLogger(__name__)

# Maps known provider aliases to canonical metric names.
KNOWN_RENAMES = {
    "revenueTotal": "totalRevenue",
    "profitGross": "grossProfit",
    "NetIncome": "netIncome",
    "currentAssetsTotal": "totalCurrentAssets",
}

_REPORT_KEY = ["response_id", "report_position"]
_REPORT_COLUMNS = [*_REPORT_KEY, "ticker", "api_function"]
_RELEASED_SCHEMA = "response_id BIGINT, report_position INT"
_QUARANTINE_SCHEMA = f"{_RELEASED_SCHEMA}, ticker STRING, api_function STRING, reasons STRING, content STRING"


@dataclass(frozen=True)
class ValidatedLoadResult:
    """Counts of inserted facts and quarantined reports, plus each report's validation result."""

    inserted: int
    quarantined: int
    verdicts: DataFrame


def with_failure_reasons(reports: DataFrame, expected_fields: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed checks, or null for a valid report."""
    report = F.col("report")

    def is_invalid_integer(metric: Column) -> Column:
        return ~is_empty_value(report[metric]) & report_integer(report, metric).isNull()

    checks = {
        "bad_date": F.col("fiscal_date_ending").isNull(),
        "missing_field": F.exists(
            "required", lambda metric: is_empty_value(report[metric])
        ),
        "not_integer": F.exists("required", is_invalid_integer),
        **business_rules(
            report_integer(report, MEASURES["total_revenue"]),
            report_integer(report, MEASURES["gross_profit"]),
        ),
    }
    reasons = F.nullif(F.array_join(broken_rules(checks), ","), F.lit(""))
    enriched_reports = with_expectations(reports, expected_fields)
    return enriched_reports.select(*reports.columns, reasons.alias("reasons"))


def quarantine_table(store: Store) -> Table:
    """Return the table of invalid reports, with their failure reasons and JSON content."""
    return store.table("quarantined_records", _QUARANTINE_SCHEMA, _REPORT_KEY)


def ingest_validated(
    store: Store,
    payloads: DataFrame,
    expected_fields: DataFrame,
    max_reports: int = LATEST_REPORTS,
) -> ValidatedLoadResult:
    """Quarantine invalid reports from all responses and insert new facts from the valid ones."""
    responses = filter_statement_payloads(payloads)
    validated = materialize(
        with_failure_reasons(explode_reports(responses, max_reports), expected_fields)
    )
    record_skips(store, validated.where(F.col("report").isNull()))

    reports = validated.where(F.col("report").isNotNull())
    is_invalid = F.col("reasons").isNotNull()
    content = F.to_json("report").alias("content")
    invalid_reports = (
        reports.where(is_invalid)
        .select(*_REPORT_COLUMNS, "reasons", content)
        .distinct()
    )
    quarantined_count = quarantine_table(store).insert_absent(invalid_reports)
    log.info("Quarantined %d reports", quarantined_count)

    register_tickers(store, distinct_tickers(validated, "response_id"), payloads)
    inserted_count = load_reports(store, reports.where(~is_invalid))
    results = reports.select(
        *_REPORT_COLUMNS, is_invalid.alias("quarantined"), "reasons"
    ).distinct()
    return ValidatedLoadResult(inserted_count, quarantined_count, results)


def release_table(store: Store) -> Table:
    """Return the table of released reports, which remain in the quarantine table for auditing."""
    return store.table("released_records", _RELEASED_SCHEMA, _REPORT_KEY)


def _normalize_field_names(report: Column, renames: Mapping[str, str]) -> Column:
    """Rename the report's keys, skipping any whose target name already exists."""
    if len(set(renames.values())) < len(renames):
        raise ValueError("Two metrics can't be renamed to the same name at once")
    rename_map = F.create_map(
        *[F.lit(name) for pair in renames.items() for name in pair]
    )

    def rename_key(key: Column, _value: Column) -> Column:
        new_name = rename_map.cast(REPORT_WITH_ENTRIES)[key]
        return F.when(~F.map_contains_key(report, new_name), new_name).otherwise(key)

    return F.transform_keys(report, rename_key)


@scratch_scope()
def release_renamed(
    store: Store, expected_fields: DataFrame, renames: Mapping[str, str]
) -> int:
    """Revalidate quarantined reports with ``renames`` applied and load those that pass.

    Use this to recover after the provider renames a required metric. Returns the released count.
    """
    reports = (
        quarantine_table(store)
        .read()
        .join(release_table(store).read(), _REPORT_KEY, "left_anti")
        .select(
            *_REPORT_COLUMNS,
            with_pushdown_barrier(report=F.from_json("content", REPORT_WITH_ENTRIES)),
        )
        .withColumn("fiscal_date_ending", parse_date(F.col("report")[DATE_KEY]))
        .select(
            *_REPORT_COLUMNS,
            "fiscal_date_ending",
            with_pushdown_barrier(
                report=_normalize_field_names(F.col("report"), renames)
            ),
        )
    )
    valid_reports = materialize(
        with_failure_reasons(reports, expected_fields).where(F.isnull("reasons"))
    )
    load_reports(store, valid_reports)
    released_count = release_table(store).append(valid_reports)
    log.info("Released %d reports from the quarantine", released_count)
    return released_count


def validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a validated ingest and return the validation result for each checked report."""
    payloads, expected_fields = read_tables(
        spark, tables_dir, "payloads", "expected_fields"
    )
    return ingest_validated(
        create_scratch_store(spark, tables_dir), payloads, expected_fields
    ).verdicts


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the reports an ingest quarantines, flagging those released by ``KNOWN_RENAMES``."""
    payloads, expected_fields = read_tables(
        spark, tables_dir, "payloads", "expected_fields"
    )
    store = create_scratch_store(spark, tables_dir)
    ingest_validated(store, payloads, expected_fields)
    release_renamed(store, expected_fields, KNOWN_RENAMES)
    released = release_table(store).read().withColumn("released", F.lit(True))
    quarantined = quarantine_table(store).read().drop("content")
    return quarantined.join(released, _REPORT_KEY, "left").fillna({"released": False})
