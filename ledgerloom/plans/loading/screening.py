"""Load staged facts after validating each statement's totals against their components."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import to_decimal
from ledgerloom.functions.rules import ACCOUNTING_IDENTITIES, AccountingIdentity
from ledgerloom.operators.facts import first_per_key
from ledgerloom.plans.loading.inserts import commit_staging, stage_facts
from ledgerloom.plans.loading.staged import validate_staged
from ledgerloom.schemas import FACT_KEY_SCHEMA
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

STATEMENT_KEY = ["batch_id", "company_id", "statement_type", "fiscal_date_ending"]

_CHECKS_TYPE = (
    "ARRAY<STRUCT<rule: STRING, reported: DECIMAL(38, 0), derived: DECIMAL(38, 0)>>"
)
_QUARANTINE_SCHEMA = f"row_id BIGINT, batch_id BIGINT, {FACT_KEY_SCHEMA}, metric_value BIGINT, broken {_CHECKS_TYPE}"


def failed_statements_table(store: Store) -> Table:
    """Return the table of failed statements' rows, with reported and derived values per failed rule."""
    return store.table("contradictory_statements", _QUARANTINE_SCHEMA, ["row_id"])


def check_statements(
    valid_rows: DataFrame, rules: Sequence[AccountingIdentity]
) -> DataFrame:
    """Return ``rules_checked`` and the ``broken`` rules per statement of staged rows with valid dates.

    Each metric uses its first row. A rule requires exact equality and is skipped if a metric is missing.
    """

    def get_metric_value(statement_type: str, metric_name: str) -> Column:
        is_metric = (F.col("statement_type") == statement_type) & (
            F.col("metric_name") == metric_name
        )
        return to_decimal(F.min_by("metric_value", F.when(is_metric, F.col("row_id"))))

    checks = [
        F.struct(F.lit(rule.name), *rule.sides(get_metric_value)) for rule in rules
    ]
    evaluated_checks = F.filter(
        "checks", lambda check: F.isnotnull(check["reported"] - check["derived"])
    )
    failed_checks = F.filter(
        "checks", lambda check: check["reported"] != check["derived"]
    )
    return (
        valid_rows.groupBy(*STATEMENT_KEY)
        .agg(F.array(*checks).cast(_CHECKS_TYPE).alias("checks"))
        .select(
            *STATEMENT_KEY,
            F.size(evaluated_checks).alias("rules_checked"),
            failed_checks.alias("broken"),
        )
    )


def screen_and_load(
    store: Store,
    staged: DataFrame,
    rules: Sequence[AccountingIdentity] = ACCOUNTING_IDENTITIES,
) -> DataFrame:
    """Quarantine statements that fail a rule, load the rest, and return per-statement results."""
    valid_rows = validate_staged(store, staged)
    check_results = materialize(check_statements(valid_rows, rules))
    has_failures = F.size("broken") > 0
    failing_rows = valid_rows.join(check_results.where(has_failures), STATEMENT_KEY)
    quarantined_count = failed_statements_table(store).insert_absent(failing_rows)
    log.info("Quarantined %d rows of contradictory statements", quarantined_count)

    passing_rows = valid_rows.join(
        check_results.where(~has_failures), STATEMENT_KEY, "left_semi"
    )
    commit_staging(store, stage_facts(store, first_per_key(passing_rows, ["row_id"])))
    inserted_row_ids = store.staging.read().select(F.col("source_id").alias("row_id"))
    insert_counts = (
        valid_rows.join(inserted_row_ids, "row_id", "left_semi")
        .groupBy(*STATEMENT_KEY)
        .count()
    )
    return check_results.join(insert_counts, STATEMENT_KEY, "left").select(
        *STATEMENT_KEY,
        "rules_checked",
        F.when(has_failures, F.array_join("broken.rule", ",")).alias("broken_rules"),
        F.zeroifnull("count").alias("facts_inserted"),
    )


def screen_statement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each staged statement with its failed rules or its number of inserted facts."""
    staged = read_table(spark, tables_dir, "staged_facts")
    return screen_and_load(create_scratch_store(spark, tables_dir), staged)
