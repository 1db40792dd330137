"""Load flattened staged facts, enforcing the store's unique-key and foreign-key constraints."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import parse_date
from ledgerloom.operators.facts import (
    filter_valid_dates,
    first_per_key,
    filter_new_facts,
    with_parsed_date,
)
from ledgerloom.operators.joins import flag_orphans, with_company
from ledgerloom.plans.loading.inserts import commit_staging, stage_facts
from ledgerloom.schemas import FACT_KEY, STAGED_FACTS_SCHEMA
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table, read_tables, create_small_dataframe

log = logging.getLogger(__name__)


def rejected_table(store: Store) -> Table:
    """Return the table of rejected staged rows; ``reason`` is 'bad_date' or 'unknown_company'."""
    return store.table(
        "rejected_rows", f"{STAGED_FACTS_SCHEMA}, reason STRING", ["row_id"]
    )


def rejected_rows(staged: DataFrame, orphan_ids: DataFrame) -> DataFrame:
    """Return staged rows with an invalid date or unknown company, with the first ``reason``."""
    has_invalid_date = parse_date(F.col("fiscal_date_ending")).isNull()
    return (
        staged.join(
            orphan_ids.withColumn("reason", F.lit("unknown_company")),
            "company_id",
            "left",
        )
        .withColumn(
            "reason", F.when(has_invalid_date, "bad_date").otherwise(F.col("reason"))
        )
        .dropna(subset="reason")
    )


def validate_staged(store: Store, staged: DataFrame) -> DataFrame:
    """Write invalid rows to ``rejected_rows`` and return the valid rows with parsed dates.

    Orphan company ids are computed first. There are usually few enough to broadcast, which avoids
    shuffling the staged rows.
    """
    company_ids = flag_orphans(
        staged.select("company_id").distinct(), store.companies.read()
    )
    orphan_ids = materialize(company_ids.where("is_orphan").select("company_id"))
    rejected_count = rejected_table(store).insert_absent(
        rejected_rows(staged, orphan_ids)
    )
    log.info("Rejected %d staged rows", rejected_count)
    return filter_valid_dates(staged).join(orphan_ids, "company_id", "left_anti")


@scratch_scope()
def append_staged(store: Store, staged: DataFrame) -> int:
    """Insert the earliest staged row for each new fact key and return the inserted row count."""
    deduplicated = first_per_key(validate_staged(store, staged), ["row_id"])
    return commit_staging(store, stage_facts(store, deduplicated))


def compute_load_counts(
    staged: DataFrame, companies: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute dry-run row counts for ``append_staged``, per ticker and statement and in total."""
    statement_key = ["company_id", "statement_type"]
    batch_counts = (
        with_parsed_date(staged)
        .groupBy(*statement_key, "batch_id")
        .agg(
            F.count("*").alias("staged"),
            F.count_if(F.isnull("fiscal_date_ending")).alias("bad_dates"),
        )
    )
    new_keys = filter_new_facts(
        filter_valid_dates(staged).select(*FACT_KEY).distinct(), facts
    )
    insert_counts = new_keys.groupBy(*statement_key).agg(F.count("*").alias("inserted"))
    counts = with_company(
        batch_counts.unionByName(insert_counts, allowMissingColumns=True), companies
    )
    agg_exprs = [
        F.count_distinct("batch_id").alias("batches"),
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("staged", "bad_dates", "inserted")
        ],
    ]
    # A null-ticker placeholder row ensures the grand total is emitted even for empty input.
    placeholder = create_small_dataframe(
        staged.sparkSession, [(None,)], "ticker STRING"
    )
    group_cols = ["ticker", "statement_type"]
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([group_cols, []], *group_cols)
        .agg((F.grouping("ticker") == 1).alias("is_total"), *agg_exprs)
        .where(F.col("is_total") | F.isnotnull("ticker"))
        .select("is_total", *group_cols, "batches", "staged", "bad_dates", "inserted")
        .withColumn("skipped", F.col("staged") - F.col("bad_dates") - F.col("inserted"))
    )


def append_new_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged rows and return the inserted facts, each with its source ``row_id``."""
    store = create_scratch_store(spark, tables_dir)
    append_staged(store, read_table(spark, tables_dir, "staged_facts"))
    inserted = store.facts.written_since(0)
    return inserted.select(
        "id", *FACT_KEY, "metric_value", F.col("source_id").alias("row_id")
    )


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the staged rows that a load would insert and skip."""
    tables = read_tables(
        spark, tables_dir, "staged_facts", "companies", "financial_statements"
    )
    return compute_load_counts(*tables)
