"""Manage the fact storage layout: archive old periods and compact the live table."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import exact_sum
from ledgerloom.operators.facts import all_not_null
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.operators.responses import LATEST_REPORTS
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, create_scratch_store

log = logging.getLogger(__name__)

_STATEMENT = ["company_id", "statement_type"]


def compute_archive_cutoffs(facts: DataFrame, keep: int) -> DataFrame:
    """Compute ``archive_through``, the latest date to archive, per company and statement."""
    period_key = [*_STATEMENT, "fiscal_date_ending"]
    recency_window = Window.partitionBy(*_STATEMENT).orderBy(
        F.desc("fiscal_date_ending")
    )
    return (
        facts.where(all_not_null(*period_key))
        .select(*period_key)
        .distinct()
        .withColumn("age", F.row_number().over(recency_window))
        .where(F.col("age") == keep + 1)
        .select(*_STATEMENT, F.col("fiscal_date_ending").alias("archive_through"))
    )


@scratch_scope()
def archive_periods(store: Store, keep: int = LATEST_REPORTS) -> int:
    """Archive all but the latest ``keep`` periods per statement; return the archived fact count.

    The archive is written first and skips existing ids, so retrying after a failure between the two
    writes neither loses nor duplicates rows. Facts without a company, statement or date stay live.
    """
    facts = store.facts.read()
    cutoffs = materialize(compute_archive_cutoffs(facts, keep))
    if cutoffs.isEmpty():
        return 0
    should_archive = F.coalesce(
        F.col("fiscal_date_ending") <= F.col("archive_through"), F.lit(False)
    )
    join_key = F.struct(*_STATEMENT).alias("statement")
    cutoffs = cutoffs.select(join_key, "archive_through")
    facts_with_cutoff = salted_lookup(facts.select("*", join_key), cutoffs, "statement")
    archived_count = store.archived_facts.insert_absent(
        facts_with_cutoff.where(should_archive)
    )
    live_count = store.facts.replace(facts_with_cutoff.where(~should_archive))
    log.info("Archived %d facts; %d stay live", archived_count, live_count)
    return archived_count


def compact_facts(store: Store) -> str:
    """Compact the facts into ``statement=.../fiscal_year=...`` partitions; return the base path."""
    location = store.facts.compact()
    log.info("Compacted the facts into %s", location)
    return location


def compute_yearly_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per statement type and fiscal year."""
    return facts.groupBy(
        "statement_type", F.year("fiscal_date_ending").alias("fiscal_year")
    ).agg(
        F.count("*").alias("facts"),
        F.count_distinct("company_id").alias("companies"),
        exact_sum(F.col("metric_value")).alias("value_sum"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def archive_old_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive old periods and return all facts with their storage ``tier``: 'live' or 'archive'."""
    store = create_scratch_store(spark, tables_dir)
    archive_periods(store)
    live = store.facts.read().withColumn("tier", F.lit("live"))
    archived = store.archived_facts.read().withColumn("tier", F.lit("archive"))
    return live.unionByName(archived).drop("source_id")


def compact_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the fact table and return its control totals."""
    store = create_scratch_store(spark, tables_dir)
    compact_facts(store)
    return compute_yearly_totals(store.facts.read())
