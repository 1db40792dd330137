"""Correct company names and metric names, which insert-only loads never update."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.bodies import overview_name
from ledgerloom.functions.evaluation import let
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.schemas import FACT_KEY, MEASURES, OVERVIEW
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store, create_scratch_store
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)


def get_latest_company_names(payloads: DataFrame) -> DataFrame:
    """Return the latest valid overview name for each ticker as ``real_name``.

    A valid name is a non-empty string that differs from the ticker.
    """
    parsed_name = let(
        overview_name(F.col("body")),
        lambda name: F.when(F.schema_of_variant(name) == "STRING", name.cast("string")),
    )
    name = F.col("name")
    recency_if_valid = F.when(
        ~name.isin("", F.col("ticker")), F.struct("fetched_at", "response_id")
    )
    return (
        payloads.where(F.col("api_function") == OVERVIEW)
        .withColumn("name", parsed_name)
        .groupBy("ticker")
        .agg(F.max_by("name", recency_if_valid).alias("real_name"))
        .where(F.col("real_name").isNotNull())
    )


def repair_names(store: Store, payloads: DataFrame) -> int:
    """Backfill company names that are null, empty or just the ticker; return the updated count."""
    name = F.col("name")
    unnamed_companies = store.companies.read().where(
        name.isNull() | name.isin("", F.col("ticker"))
    )
    updates = unnamed_companies.join(
        get_latest_company_names(payloads), "ticker"
    ).withColumn("name", F.col("real_name"))
    repaired_count = store.companies.upsert(updates)
    log.info("Repaired the names of %d companies", repaired_count)
    return repaired_count


def plan_rename(facts: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Return the facts named ``old_name``, with ``outcome`` 'conflict' if the new key exists.

    Otherwise the outcome is 'renamed'. Key comparison is null-safe.
    """
    join_key = F.struct("company_id", "statement_type", "fiscal_date_ending").alias(
        "slot"
    )
    metric = F.col("metric_name")
    existing_keys = facts.where(metric == new_name).select(
        join_key, F.lit("conflict").alias("outcome")
    )
    candidates = facts.where(metric == old_name).select("*", join_key)
    outcomes = salted_lookup(candidates, existing_keys.distinct(), "slot")
    return outcomes.fillna({"outcome": "renamed"}).drop("slot")


def rename_metric(store: Store, old_name: str, new_name: str) -> DataFrame:
    """Rename a metric, skipping fact key conflicts; return each fact's id and outcome.

    Archived facts are also renamed and included in the conflict check.
    """
    rename_plan = materialize(plan_rename(store.all_facts(), old_name, new_name))
    facts_to_rename = rename_plan.where(F.col("outcome") == "renamed")
    store.update_facts(facts_to_rename.withColumn("metric_name", F.lit(new_name)))
    log.info(
        "Renamed %d facts from %r to %r", facts_to_rename.count(), old_name, new_name
    )
    return rename_plan.select("id", "outcome")


def repair_fallback_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair fallback names from the landed overview payloads and return all companies."""
    store = create_scratch_store(spark, tables_dir)
    repair_names(store, read_table(spark, tables_dir, "payloads"))
    return store.companies.read_flagging_changes("repaired").drop("last_synced_at")


def migrate_renamed_metric(
    spark: SparkSession,
    tables_dir: str,
    old_name: str = "revenueTotal",
    new_name: str = MEASURES["total_revenue"],
) -> DataFrame:
    """Rename a metric; return the final state and outcome of each fact that had the old name."""
    store = create_scratch_store(spark, tables_dir)
    outcomes = rename_metric(store, old_name, new_name)
    affected = store.facts.read().where(F.col("metric_name").isin(old_name, new_name))
    return affected.join(outcomes, "id").select(
        "id", *FACT_KEY, "metric_value", "outcome"
    )
