"""Upsert restated facts with their latest values and track their version history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.facts import filter_valid_dates, all_not_null, latest_per_key
from ledgerloom.operators.joins import filter_by_companies
from ledgerloom.operators.ordering import (
    OrderedGroups,
    lead_value,
    add_row_numbers_in_write_order,
    previous,
    running_count,
)
from ledgerloom.schemas import FACT_KEY, FACT_KEY_SCHEMA
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    f"{FACT_KEY_SCHEMA}, version_number INT, metric_value BIGINT, "
    "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)


def plan_merge(latest_staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return new or changed staged rows, with ``merge_action`` 'inserted' or 'updated'.

    Updates include the stored fact's ``id``, ``is_archived`` and ``previous_value``.
    """
    previous_value = F.col("metric_value").alias("previous_value")
    return (
        latest_staged.join(
            facts.select(*FACT_KEY, "id", "is_archived", previous_value),
            FACT_KEY,
            "left",
        )
        .fillna({"is_archived": False})
        .where(~F.col("metric_value").eqNullSafe(F.col("previous_value")))
        .withColumn(
            "merge_action", F.when(F.isnull("id"), "inserted").otherwise("updated")
        )
    )


def merge_staged(store: Store, staged: DataFrame) -> DataFrame:
    """Upsert the latest staged value of each fact into the store and return the changes.

    Only changed facts are written, in one commit for the live table and one for the archive.
    Updated facts keep their id and stay in the same table.
    """
    latest_staged = materialize(
        filter_by_companies(
            latest_per_key(filter_valid_dates(staged)), store.companies.read()
        )
    )
    merge_plan = plan_merge(latest_staged, store.counterparts(latest_staged))
    numbered_changes = add_row_numbers_in_write_order(materialize(merge_plan), "place")
    max_id = store.highest_fact_id()
    fact_id = F.coalesce("id", F.col("place") + max_id)
    changes = numbered_changes.withColumn("id", fact_id).withColumnRenamed(
        "row_id", "source_id"
    )
    counts = dict(changes.groupBy("merge_action").count().collect())
    store.update_facts(changes, label=str(max_id + sum(counts.values())))
    log.info(
        "Inserted %d facts, updated %d",
        counts.get("inserted", 0),
        counts.get("updated", 0),
    )
    return changes.drop("place")


def build_version_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each fact, with validity intervals from ``staged_at``.

    Timestamp ties are broken by the highest ``row_id``. Reverting to an earlier value creates a
    new version.
    """
    deduplicated = (
        filter_valid_dates(staged)
        .groupBy(*FACT_KEY, F.col("staged_at").alias("valid_from"))
        .agg(F.max_by("metric_value", "row_id").alias("metric_value"))
    )
    return (
        OrderedGroups.of(materialize(deduplicated), FACT_KEY, ["valid_from"])
        .with_columns(previous_value=previous("metric_value"))
        .where(~F.col("metric_value").eqNullSafe(F.col("previous_value")))
        .with_columns(
            valid_to=lead_value("valid_from"), version_number=running_count(F.lit(True))
        )
        .rows.select(
            *FACT_KEY,
            F.col("version_number").cast("int"),
            "metric_value",
            "valid_from",
            "valid_to",
        )
    )


def history_table(store: Store) -> Table:
    """Return the table of all staged fact versions; current versions have a null ``valid_to``."""
    return store.table("fact_history", _HISTORY_SCHEMA)


@scratch_scope()
def rebuild_history(store: Store, staged: DataFrame) -> int:
    """Rebuild the history table from all rows ever staged and return the version count."""
    return history_table(store).replace(build_version_history(staged))


def upsert_restated_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the staged rows and return the stored facts, each with its ``merge_action``."""
    store = create_scratch_store(spark, tables_dir)
    changes = merge_staged(store, read_table(spark, tables_dir, "staged_facts"))
    return (
        store.facts.read()
        .where(all_not_null(*FACT_KEY))
        .join(changes.select("id", "previous_value", "merge_action"), "id", "left")
        .fillna({"merge_action": "unchanged"})
        .select(*FACT_KEY, "metric_value", "previous_value", "merge_action")
    )


def fact_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history table from the staged rows and return its contents."""
    store = create_scratch_store(spark)
    rebuild_history(store, read_table(spark, tables_dir, "staged_facts"))
    return history_table(store).read()
