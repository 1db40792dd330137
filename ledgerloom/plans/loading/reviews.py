"""Apply reviewers' decisions and corrections to quarantined reports exactly once."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import exact_sum
from ledgerloom.functions.bodies import DATE_KEY, last_entries
from ledgerloom.functions.evaluation import let, with_pushdown_barrier
from ledgerloom.functions.parsing import json_entries, parse_date
from ledgerloom.operators.tickers import distinct_tickers
from ledgerloom.plans.loading.companies import register_tickers
from ledgerloom.plans.loading.inserts import load_reports
from ledgerloom.schemas import PAYLOADS_SCHEMA, QUARANTINED_REPORTS_SCHEMA
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table, create_small_dataframe

log = logging.getLogger(__name__)

_CLOSED_OUTCOMES = ["released", "rejected"]


def review_table(store: Store) -> Table:
    """Return the table of quarantined reports with their original text and latest review outcome."""
    schema = f"{QUARANTINED_REPORTS_SCHEMA}, review_id BIGINT, outcome STRING"
    return store.input_table("quarantined_reports", schema, ["record_id"])


def apply_corrections(report: Column, corrections: Column) -> Column:
    """Return a JSON object's entries with corrections applied in order to update or add keys."""
    valid_corrections = F.filter(
        corrections, lambda correction: correction["field_name"].isNotNull()
    )
    correction_entries = F.coalesce(
        valid_corrections.cast("ARRAY<STRUCT<key: STRING, value: STRING>>"), F.array()
    )
    return let(
        F.concat(F.map_entries(json_entries(report)), correction_entries), last_entries
    )


def apply_reviews(reports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each report's latest ``review_id`` and ``outcome``, plus its ``entries`` if approved.

    An approved report is 'released' if it is a JSON object with a valid date after corrections,
    and 'unloadable' otherwise. Any decision other than 'approve' or 'reject' leaves it 'pending'.
    """
    latest_review = F.max(
        F.struct("reviewed_at", "review_id", "decision", "corrections")
    ).alias("review")
    decision = F.col("review.decision")
    entries = apply_corrections(F.col("report"), F.col("review.corrections"))
    outcome = (
        F.when(F.col("fiscal_date_ending").isNotNull(), "released")
        .when(decision == "approve", "unloadable")
        .when(decision == "reject", "rejected")
        .otherwise("pending")
    )
    return (
        reports.join(
            reviews.groupBy("record_id").agg(latest_review), "record_id", "left"
        )
        .select(
            "*", with_pushdown_barrier(entries=F.when(decision == "approve", entries))
        )
        .withColumn("fiscal_date_ending", parse_date(F.col("entries")[DATE_KEY]))
        .withColumns({"review_id": F.col("review.review_id"), "outcome": outcome})
        .drop("review")
    )


@scratch_scope()
def release_reviewed(store: Store, reviews: DataFrame) -> int:
    """Apply all reviews to date to the open reports and return the number of facts inserted.

    Companies are written first, then facts, then outcomes, so a restart at any point is idempotent.
    Pending and unloadable reports stay open. For duplicate new facts, the earliest record is used.
    """
    table = review_table(store)
    is_open = F.isnull("outcome") | ~F.col("outcome").isin(_CLOSED_OUTCOMES)
    review_state = F.struct("review_id", "outcome")
    open_reports = table.read().where(is_open).withColumn("earlier", review_state)
    updates = materialize(
        apply_reviews(open_reports, reviews).where(review_state != F.col("earlier"))
    )
    released = updates.where(F.col("outcome") == "released").select(
        "record_id",
        "ticker",
        "statement_type",
        "fiscal_date_ending",
        F.col("entries").alias("report"),
    )
    empty_overviews = create_small_dataframe(store.spark, [], PAYLOADS_SCHEMA)
    register_tickers(store, distinct_tickers(released, "record_id"), empty_overviews)
    inserted_count = load_reports(store, released, ["record_id"])
    if not updates.isEmpty():
        log.info("Recorded the outcome of %d reports", table.upsert(updates))
    return inserted_count


def release_reviewed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply reviews and return each quarantined report's outcome and inserted fact count and sum."""
    store = create_scratch_store(spark, tables_dir)
    release_reviewed(store, read_table(spark, tables_dir, "quarantine_reviews"))
    insert_stats = (
        store.facts.written_since(0)
        .groupBy(F.col("source_id").alias("record_id"))
        .agg(
            F.count("*").alias("facts"), exact_sum(F.col("metric_value")).alias("total")
        )
    )
    return (
        review_table(store)
        .read()
        .join(insert_stats, "record_id", "left")
        .select(
            "record_id",
            "ticker",
            "review_id",
            "outcome",
            F.zeroifnull("facts").alias("facts_inserted"),
            F.zeroifnull("total").alias("value_sum"),
        )
    )
