"""The insert-only write path shared by all loads, with first-write-wins semantics.

A load overwrites the staging table with facts not yet in the store, then appends them. Facts
committed before an interruption are not staged again, so loads are idempotent without extra state.
"""

import logging
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.facts import first_per_key, filter_new_facts
from ledgerloom.operators.joins import with_company_id
from ledgerloom.operators.ordering import (
    add_row_numbers_in_write_order,
    iter_numbered_batches,
)
from ledgerloom.operators.responses import extract_report_facts
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table

log = logging.getLogger(__name__)

BAD_DATE = "Bad fiscal date"
# The earliest response takes precedence, with ties broken by report position.
ARRIVAL_ORDER = ("response_id", "report_position")

_SKIPPED_SCHEMA = "response_id BIGINT, report_position INT, ticker STRING, api_function STRING, reason STRING"


@scratch_scope()
def stage_facts(store: Store, offered: DataFrame) -> int:
    """Stage incoming facts (one per key) that are neither live nor archived and return the count."""
    offered = materialize(offered)
    return store.staging.replace(filter_new_facts(offered, store.counterparts(offered)))


def deduplicate_report_facts(
    reports: DataFrame, companies: DataFrame, precedence: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first value by ``precedence`` for each fact key of the given companies.

    Facts are deduplicated before the join to companies so that frequently fetched tickers do not
    skew the join.
    """
    return with_company_id(
        first_per_key(extract_report_facts(reports), precedence, "ticker"), companies
    )


def commit_staging_in_batches(
    store: Store, staged_count: int, num_batches: int
) -> Iterator[int]:
    """Append the staged facts with new ids in equal batches, yielding each batch's row count."""
    if num_batches < 1:
        raise ValueError(f"A load needs at least one commit, not {num_batches}")
    if staged_count == 0:
        return
    last_id = store.highest_fact_id()
    staging = store.staging.read()
    if num_batches == 1:
        batches = [add_row_numbers_in_write_order(staging, "place")]
    else:
        batches = iter_numbered_batches(
            staging, "place", math.ceil(staged_count / num_batches)
        )
    for batch in batches:
        facts = batch.withColumn("id", F.col("place") + last_id)
        yield store.facts.append(facts, label=str(last_id + staged_count))


def commit_staging(store: Store, staged_count: int, num_batches: int = 1) -> int:
    """Append the staged facts and return the count. More batches lose less work if interrupted."""
    inserted_count = sum(commit_staging_in_batches(store, staged_count, num_batches))
    log.info("Inserted %d new facts", inserted_count)
    return inserted_count


def load_reports(
    store: Store, reports: DataFrame, precedence: Sequence[str] = ARRIVAL_ORDER
) -> int:
    """Insert new facts from registered companies' reports and return the number inserted."""
    incoming_facts = deduplicate_report_facts(
        reports, store.companies.read(), precedence
    )
    return commit_staging(store, stage_facts(store, incoming_facts))


def skipped_table(store: Store) -> Table:
    """Return the table of skipped inputs and reasons. A null ``report_position`` means a whole response."""
    return store.table(
        "skipped_responses", _SKIPPED_SCHEMA, ["response_id", "report_position"]
    )


def get_skipped_reports(reports: DataFrame) -> DataFrame:
    """Return the distinct unreadable responses and undated reports in ``explode_reports`` output."""
    reason = F.coalesce("skip_reason", F.lit(BAD_DATE)).alias("reason")
    return (
        reports.where(F.col("fiscal_date_ending").isNull())
        .select("response_id", "report_position", "ticker", "api_function", reason)
        .distinct()
    )


def record_skips(store: Store, reports: DataFrame) -> int:
    """Insert the ``get_skipped_reports`` rows not yet recorded and return the number inserted."""
    recorded_count = skipped_table(store).insert_absent(get_skipped_reports(reports))
    log.info("Skipped %d responses or reports", recorded_count)
    return recorded_count
