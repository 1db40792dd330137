"""Classification and per-ticker history of landed API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import OrderedGroups, previous, running_count
from ledgerloom.operators.responses import (
    apply_retry_rule,
    classify_payloads,
    deduplicate_responses,
    loadable,
    filter_statement_payloads,
)
from ledgerloom.schemas import PAYLOADS_SCHEMA, REQUEST_KEY
from ledgerloom.sources.landing import read_landing, write_landing
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table

_STATEMENT_KEY = ["ticker", "api_function"]
_ARRIVAL_ORDER = ["fetched_at", "response_id"]


def _group_response_history(responses: DataFrame) -> OrderedGroups:
    """Group responses by ticker and statement in arrival order. Tickers may be heavily skewed."""
    return OrderedGroups.of(materialize(responses), _STATEMENT_KEY, _ARRIVAL_ORDER)


def collapse_unchanged_responses(payloads: DataFrame) -> DataFrame:
    """Collapse consecutive loadable responses with the same body into one row with the first id.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    loadable_payloads = filter_statement_payloads(payloads).where(loadable())
    return (
        _group_response_history(
            deduplicate_responses(
                loadable_payloads, *_STATEMENT_KEY, "fetched_at", digest
            )
        )
        .with_columns(previous_digest=previous("digest"))
        .with_columns(
            sequence=running_count(~F.equal_null("digest", "previous_digest"))
        )
        .rows.groupBy(*_STATEMENT_KEY, "sequence")
        .agg(
            F.min(F.struct(*_ARRIVAL_ORDER))["response_id"].alias("response_id"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("responses"),
        )
        .select("response_id", "last_fetched_at", "responses")
    )


def response_archive(store: Store) -> Table:
    """Return the table of each unchanged sequence's first response, last fetch time and length."""
    schema = f"{PAYLOADS_SCHEMA}, last_fetched_at TIMESTAMP_NTZ, responses BIGINT"
    return store.table("response_archive", schema)


@scratch_scope()
def archive_changed_responses(store: Store, payloads: DataFrame) -> int:
    """Rebuild the archive from the landed responses and return the number archived."""
    responses = filter_statement_payloads(payloads).dropDuplicates(["response_id"])
    first_responses = responses.join(
        collapse_unchanged_responses(payloads), "response_id"
    )
    return response_archive(store).replace(first_responses)


def find_failure_streaks(payloads: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of at least ``min_failures`` unloadable responses, with any recovery time."""
    is_success = F.col("loadable")
    history = _group_response_history(
        deduplicate_responses(
            filter_statement_payloads(payloads),
            *_STATEMENT_KEY,
            "fetched_at",
            loadable(),
        )
    ).with_columns(successes=running_count(is_success))
    # Count only earlier successes so that a streak is grouped with the success that ends it.
    streak_id = (F.col("successes") - is_success.cast("int")).alias("streak")
    first_response = F.min(F.struct(*_ARRIVAL_ORDER))
    return (
        history.rows.groupBy(*_STATEMENT_KEY, streak_id)
        .agg(
            first_response["response_id"].alias("first_response_id"),
            first_response["fetched_at"].alias("first_failed_at"),
            F.max(F.when(~is_success, F.col("fetched_at"))).alias("last_failed_at"),
            F.count_if(~is_success).alias("failures"),
            F.max(F.when(is_success, F.col("fetched_at"))).alias("recovered_at"),
        )
        .where(F.col("failures") >= min_failures)
        .drop("streak")
    )


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each statement response in the landed JSON as loadable, throttled or malformed."""
    landing = write_landing(read_table(spark, tables_dir, "payloads"))
    return classify_payloads(read_landing(spark, landing))


def resolve_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's resolution and selected response, if any, under the one-retry rule."""
    resolved = apply_retry_rule(read_table(spark, tables_dir, "payloads"), [loadable()])
    return resolved.fillna({"loadable": False}).select(
        *REQUEST_KEY, "resolution", "response_id", "loadable"
    )


def changed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and return the loadable responses whose body differs from the previous one."""
    store = create_scratch_store(spark)
    archive_changed_responses(store, read_table(spark, tables_dir, "payloads"))
    archived = (
        response_archive(store)
        .read()
        .withColumnRenamed("fetched_at", "first_fetched_at")
    )
    return archived.select(
        "response_id",
        *_STATEMENT_KEY,
        "first_fetched_at",
        "last_fetched_at",
        "responses",
    )


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return failure streaks per ticker and statement, with the recovery time if any."""
    return find_failure_streaks(read_table(spark, tables_dir, "payloads"))
