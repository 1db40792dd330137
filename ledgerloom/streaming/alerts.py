"""Deduplicated alerts, raised once even if the same data is fetched or staged repeatedly.

New alerts are deduplicated against the alert table itself. This needs no streaming state, never
expires, and makes batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.bodies import report_integer
from ledgerloom.functions.rules import broken_rules, business_rules
from ledgerloom.operators.facts import filter_valid_dates, all_not_null
from ledgerloom.operators.responses import extract_valid_reports
from ledgerloom.schemas import FACT_KEY, FACT_KEY_SCHEMA, INCOME_STATEMENT, MEASURES
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runner import replay, start_job

_VIOLATION_KEY = ["ticker", "fiscal_date_ending", "rule_name"]
_BAD_DATA_SCHEMA = (
    "ticker STRING, fiscal_date_ending DATE, rule_name STRING, response_id BIGINT, "
    "total_revenue BIGINT, gross_profit BIGINT, content STRING"
)
_RESTATEMENT_SCHEMA = f"{FACT_KEY_SCHEMA}, staged_value BIGINT, stored_value BIGINT"


def bad_data_table(store: Store) -> Table:
    """Return the table of first violations per income statement and rule, with the report JSON."""
    return store.table("bad_data_alerts", _BAD_DATA_SCHEMA, _VIOLATION_KEY)


def find_rule_violations(payloads: DataFrame) -> DataFrame:
    """Return one row per dated income statement report and business rule that it violates."""
    measure_columns = {
        name: report_integer(F.col("report"), MEASURES[name])
        for name in ("total_revenue", "gross_profit")
    }
    rules = business_rules(F.col("total_revenue"), F.col("gross_profit"))
    return (
        extract_valid_reports(payloads.where(F.col("api_function") == INCOME_STATEMENT))
        .where(all_not_null("fiscal_date_ending"))
        .withColumns(measure_columns)
        .withColumn("rule_name", F.explode(broken_rules(rules)))
        .withColumn("content", F.to_json("report"))
        .select(
            *_VIOLATION_KEY,
            "response_id",
            "report_position",
            *measure_columns,
            "content",
        )
    )


def start_bad_data_alerts(
    store: Store, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends an alert when an income statement first violates a rule."""
    details = F.struct(
        "response_id", "report_position", "total_revenue", "gross_profit", "content"
    )

    def write_alerts(batch_df: DataFrame) -> None:
        first_violations_df = batch_df.groupBy(*_VIOLATION_KEY).agg(
            F.min(details).alias("first")
        )
        alerts_df = materialize(
            first_violations_df.select(*_VIOLATION_KEY, "first.*"), store.spark
        )
        bad_data_table(store).insert_absent(alerts_df)

    return start_job(
        store, "bad_data_alerts", find_rule_violations(payloads), write_alerts, interval
    )


def restatement_table(store: Store) -> Table:
    """Return the table of distinct staged values that differ from the stored value."""
    return store.table(
        "restatement_alerts", _RESTATEMENT_SCHEMA, [*FACT_KEY, "staged_value"]
    )


def start_restatement_alerts(
    store: Store, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that alerts once per staged value that differs from the fact's stored value."""
    staged_values_df = filter_valid_dates(staged).select(
        *FACT_KEY, F.col("metric_value").alias("staged_value")
    )

    def write_alerts(batch_df: DataFrame) -> None:
        matched_df = store.counterparts(
            materialize(batch_df, store.spark), carry=["staged_value"]
        )
        comparison_df = matched_df.withColumnRenamed("metric_value", "stored_value")
        # Deduplicate the few mismatches separately from the join, so that skewed keys can be split.
        mismatches_df = materialize(
            comparison_df.where(F.col("staged_value") != F.col("stored_value"))
        )
        restatement_table(store).insert_absent(mismatches_df.distinct())

    return start_job(
        store, "restatement_alerts", staged_values_df, write_alerts, interval
    )


def stream_bad_data_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all responses as a stream and return the resulting bad-data alerts."""
    store = create_scratch_store(spark)
    replay(
        store,
        start_bad_data_alerts,
        read_table(spark, tables_dir, "payloads"),
        "response_id",
    )
    return bad_data_table(store).read().drop("content")


def stream_restatement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all staged rows as a stream and return the resulting restatement alerts."""
    store = create_scratch_store(spark, tables_dir)
    replay(
        store,
        start_restatement_alerts,
        read_table(spark, tables_dir, "staged_facts"),
        "row_id",
    )
    return restatement_table(store).read()
