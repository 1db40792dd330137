"""Audits of staged batches before they are loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import sum_if
from ledgerloom.operators.facts import filter_valid_dates, with_parsed_date
from ledgerloom.operators.joins import flag_orphans
from ledgerloom.schemas import FACT_KEY, PERIOD_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_tables


def find_constraint_violations(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the batches that contain invalid dates, unknown companies or duplicate fact keys."""
    has_date = F.col("fiscal_date_ending").isNotNull()
    company_counts = (
        with_parsed_date(staged)
        .groupBy("batch_id", *FACT_KEY)
        .agg(
            F.count("*").alias("rows"),
            (F.min("metric_value") != F.max("metric_value")).alias("conflicting"),
        )
        .groupBy("batch_id", "company_id")
        .agg(
            F.sum("rows").alias("staged"),
            sum_if(~has_date, "rows").alias("bad_dates"),
            F.count_if(has_date & (F.col("rows") > 1)).alias("repeated_keys"),
            F.count_if(has_date & F.col("conflicting")).alias("conflicting_keys"),
        )
    )
    count_cols = ["staged", "bad_dates", "orphans", "repeated_keys", "conflicting_keys"]
    return (
        flag_orphans(company_counts, companies)
        .withColumn("orphans", F.when(F.col("is_orphan"), F.col("staged")).otherwise(0))
        .groupBy("batch_id")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .where(F.greatest("bad_dates", "orphans", "repeated_keys") > 0)
    )


def find_rename_candidates(
    staged: DataFrame, facts: DataFrame, expected_fields: DataFrame
) -> DataFrame:
    """Return the expected names that each unknown metric name may replace, with support counts.

    A period supports a rename if the unknown metric's value equals the value stored under the
    expected name, and its batch lacks that name. Zeros are excluded because they match by chance.
    Fan-out in the join on values is bounded by the few expected metrics of each statement.
    """
    metric_key = ["statement_type", "metric_name"]
    valid_rows = filter_valid_dates(staged)
    unknown_facts = (
        valid_rows.where(F.col("metric_value") != 0)
        .join(expected_fields, metric_key, "left_anti")
        .withColumnRenamed("metric_name", "new_name")
    )
    known_facts = facts.join(expected_fields, metric_key, "left_semi")
    matches = materialize(
        unknown_facts.join(known_facts, [*PERIOD_KEY, "statement_type", "metric_value"])
        .select("batch_id", *FACT_KEY, "new_name")
        .distinct()
    )
    join_keys = ["batch_id", "fiscal_date_ending", "metric_name"]
    staged_keys = valid_rows.join(
        matches.select(join_keys), join_keys, "left_semi"
    ).select(join_keys)
    candidates = (
        matches.join(staged_keys.distinct(), join_keys, "left_anti")
        .groupBy("statement_type", "new_name", F.col("metric_name").alias("old_name"))
        .agg(F.count_distinct(*PERIOD_KEY).alias("support"))
    )
    rank_window = Window.partitionBy("statement_type", "new_name").orderBy(
        F.desc("support"), "old_name"
    )
    return candidates.withColumn("is_best", F.row_number().over(rank_window) == 1)


def staging_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return staged batches that violate database constraints, which plain files don't enforce."""
    return find_constraint_violations(
        *read_tables(spark, tables_dir, "staged_facts", "companies")
    )


def renamed_metric_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the known metric that each unknown staged metric name most likely replaces."""
    table_names = ("staged_facts", "financial_statements", "expected_fields")
    return find_rename_candidates(*read_tables(spark, tables_dir, *table_names))
