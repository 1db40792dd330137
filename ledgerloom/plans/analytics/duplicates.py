"""Entity resolution for tickers of the same business, such as share classes and ticker changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.components import component_roots
from ledgerloom.operators.facts import all_not_null
from ledgerloom.operators.joins import filter_by_companies, prepare_for_skew_join
from ledgerloom.operators.statements import pivot_statement
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_tables

_MATCH_MEASURES = ["total_revenue", "operating_income", "net_income"]


def build_duplicate_edges(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Build edges from companies with identical figures for a date to the lowest id among them.

    This needs one edge per duplicate, whereas pairwise edges would grow quadratically.
    """
    match_keys = ["fiscal_date_ending", *_MATCH_MEASURES]
    complete_statements = pivot_statement(facts, _MATCH_MEASURES).where(
        all_not_null(*_MATCH_MEASURES) & (F.col("total_revenue") > 0)
    )
    statements = materialize(filter_by_companies(complete_statements, companies))
    duplicate_groups = (
        statements.groupBy(*match_keys)
        .agg(F.min("company_id").alias("low"), F.count("*").alias("companies"))
        .where(F.col("companies") > 1)
    )
    return (
        statements.join(prepare_for_skew_join(duplicate_groups), match_keys)
        .select(F.col("company_id").alias("high"), "low")
        .where(F.col("high") > F.col("low"))
    )


def group_companies(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Label each company with the lowest id and the size of its connected component."""
    roots = component_roots(build_duplicate_edges(facts, companies)).toDF(
        "company_id", "group_id"
    )
    group_sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    return (
        companies.select(F.col("id").alias("company_id"), "ticker")
        .join(roots, "company_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "company_id"))
        .join(prepare_for_skew_join(group_sizes), "group_id", "left")
        .fillna({"group_size": 1})
        .select("company_id", "ticker", "group_id", "group_size")
    )


def duplicate_company_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the groups of tickers that should be counted once in market totals."""
    return group_companies(
        *read_tables(spark, tables_dir, "financial_statements", "companies")
    )
