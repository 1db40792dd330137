"""Approximate aggregations using fixed-size, mergeable sketches, each built in a single pass."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.kpis import comparable_ratios
from ledgerloom.sources.store import Store, Table, create_scratch_store
from ledgerloom.sources.tables import read_table

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The rank error of a quantile is roughly the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# A frequent-items sketch that tracks k items has an error of at most 3.5 / k of the row count.
_ERROR_FACTOR = 3.5
_TASKS_PER_MERGE = 1_000

_METRIC_KEY = ["statement_type", "metric_name"]
_MONTHLY_SKETCHES_SCHEMA = "statement_type STRING, metric_name STRING, staged_month STRING, staged BIGINT, sketch BINARY"


def estimate_ratio_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the value count and five approximate quantiles per ratio and fiscal year."""
    quantiles = F.percentile_approx(
        "kpi_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        comparable_ratios(facts)
        .groupBy("fiscal_year", "kpi")
        .agg(
            F.count("*").alias("periods"),
            *[quantiles[i].alias(q) for i, q in enumerate(QUANTILES)],
        )
    )


def sketch_table(store: Store) -> Table:
    """Return the table that stores one sketch of reporting companies per metric and month."""
    return store.table(
        "company_sketches", _MONTHLY_SKETCHES_SCHEMA, [*_METRIC_KEY, "staged_month"]
    )


def build_monthly_sketches(staged_facts: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of company ids per metric and staging month."""
    return (
        staged_facts.groupBy(
            *_METRIC_KEY, F.trunc(F.to_date("staged_at"), "month").alias("staged_month")
        )
        .agg(
            F.count("*").alias("staged"),
            F.hll_sketch_agg("company_id", REGISTER_BITS).alias("sketch"),
        )
        .withColumn("staged_month", F.date_format("staged_month", "yyyy-MM"))
    )


def estimate_distinct_companies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies per monthly sketch, and for 'all' months by merging sketches."""
    merged = sketches.groupBy(*_METRIC_KEY, F.lit("all").alias("staged_month")).agg(
        F.sum("staged").alias("staged"), F.hll_union_agg("sketch").alias("sketch")
    )
    all_sketches = sketches.unionByName(merged)
    return all_sketches.withColumn("companies", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def find_heavy_hitters(staged_facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all companies with at least ``min_share`` of the rows, and none with under half that.

    Each task builds a frequent-items sketch whose error is guaranteed to stay below
    ``min_share / 8`` regardless of row order. The sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(_ERROR_FACTOR * 8 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = staged_facts.groupBy(
        F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    ).agg(
        F.expr(f"approx_top_k_accumulate(company_id, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Spark can't merge zero sketches. With a grouping key, empty input has no group to merge.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    frequent_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        frequent_items.alias("company_id", "estimated_rows"), "total_rows"
    ).where(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))


def approx_kpi_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate yearly benchmark quantiles for the margins and the current ratio."""
    return estimate_ratio_quantiles(
        read_table(spark, tables_dir, "financial_statements")
    )


def approx_reporting_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many companies report each metric, monthly and overall, from stored sketches."""
    table = sketch_table(create_scratch_store(spark))
    table.upsert(build_monthly_sketches(read_table(spark, tables_dir, "staged_facts")))
    return estimate_distinct_companies(table.read())


def approx_heavy_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find companies staged often enough to drain the API quota and skew the load."""
    return find_heavy_hitters(read_table(spark, tables_dir, "staged_facts"))
