"""Market-wide company comparisons by fiscal year.

Each year holds a large fraction of all rows, so no year is sorted in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import growth_pct, positive, deterministic_sum
from ledgerloom.operators.joins import with_company
from ledgerloom.operators.kpis import (
    YEAR_DAYS,
    comparable_ratios,
    company_history_window,
    ratios,
)
from ledgerloom.operators.ordering import OrderedGroups
from ledgerloom.operators.statements import is_measure, pivot_mean, pivot_statement
from ledgerloom.schemas import MARGINS, PERIOD_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table, read_tables

# Minimum revenue for the mid and large size bands.
MID_REVENUE_THRESHOLD = 100_000_000
LARGE_REVENUE_THRESHOLD = 10_000_000_000


def rank_among_peers(facts: DataFrame) -> DataFrame:
    """Rank each period's ratios within the fiscal year, descending, and add the exact median."""
    peer_keys = ["kpi", "fiscal_year"]
    ratio_values = materialize(comparable_ratios(facts)).withColumn(
        "negated", -F.col("kpi_value")
    )
    peer_groups = OrderedGroups.of(ratio_values, peer_keys, ["negated"])
    # Safe to broadcast: only four rows per calendar year.
    medians = F.broadcast(peer_groups.medians("negated_median", "peers"))
    return (
        peer_groups.ranked("peer_rank")
        .join(medians, peer_keys)
        .withColumn("peer_median", 0.0 - F.col("negated_median"))
        .select(
            *PERIOD_KEY, *peer_keys, "kpi_value", "peers", "peer_rank", "peer_median"
        )
    )


def rank_revenue_growth(
    facts: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each fiscal year's ``top_n`` growth rates between positive revenues one year apart."""
    date = F.col("fiscal_date_ending")
    revenue = F.col("total_revenue")
    previous_revenue = F.col("previous_revenue")
    yoy_growth = (
        pivot_statement(facts, ["total_revenue"])
        .withColumn("previous_revenue", F.lag(revenue).over(company_history_window()))
        .withColumn("gap", F.datediff(date, F.lag(date).over(company_history_window())))
        .where(
            (revenue > 0) & (previous_revenue > 0) & F.col("gap").between(*YEAR_DAYS)
        )
        .withColumns(
            {
                "fiscal_year": F.year(date),
                "growth_pct": growth_pct(revenue, previous_revenue),
            }
        )
    )
    # Spark also applies the rank limit before the shuffle, so each task emits only its top rows.
    growth_window = Window.partitionBy("fiscal_year").orderBy(
        F.desc("growth_pct"), "ticker", date
    )
    return (
        with_company(yoy_growth, companies)
        .withColumn("growth_rank", F.row_number().over(growth_window))
        .where(F.col("growth_rank") <= top_n)
        .withColumnRenamed("total_revenue", "revenue")
        .select(
            "fiscal_year",
            "growth_rank",
            "ticker",
            date,
            "revenue",
            previous_revenue,
            "growth_pct",
        )
    )


def compute_weighted_margins(facts: DataFrame) -> DataFrame:
    """Compute revenue-weighted margins by year and size band, with subtotals and a grand total."""
    revenue = F.col("total_revenue")
    measures = ["total_revenue", "gross_profit", "operating_income", "net_income"]
    size_band = F.when(revenue < MID_REVENUE_THRESHOLD, "small").when(
        revenue < LARGE_REVENUE_THRESHOLD, "mid"
    )
    margins = ratios(positive)
    return (
        pivot_mean(facts.where(is_measure(*measures)))
        .where(revenue > 0)
        .withColumn("fiscal_year", F.year("fiscal_date_ending"))
        .withColumn("size_band", size_band.otherwise("large"))
        .cube("fiscal_year", "size_band")
        .agg(
            F.count("*").alias("periods"),
            F.count_distinct("company_id").alias("companies"),
            F.count_if(F.col("net_income") < 0).alias("loss_periods"),
            *[deterministic_sum(F.col(measure)).alias(measure) for measure in measures],
        )
        .fillna({"size_band": "all"})
        .withColumns({name: margins[name] for name in MARGINS})
        .drop(*measures[1:])
    )


def peer_kpi_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each company's margins and current ratio against all companies in the same year."""
    return rank_among_peers(read_table(spark, tables_dir, "financial_statements"))


def top_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten fastest-growing companies in each fiscal year."""
    return rank_revenue_growth(
        *read_tables(spark, tables_dir, "financial_statements", "companies")
    )


def market_kpi_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return market-wide margins by fiscal year and company size."""
    return compute_weighted_margins(
        read_table(spark, tables_dir, "financial_statements")
    )
