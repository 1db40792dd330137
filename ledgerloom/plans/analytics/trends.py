"""Per-company time series of financial metrics.

Every window partition has at most one row per date or month, which bounds its size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import change_pct, guard_zero, positive
from ledgerloom.operators.facts import filter_valid_dates, all_not_null
from ledgerloom.operators.joins import prepare_for_skew_join
from ledgerloom.operators.kpis import DAYS_PER_YEAR, company_history_window, ratios
from ledgerloom.operators.statements import is_measure, pivot_statement
from ledgerloom.schemas import (
    BALANCE_SHEET,
    FACT_KEY,
    INCOME_STATEMENT,
    PERIOD_KEY,
    STATEMENT_TYPES,
)
from ledgerloom.sources.tables import read_table

# The provider's metric name for total assets on the balance sheet.
TOTAL_ASSETS_METRIC = "bookAssets"

_MIN_SPAN_DAYS = 365


def compute_rolling_trends(facts: DataFrame, periods: int = 3) -> DataFrame:
    """Compute revenue CAGR and pooled operating margin over a rolling window.

    The window covers the last ``periods`` periods with positive revenue. Both metrics require a
    full window spanning at least a year. ``growth_streak`` counts consecutive revenue increases.
    """
    history_window = company_history_window()
    rolling_window = history_window.rowsBetween(1 - periods, Window.currentRow)
    revenue = F.col("total_revenue")
    series = (
        pivot_statement(facts, ["total_revenue", "operating_income"])
        .where(revenue > 0)
        .select(
            *PERIOD_KEY,
            F.row_number().over(history_window).alias("place"),
            F.coalesce(
                revenue > F.lag(revenue).over(history_window), F.lit(False)
            ).alias("rose"),
            (revenue / F.lag(revenue, periods - 1).over(history_window)).alias(
                "multiple"
            ),
            F.lag("fiscal_date_ending", periods - 1)
            .over(history_window)
            .alias("first_date"),
            F.sum(revenue.cast("double")).over(rolling_window).alias("revenue"),
            F.sum(F.zeroifnull("operating_income").cast("double"))
            .over(rolling_window)
            .alias("income"),
        )
    )
    span_days = F.datediff("fiscal_date_ending", "first_date")
    spans_year = span_days >= _MIN_SPAN_DAYS
    compound_growth = (F.pow("multiple", DAYS_PER_YEAR / span_days) - 1) * 100
    pooled_margin = F.col("income") / F.col("revenue") * 100
    streak_start = F.max(F.when(~F.col("rose"), F.col("place"))).over(history_window)
    return series.select(
        *PERIOD_KEY,
        F.when(spans_year, compound_growth).alias("revenue_cagr_pct"),
        F.when(spans_year, pooled_margin).alias("pooled_operating_margin_pct"),
        (F.col("place") - streak_start).alias("growth_streak"),
    )


def compute_common_size(facts: DataFrame) -> DataFrame:
    """Compute each fact's percentage of its base and its change from the last reported value.

    The base is total assets for balance sheet facts and revenue for all others.
    """
    statement_type = F.col("statement_type")
    value = F.col("metric_value")
    is_balance_sheet = statement_type == BALANCE_SHEET
    valid_facts = facts.where(
        all_not_null(*FACT_KEY, "metric_value") & statement_type.isin(*STATEMENT_TYPES)
    )
    is_assets = is_balance_sheet & (F.col("metric_name") == TOTAL_ASSETS_METRIC)
    is_revenue = (statement_type == INCOME_STATEMENT) & is_measure("total_revenue")
    bases = (
        valid_facts.where(is_assets | is_revenue)
        .groupBy(*PERIOD_KEY)
        .agg(
            F.max(F.when(is_assets, value)).alias("assets"),
            F.max(F.when(is_revenue, value)).alias("revenue"),
        )
    )
    base = F.when(is_balance_sheet, F.col("assets")).otherwise(F.col("revenue"))
    metric_window = Window.partitionBy("company_id", "statement_type", "metric_name")
    return (
        valid_facts.join(prepare_for_skew_join(bases), PERIOD_KEY, "left")
        .select(
            *FACT_KEY,
            value,
            (value / positive(base) * 100).alias("share_pct"),
            F.lag(value)
            .over(metric_window.orderBy("fiscal_date_ending"))
            .alias("previous_value"),
        )
        .withColumn("change_pct", change_pct(value, F.col("previous_value")))
    )


def _next_cutoff() -> Column:
    """Return the date of the first monthly run that includes a staged row."""
    return F.add_months(F.trunc(F.to_date("staged_at"), "month"), 1).alias("known_from")


def _get_updates_by_cutoff(staged: DataFrame) -> DataFrame:
    """Return each period's latest revenue and net income at every cutoff that updated either."""
    measures = ["total_revenue", "net_income"]
    version = F.struct("staged_at", "row_id", "metric_value")
    updates = (
        filter_valid_dates(
            staged.where(
                (F.col("statement_type") == INCOME_STATEMENT) & is_measure(*measures)
            )
        )
        .groupBy(*PERIOD_KEY, _next_cutoff())
        .agg(
            *[
                F.max(F.when(is_measure(m), version))["metric_value"].alias(m)
                for m in measures
            ]
        )
    )
    period_window = Window.partitionBy(*PERIOD_KEY).orderBy("known_from")
    forward_filled = updates.withColumns(
        {m: F.last(m, ignorenulls=True).over(period_window) for m in measures}
    )
    return forward_filled.where(F.col("total_revenue").isNotNull())


def compute_point_in_time_margins(staged: DataFrame) -> DataFrame:
    """Compute each company's latest revenue and net margin as of each monthly cutoff.

    A company's state is computed only at cutoffs with updates, then forward-filled until the next
    update. This avoids joining staged rows to cutoffs.
    """
    cutoffs = (
        staged.select(_next_cutoff())
        .distinct()
        .agg(F.collect_list("known_from"))
        .scalar()
    )
    state = F.struct("fiscal_date_ending", "known_from", "total_revenue", "net_income")
    company_window = Window.partitionBy("company_id").orderBy("known_from")
    states = (
        _get_updates_by_cutoff(staged)
        .groupBy("company_id", "known_from")
        .agg(F.max(state).alias("state"))
        .withColumn("state", F.max("state").over(company_window))
        .withColumn("known_until", F.lead("known_from").over(company_window))
        .withColumn("cutoffs", cutoffs)
    )

    def is_effective_at(cutoff: Column) -> Column:
        known_until = F.col("known_until")
        return (cutoff >= F.col("known_from")) & (
            known_until.isNull() | (cutoff < known_until)
        )

    return (
        states.withColumn("as_of", F.explode(F.filter("cutoffs", is_effective_at)))
        .select("as_of", "company_id", "state.*")
        .withColumn("net_margin_pct", ratios(guard_zero)["net_margin_pct"])
        .drop("known_from")
    )


def three_period_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each company's trends over rolling three-period windows."""
    return compute_rolling_trends(read_table(spark, tables_dir, "financial_statements"))


def common_size_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return common-size percentages and growth for every stored metric."""
    return compute_common_size(read_table(spark, tables_dir, "financial_statements"))


def point_in_time_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the margins each monthly run would have reported, excluding later restatements."""
    return compute_point_in_time_margins(read_table(spark, tables_dir, "staged_facts"))
