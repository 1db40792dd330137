"""Reconcile annual income statements with their four quarters as an independent check on both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import to_decimal
from ledgerloom.functions.bodies import ANNUAL_REPORTS_KEY
from ledgerloom.operators.facts import all_not_null
from ledgerloom.plans.reporting.quarters import (
    INCOME_MEASURES,
    get_latest_income_measures,
    get_latest_quarters,
    with_trailing_sums,
)
from ledgerloom.schemas import MEASURES
from ledgerloom.sources.tables import read_table

# Quarters are rounded separately, so their sum may differ from the annual value by this percentage.
TOLERANCE_PCT = 1


def reconcile_quarters(
    payloads: DataFrame, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Compare ``annual_value`` with ``quarters_sum`` per ticker, fiscal year end and metric.

    A year is compared if four consecutive quarters, from any responses, end on its last day. When
    the annual value is zero, ``gap_pct`` is null and ``agrees`` is true only if the sum is zero.
    Both sides are deduplicated to one row per ticker and date before the join.
    """
    trailing_sums = with_trailing_sums(get_latest_quarters(payloads)).select(
        "ticker", F.col("quarter_end").alias("fiscal_date_ending"), "trailing"
    )
    comparisons = [
        F.struct(
            F.lit(MEASURES[name]).alias("metric_name"),
            F.col(name).alias("annual_value"),
            F.col("trailing")[name].alias("quarters_sum"),
        )
        for name in INCOME_MEASURES
    ]
    annual = to_decimal(F.col("annual_value"))
    difference = F.col("quarters_sum") - annual
    abs_annual = F.abs(annual)
    return (
        get_latest_income_measures(payloads, ANNUAL_REPORTS_KEY)
        .join(trailing_sums, ["ticker", "fiscal_date_ending"])
        .select("ticker", "fiscal_date_ending", F.inline(F.array(*comparisons)))
        .where(all_not_null("annual_value", "quarters_sum"))
        .withColumn(
            "gap_pct",
            F.try_divide(difference.cast("double"), abs_annual.cast("double")) * 100,
        )
        .withColumn("agrees", F.abs(difference) * 100 <= abs_annual * tolerance_pct)
    )


def quarterly_annual_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile annual revenue and profits with the quarterly sums in the landed responses."""
    return reconcile_quarters(read_table(spark, tables_dir, "payloads"))
