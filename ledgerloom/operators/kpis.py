"""The five KPIs: three margins, the current ratio and revenue growth."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import EPSILON, growth_pct, guard_zero, positive
from ledgerloom.functions.formatting import format_kpi, period_label
from ledgerloom.operators.statements import pivot_mean, pivot_reported
from ledgerloom.schemas import KPIS, PERIOD_KEY, RATIOS

# The minimum and maximum gap, in days, that counts as one fiscal year.
YEAR_DAYS = (350, 380)
DAYS_PER_YEAR = 365.25


def company_history_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by fiscal date.

    Pivoted data has one row per date, so partition size is bounded by the number of dates,
    regardless of how many facts the company has.
    """
    return Window.partitionBy("company_id").orderBy("fiscal_date_ending")


def earlier_periods_window() -> WindowSpec:
    """Return a window over a company's preceding periods, in ascending date order."""
    return company_history_window().rowsBetween(Window.unboundedPreceding, -1)


def later_periods_window() -> WindowSpec:
    """Return a window over a company's subsequent periods, in descending date order."""
    return earlier_periods_window().orderBy(F.desc("fiscal_date_ending"))


def is_latest() -> Column:
    """Return whether a period is the latest for its company."""
    return F.lead("fiscal_date_ending").over(company_history_window()).isNull()


def ratios(guard_divisor: Callable[[Column], Column]) -> dict[str, Column]:
    """Return the ratio expressions for a wide row; ``guard_divisor`` handles invalid divisors."""
    revenue = guard_divisor(F.col("total_revenue"))
    liabilities = guard_divisor(F.col("total_current_liabilities"))
    return {
        "gross_margin_pct": F.col("gross_profit") / revenue * 100,
        "operating_margin_pct": F.col("operating_income") / revenue * 100,
        "net_margin_pct": F.col("net_income") / revenue * 100,
        "current_ratio": F.col("total_current_assets") / liabilities,
    }


def with_kpis(
    wide_df: DataFrame,
    previous_revenue: Column | None = None,
    epsilon: float | None = EPSILON,
) -> DataFrame:
    """Add the five KPI columns to wide-format statements, leaving the measures unchanged.

    Zero divisors, and zero revenue on either side of the growth calculation, are replaced with
    ``epsilon``; with ``None``, a zero divisor yields null. Growth is relative to
    ``previous_revenue``, which defaults to the company's previous period regardless of the gap.
    """
    if previous_revenue is None:
        previous_revenue = F.lag("total_revenue").over(company_history_window())
    guard = partial(guard_zero, epsilon=epsilon)
    revenue = F.coalesce(guard(F.col("total_revenue")), "total_revenue")
    growth = growth_pct(revenue, guard(previous_revenue))
    return wide_df.withColumns({**ratios(guard), "revenue_yoy_growth_pct": growth})


def period_kpis(facts: DataFrame) -> DataFrame:
    """Compute the averaged measures and the KPIs for each ``company_id`` and date."""
    return with_kpis(pivot_mean(facts))


def stack_kpis(
    kpis: DataFrame, id_cols: Sequence[str], kpi_cols: Sequence[str] = KPIS
) -> DataFrame:
    """Unpivot the KPI columns into ``kpi`` and ``kpi_value``, keeping null values.

    Unlike ``unpivot``, ``stack`` lets the next step reuse the existing partitioning.
    """
    stack_args = [arg for name in kpi_cols for arg in (F.lit(name), F.col(name))]
    return kpis.select(
        *id_cols, F.stack(F.lit(len(kpi_cols)), *stack_args).alias("kpi", "kpi_value")
    )


def format_report(kpis: DataFrame) -> DataFrame:
    """Build the long-format report, with one formatted value per company, period and KPI."""
    label_cols = ["ticker", "company_name", "period_label"]
    labelled = kpis.withColumn(
        "period_label", period_label(F.col("fiscal_date_ending"))
    )
    formatted = format_kpi(F.col("kpi"), F.col("kpi_value")).alias("formatted")
    return stack_kpis(labelled, label_cols).select(*label_cols, "kpi", formatted)


def kpi_position() -> Column:
    """Return the 1-based position of a ``kpi`` in the report."""
    return F.coalesce(
        *[F.when(F.col("kpi") == kpi, position) for position, kpi in enumerate(KPIS, 1)]
    )


def pivot_by_period(report: DataFrame) -> DataFrame:
    """Pivot one company's long-format report to one row per KPI and one column per period."""
    grouped = report.groupBy("ticker", "company_name", "kpi")
    return (
        grouped.pivot("period_label")
        .agg(F.min("formatted"))
        .sort("company_name", kpi_position())
    )


def comparable_ratios(facts: DataFrame) -> DataFrame:
    """Return one row per period and ratio that has a reported numerator and a positive divisor.

    Cross-company comparisons use these ratios because imputed zeros would distort the results.
    """
    wide_df = pivot_reported(facts).withColumns(ratios(positive))
    return (
        stack_kpis(wide_df, PERIOD_KEY, RATIOS)
        .where(F.col("kpi_value").isNotNull())
        .withColumn("fiscal_year", F.year("fiscal_date_ending"))
    )
