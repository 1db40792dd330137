"""Yearly outlier limits for net margin, computed by sigma clipping."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import positive
from ledgerloom.operators.kpis import ratios
from ledgerloom.operators.statements import pivot_statement
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.tables import read_table, create_small_dataframe

# Keep values that lie on a limit, even if floating-point error puts them slightly outside.
_TOLERANCE_FACTOR = 1 + 1e-12

_RANGES_SCHEMA = "fiscal_year INT, low DOUBLE, high DOUBLE"
_LIMITS_SCHEMA = (
    "fiscal_year INT, periods BIGINT, outliers BIGINT, rounds INT, "
    "mean_pct DOUBLE, lower_pct DOUBLE, upper_pct DOUBLE"
)


@dataclass
class _ClippingState:
    """Clipping state for one year. Outliers are never restored, so the inliers form one range."""

    periods: int
    passes: int = 0
    low: float = -math.inf
    high: float = math.inf


def compute_yearly_net_margins(facts: DataFrame) -> DataFrame:
    """Return ``fiscal_year`` and ``margin`` for income statements with revenue and net income."""
    return (
        pivot_statement(facts, ["total_revenue", "net_income"])
        .select(
            F.year("fiscal_date_ending").alias("fiscal_year"),
            ratios(positive)["net_margin_pct"].alias("margin"),
        )
        .dropna()
    )


def _collect_moments(margins: DataFrame) -> list[Row]:
    """Collect summary statistics: one row per calendar year, regardless of input size."""
    min_margin = F.min("margin")
    max_margin = F.max("margin")
    all_equal = min_margin == max_margin
    return (
        margins.groupBy("fiscal_year")
        .agg(
            F.count("*").alias("remaining"),
            F.when(all_equal, min_margin).otherwise(F.avg("margin")).alias("mean"),
            F.when(all_equal, 0.0).otherwise(F.stddev_pop("margin")).alias("deviation"),
            min_margin.alias("lowest"),
            max_margin.alias("highest"),
        )
        .collect()
    )


@scratch_scope()
def clip_margins(margins: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute yearly limits by sigma clipping at ``deviations`` sigmas until no outliers remain.

    Each iteration runs one aggregation over the years that have not yet converged.
    """
    spark = margins.sparkSession
    margins = materialize(margins)
    state_by_year: dict[int, _ClippingState] = {}
    limits = []
    moments = _collect_moments(margins)
    while moments:
        ranges = []
        for year, inlier_count, mean, stddev, min_margin, max_margin in moments:
            state = state_by_year.setdefault(year, _ClippingState(inlier_count))
            threshold = deviations * stddev
            low = mean - threshold * _TOLERANCE_FACTOR
            high = mean + threshold * _TOLERANCE_FACTOR
            if low <= min_margin and max_margin <= high:
                counts = (
                    year,
                    state.periods,
                    state.periods - inlier_count,
                    state.passes,
                )
                limits.append((*counts, mean, mean - threshold, mean + threshold))
            else:
                state.passes += 1
                state.low, state.high = max(state.low, low), min(state.high, high)
                ranges.append((year, state.low, state.high))
        active_margins = margins.join(
            F.broadcast(create_small_dataframe(spark, ranges, _RANGES_SCHEMA)),
            "fiscal_year",
        )
        moments = _collect_moments(
            active_margins.where(F.col("margin").between(F.col("low"), F.col("high")))
        )
    return create_small_dataframe(spark, limits, _LIMITS_SCHEMA)


def margin_outlier_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return yearly net margin limits that are robust to values reported in the wrong units."""
    return clip_margins(
        compute_yearly_net_margins(
            read_table(spark, tables_dir, "financial_statements")
        )
    )
