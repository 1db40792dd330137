"""Pivot long-format facts to one row per company and period.

A metric can occur more than once in a period: net income is in both the income and the cash-flow
statement, and the two often differ. The CSV report averages the values and the database report
takes the maximum, so both rules are supported. All pivots aggregate before any join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import exact_mean
from ledgerloom.operators.facts import all_not_null
from ledgerloom.schemas import INCOME_STATEMENT, MEASURES, PERIOD_KEY


def measure_value(measure: str) -> Column:
    """Return a fact's value if it matches the given measure, otherwise null."""
    return F.when(F.col("metric_name") == MEASURES[measure], F.col("metric_value"))


def is_measure(*measures: str) -> Column:
    """Return whether a fact matches any of the given measures (all six by default)."""
    return F.col("metric_name").isin(
        [MEASURES[measure] for measure in measures or MEASURES]
    )


def filter_valid_facts(facts: DataFrame, keys: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """Keep the facts whose keys, metric name and value are all non-null."""
    return facts.where(all_not_null(*keys, "metric_name", "metric_value"))


def measure_means() -> list[Column]:
    """Return a mean aggregate for each of the six measures; missing measures yield null."""
    return [exact_mean(measure_value(measure)).alias(measure) for measure in MEASURES]


def non_negative_max(measure: str) -> Column:
    """Return an aggregate for a measure's maximum value, floored at zero."""
    return F.greatest(F.max(measure_value(measure)), F.lit(0))


def pivot_mean(facts: DataFrame, keys: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """Pivot to each measure's mean, or 0 if missing. Periods with only other metrics are all 0."""
    means = filter_valid_facts(facts, keys).groupBy(*keys).agg(*measure_means())
    return means.fillna(0.0, list(MEASURES))


def pivot_reported(facts: DataFrame) -> DataFrame:
    """Pivot to each measure's mean, or null if missing, for periods with at least one measure."""
    return (
        filter_valid_facts(facts)
        .where(is_measure())
        .groupBy(*PERIOD_KEY)
        .agg(*measure_means())
    )


def pivot_max(facts: DataFrame) -> DataFrame:
    """Pivot to each measure's maximum for periods with positive revenue. Losses are floored at 0."""
    return (
        facts.where(is_measure())
        .groupBy(*PERIOD_KEY)
        .agg(*[non_negative_max(measure).alias(measure) for measure in MEASURES])
        .where(F.col("total_revenue") > 0)
    )


def pivot_statement(
    facts: DataFrame, measures: Sequence[str], statement_type: str = INCOME_STATEMENT
) -> DataFrame:
    """Pivot one statement type's ``measures``, null if missing, for periods with at least one."""
    return (
        filter_valid_facts(facts)
        .where((F.col("statement_type") == statement_type) & is_measure(*measures))
        .groupBy(*PERIOD_KEY)
        .agg(*[F.max(measure_value(measure)).alias(measure) for measure in measures])
    )
