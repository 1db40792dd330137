"""Impute the current ratio for periods whose balance sheet doesn't provide a valid one."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import clip, positive
from ledgerloom.models.fitting import ModelResult, fit_linear, median_log_error
from ledgerloom.operators.kpis import (
    earlier_periods_window,
    later_periods_window,
    ratios,
)
from ledgerloom.operators.statements import filter_valid_facts, measure_value
from ledgerloom.schemas import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    MARGINS,
    MEASURES,
    PERIOD_KEY,
)
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

_BALANCE_MEASURES = ("total_current_assets", "total_current_liabilities")


def ratio_features(facts: DataFrame) -> DataFrame:
    """Compute each period's ``actual_ratio``, margins and log ratios from its company's history."""

    def aggregate_measure(measure: str) -> Column:
        statement = BALANCE_SHEET if measure in _BALANCE_MEASURES else INCOME_STATEMENT
        return F.max(
            F.when(F.col("statement_type") == statement, measure_value(measure))
        ).alias(measure)

    log_ratio = F.col("log_ratio")
    earlier = earlier_periods_window()
    later = later_periods_window()
    history_sum = F.zeroifnull(F.sum(log_ratio).over(earlier)) + F.zeroifnull(
        F.sum(log_ratio).over(later)
    )
    history_count = F.count(log_ratio).over(earlier) + F.count(log_ratio).over(later)
    return (
        filter_valid_facts(facts, [*PERIOD_KEY, "statement_type"])
        .groupBy(*PERIOD_KEY)
        .agg(*map(aggregate_measure, MEASURES))
        .withColumns(ratios(positive))
        .select(
            *PERIOD_KEY,
            *MARGINS,
            positive(F.col("current_ratio")).alias("actual_ratio"),
        )
        .withColumn("log_ratio", F.log("actual_ratio"))
        .withColumns(
            {
                "before": F.last(log_ratio, ignorenulls=True).over(earlier),
                "after": F.last(log_ratio, ignorenulls=True).over(later),
                "usual": F.try_divide(history_sum, history_count),
            }
        )
    )


def _features(use_history: Column) -> dict[str, Column]:
    """Build features from the company's other ratios if ``use_history``, otherwise from margins."""
    history_features = {
        "ratio_before": F.coalesce("before", "after"),
        "ratio_after": F.coalesce("after", "before"),
        "usual_ratio": F.col("usual"),
        "has_history": F.lit(1.0),
    }
    margin_features = {
        **{f"own_{name}": clip(F.col(name) / 100, -1.0, 1.0) for name in MARGINS},
        **{f"has_{name}": F.isnotnull(name).cast("double") for name in MARGINS},
    }
    return {
        name: F.coalesce(F.when(condition, value), F.lit(0.0))
        for condition, cols in [
            (use_history, history_features),
            (~use_history, margin_features),
        ]
        for name, value in cols.items()
    }


def estimate_current_ratio(facts: DataFrame) -> ModelResult:
    """Estimate each period's current ratio without using its own balance sheet.

    Each known ratio yields two training rows, with and without its company's history, so the same
    model also handles companies with no history. The baseline always predicts the median ratio.
    """
    periods = materialize(ratio_features(facts))
    has_history = F.col("usual").isNotNull()
    features = _features(has_history & F.col("history_shown"))
    training = (
        periods.where(F.col("log_ratio").isNotNull())
        .withColumn("history_shown", F.explode(F.lit([True, False])))
        .withColumns(features)
    )
    model = fit_linear(training, list(features), "log_ratio")
    estimate = F.exp(clip(model.predict(), -50.0, 50.0)).alias("estimated_ratio")
    actual = F.col("actual_ratio")
    estimates = periods.withColumns(_features(has_history)).select(
        *PERIOD_KEY, actual, estimate
    )
    (median,) = periods.agg(F.percentile_approx(actual, 0.5)).first()
    metrics = estimates.agg(
        median_log_error(F.col("estimated_ratio"), actual).alias("model_error"),
        median_log_error(F.lit(median), actual).alias("baseline_error"),
    ).first()
    log.info("Current ratio: %s from %s", metrics, model)
    return ModelResult(estimates, metrics.asDict())


def impute_current_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each period's estimated current ratio, along with the reported ratio if valid."""
    return estimate_current_ratio(
        read_table(spark, tables_dir, "financial_statements")
    ).rows
