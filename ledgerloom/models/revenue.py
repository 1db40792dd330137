"""Forecast next year's revenue, using each company's latest period as the holdout set."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import clip
from ledgerloom.models.fitting import ModelResult, fit_linear, median_log_error
from ledgerloom.operators.kpis import (
    DAYS_PER_YEAR,
    company_history_window,
    earlier_periods_window,
    is_latest,
)
from ledgerloom.operators.statements import pivot_statement
from ledgerloom.schemas import PERIOD_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Outlier cutoff: revenue that more than doubles or halves in a year is usually a unit error.
MAX_LOG_GROWTH = 0.7
MIN_PERIODS = 3

_FEATURES = [
    "last_growth",
    "growth_before",
    "usual_growth",
    "no_growth_known",
    "gross_margin",
]


def growth_features(facts: DataFrame) -> DataFrame:
    """Compute annualized log ``growth`` and lagged features for periods with positive revenue."""
    revenue = F.col("total_revenue")
    date = F.col("fiscal_date_ending")

    def lag(value: Column | str, periods: int = 1) -> Column:
        return F.lag(value, periods).over(company_history_window())

    growth = F.log(revenue / F.col("previous_revenue")) / F.col("years")
    avg_growth = F.avg("growth").over(earlier_periods_window())
    margin = clip(F.col("gross_profit") / revenue, 0.0, 1.0)
    return (
        pivot_statement(facts, ["total_revenue", "gross_profit"])
        .where(revenue > 0)
        .withColumn("previous_revenue", lag(revenue))
        .withColumn("years", F.datediff(date, lag(date)) / DAYS_PER_YEAR)
        .withColumn("growth", F.when(F.abs(growth) <= MAX_LOG_GROWTH, growth))
        .withColumns(
            {
                "place": F.row_number().over(company_history_window()),
                "held_out": is_latest(),
                "last_growth": F.coalesce(lag("growth"), avg_growth, F.lit(0.0)),
                "growth_before": F.coalesce(lag("growth", 2), avg_growth, F.lit(0.0)),
                "usual_growth": F.coalesce(avg_growth, F.lit(0.0)),
                "no_growth_known": avg_growth.isNull().cast("double"),
                "gross_margin": F.coalesce(
                    F.avg(margin).over(earlier_periods_window()), F.lit(0.5)
                ),
            }
        )
    )


def forecast_revenue(facts: DataFrame) -> ModelResult:
    """Fit an autoregressive growth model and forecast each company's held-out latest period.

    The baseline predicts that revenue is unchanged from the previous period.
    """
    periods = materialize(growth_features(facts))
    training = periods.where(~F.col("held_out") & F.col("growth").isNotNull())
    model = fit_linear(training, _FEATURES, "growth")
    total_growth = clip(model.predict() * F.col("years"), -10.0, 10.0)
    previous = F.col("previous_revenue")
    actual = F.col("actual_revenue")
    forecasts = periods.where(
        F.col("held_out") & (F.col("place") >= MIN_PERIODS)
    ).select(
        *PERIOD_KEY,
        previous,
        F.col("total_revenue").alias("actual_revenue"),
        (previous * F.exp(total_growth)).alias("predicted_revenue"),
    )
    metrics = forecasts.agg(
        median_log_error(F.col("predicted_revenue"), actual).alias("model_error"),
        median_log_error(previous, actual).alias("baseline_error"),
    ).first()
    log.info("Revenue forecast: %s from %s", metrics, model)
    return ModelResult(forecasts, metrics.asDict())


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return actual and predicted revenue for each company's held-out latest period."""
    return forecast_revenue(read_table(spark, tables_dir, "financial_statements")).rows
