"""Predict the probability that a company reports a net loss in its next period."""

import logging
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import clip, positive
from ledgerloom.models.fitting import ModelResult, fit_logistic
from ledgerloom.operators.kpis import (
    company_history_window,
    earlier_periods_window,
    is_latest,
)
from ledgerloom.operators.statements import pivot_statement
from ledgerloom.schemas import PERIOD_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Clip net margins to this magnitude; more extreme values add no predictive power.
MARGIN_LIMIT = 0.2
# Fallback margin magnitude for a company that has never reported revenue.
ASSUMED_MARGIN = 0.05

_FEATURES = ["last_margin", "margin_before", "usual_margin", "loss_share"]
_SCORE_STEPS = 10_000


def loss_features(facts: DataFrame) -> DataFrame:
    """Build ``is_loss`` and lagged features for periods with net income after a company's first."""
    income = F.col("net_income")
    window = company_history_window()
    revenue = F.last(positive(F.col("total_revenue")), ignorenulls=True).over(window)
    margin = F.coalesce(income / revenue, F.signum(income) * ASSUMED_MARGIN)
    last_margin = F.lag("margin").over(window)
    return (
        pivot_statement(facts, ["total_revenue", "net_income"])
        .withColumns(
            {"margin": clip(margin, -MARGIN_LIMIT, MARGIN_LIMIT), "is_loss": income < 0}
        )
        .where(income.isNotNull())
        .select(
            *PERIOD_KEY,
            F.lag("is_loss").over(window).alias("previous_loss"),
            "is_loss",
            is_latest().alias("held_out"),
            last_margin.alias("last_margin"),
            F.coalesce(F.lag("margin", 2).over(window), last_margin).alias(
                "margin_before"
            ),
            F.avg("margin").over(earlier_periods_window()).alias("usual_margin"),
            F.avg(F.col("is_loss").cast("double"))
            .over(earlier_periods_window())
            .alias("loss_share"),
        )
        .where(F.col("previous_loss").isNotNull())
    )


def area_under_roc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Compute ROC AUC from a histogram of scores in [0, 1]. Tied pairs count as half."""
    bins = sorted(
        df.groupBy(F.floor(score * _SCORE_STEPS))
        .agg(F.count_if(label).alias("hits"), F.count_if(~label).alias("misses"))
        .collect()
    )
    negatives_below = accumulate((row.misses for row in bins), initial=0)
    concordant = sum(
        row.hits * (n + row.misses / 2) for row, n in zip(bins, negatives_below)
    )
    num_pairs = sum(row.hits for row in bins) * sum(row.misses for row in bins)
    return concordant / num_pairs if num_pairs else None


def score_loss_risk(facts: DataFrame) -> ModelResult:
    """Train a loss classifier on lagged margins and score each company's held-out latest period.

    The baselines repeat the previous outcome (AUC) or use a constant probability (squared error).
    """
    periods = materialize(loss_features(facts))
    model = fit_logistic(periods.where(~F.col("held_out")), _FEATURES, "is_loss")
    scores = periods.where("held_out").select(
        *PERIOD_KEY,
        "previous_loss",
        "is_loss",
        (1 / (1 + F.exp(-model.predict()))).alias("loss_probability"),
    )
    probability = F.col("loss_probability")
    is_loss = F.col("is_loss")
    squared_errors = scores.agg(
        F.avg((probability - is_loss.cast("double")) ** 2).alias("model_squared_error"),
        F.var_pop(is_loss.cast("double")).alias("baseline_squared_error"),
    ).first()
    metrics = {
        "model_auc": area_under_roc(scores, probability, is_loss),
        "baseline_auc": area_under_roc(
            scores, F.col("previous_loss").cast("double"), is_loss
        ),
        **squared_errors.asDict(),
    }
    log.info("Loss risk: %s from %s", metrics, model)
    return ModelResult(scores, metrics)


def loss_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the actual outcome and loss probability for each company's held-out latest period."""
    return score_loss_risk(read_table(spark, tables_dir, "financial_statements")).rows
