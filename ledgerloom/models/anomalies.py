"""Anomaly scores that flag statements for review: unit errors, flipped signs, unexpected zeros.

All metrics are normalized to one scale: ``asinh(value / company size)``. It is linear near zero, so
a profit that turns into a small loss is not anomalous, and logarithmic for large values, so a
factor of 1,000 stands out at any size. For each metric, the model learns the typical level across
all companies and the typical period-over-period change.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.facts import all_not_null
from ledgerloom.operators.joins import prepare_for_skew_join
from ledgerloom.schemas import FACT_KEY, PERIOD_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

# Scores are in robust standard deviations. The threshold is high as financial data is heavy-tailed.
REVIEW_SCORE = 8.0
# Lower bound on spread; without it, any change in a constant metric would get an infinite score.
MIN_SPREAD = 0.05

# 90th percentiles of a standard normal variable and of its absolute value.
_NORMAL_P90 = 1.2816
_NORMAL_ABSOLUTE_P90 = 1.6449

_METRIC = ["statement_type", "metric_name"]


def fact_levels(facts: DataFrame) -> DataFrame:
    """Compute the normalized ``level`` and the ``step`` of each complete fact.

    ``step`` is the minimum distance to a level within two periods on either side. Using the
    minimum prevents an outlier from inflating its neighbours' scores.
    """
    complete_facts = facts.where(all_not_null(*FACT_KEY, "metric_value"))
    value = F.col("metric_value").cast("double")
    sizes = complete_facts.groupBy("company_id").agg(
        F.exp(F.avg(F.log(F.abs(value)))).alias("size")
    )
    window = Window.partitionBy("company_id", *_METRIC).orderBy("fiscal_date_ending")
    lag_cols = {
        f"nearby_{lag + 2}": F.lag(value, lag).over(window) for lag in (-2, -1, 1, 2)
    }

    def normalize(amount: Column) -> Column:
        # Spark's asinh returns -Infinity for large negative inputs, so apply the sign separately.
        return F.signum(amount) * F.asinh(
            F.abs(amount) / F.coalesce("size", F.lit(1.0))
        )

    step = F.least(
        *[F.abs(F.col("level") - normalize(F.col(name))) for name in lag_cols]
    )
    return (
        complete_facts.withColumns(lag_cols)
        .join(prepare_for_skew_join(sizes), "company_id")
        .withColumn("level", normalize(value))
        .withColumn("step", step.cast("float"))
        .select(*FACT_KEY, "metric_value", F.col("level").cast("float"), "step")
    )


def fit_metric_baselines(levels: DataFrame) -> DataFrame:
    """Estimate each metric's median level and the robust spread of its levels and steps."""
    deciles = F.percentile_approx("level", [0.1, 0.5, 0.9])
    level_spread = (deciles[2] - deciles[0]) / (2 * _NORMAL_P90)
    step_spread = F.percentile_approx("step", 0.9) / _NORMAL_ABSOLUTE_P90
    return levels.groupBy(*_METRIC).agg(
        deciles[1].alias("usual_level"),
        F.greatest(level_spread, F.lit(MIN_SPREAD)).alias("level_spread"),
        F.greatest(step_spread, F.lit(MIN_SPREAD)).alias("step_spread"),
    )


def score_periods(
    levels: DataFrame, baselines: DataFrame, threshold: float = REVIEW_SCORE
) -> DataFrame:
    """Score each period by its most anomalous fact, and report that fact and the reason."""
    peer_score = F.abs(F.col("level") - F.col("usual_level")) / F.col("level_spread")
    history_score = F.col("step") / F.col("step_spread")
    reason = F.when(history_score > peer_score, "unlike_own_history").otherwise(
        "unlike_peers"
    )
    scored = levels.join(baselines, _METRIC).withColumns(
        {"anomaly_score": F.greatest(peer_score, history_score), "reason": reason}
    )
    return (
        scored.groupBy(*PERIOD_KEY)
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.col("anomaly_score") >= threshold).alias("odd_facts"),
            F.max(F.struct("anomaly_score", "reason", *_METRIC, "metric_value")).alias(
                "oddest"
            ),
        )
        .withColumn("needs_review", F.col("odd_facts") > 0)
        .select(*PERIOD_KEY, "needs_review", "facts", "odd_facts", "oddest.*")
    )


def score_anomalies(facts: DataFrame, threshold: float = REVIEW_SCORE) -> DataFrame:
    """Fit per-metric baselines on the facts, then score the periods in the same data."""
    levels = materialize(fact_levels(facts))
    return score_periods(levels, materialize(fit_metric_baselines(levels)), threshold)


def statement_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stored period's anomaly score and the fact that produced it."""
    return score_anomalies(read_table(spark, tables_dir, "financial_statements"))
