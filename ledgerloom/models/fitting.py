"""Linear models, fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit stable with collinear features or few training rows.
RIDGE = 1e-3
# Floating-point sums vary with partitioning. Round the coefficients to keep results reproducible.
_DIGITS = 6


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions, with evaluation metrics for the model and its baseline."""

    rows: DataFrame
    quality: Mapping[str, float | None]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. Without training rows it predicts 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def predict(self) -> Column:
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a least-squares regression in a single pass over the data."""
    return _fit(LinearRegression(regParam=RIDGE, solver="normal"), df, features, label)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression. The returned model predicts log-odds."""
    return _fit(
        LogisticRegression(regParam=RIDGE, family="binomial"), df, features, label
    )


def _fit(
    estimator: Estimator, df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    if df.isEmpty():
        return LinearModel()
    model = estimator.fit(
        df.select(
            array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
    )
    weights = (round(float(weight), _DIGITS) for weight in model.coefficients)
    return LinearModel(round(model.intercept, _DIGITS), dict(zip(features, weights)))


def median_log_error(estimate: Column, actual: Column) -> Column:
    """Return an aggregate for the approximate median of ``abs(ln(estimate / actual))``."""
    return F.percentile_approx(F.abs(F.log(estimate / actual)), 0.5)
