"""Helpers for fitting small models: stratified sampling, and L-BFGS for smooth convex losses."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.steps import saved

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def stratified_sample(df: DataFrame, stratum_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows per stratum by hash. Strata must be few and non-null.

    Rows are prefiltered by hash, so only a small multiple of the limit is ever sorted.
    """
    distinct_df = saved(df.distinct())
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
    fractions = [
        F.when(F.col(stratum_col) == value, (2 * limit + 64) / count)
        for value, count in distinct_df.groupBy(stratum_col).count().collect()
    ]
    return (
        distinct_df.where(row_hash < F.coalesce(*fractions, F.lit(0.0)))
        .withColumn(
            "_drawn",
            F.row_number().over(Window.partitionBy(stratum_col).orderBy(row_hash)),
        )
        .where(F.col("_drawn") <= limit)
        .drop("_drawn")
    )


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


def minimise(loss_fn: Loss, num_weights: int, tolerance: float = 1e-5) -> np.ndarray:
    """Run L-BFGS to convergence and return the weights. ``loss_fn`` returns (loss, gradient)."""
    weights = np.zeros(num_weights)
    history = deque(maxlen=8)
    loss, gradient = loss_fn(weights)
    while gradient.any():
        direction = _descent_direction(gradient, history)
        while (trial := loss_fn(weights + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        weights, (loss, gradient) = weights + direction, trial
        if improvement <= tolerance * max(loss, 1):
            break
        history.append((direction, grad_diff))
    return weights


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
