"""Cluster companies into peer groups by margins and liquidity, since no sector data is stored.

Spark ML's k-means samples its initial centres per partition, so its results depend on file layout.
This implementation initializes from a coarse histogram and sums only integers, which makes the
clusters deterministic regardless of partitioning.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import exact_sum
from ledgerloom.operators.kpis import is_latest
from ledgerloom.operators.ordering import OrderedGroups
from ledgerloom.operators.statements import pivot_reported
from ledgerloom.schemas import PERIOD_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)

CLUSTERS = 8
# Bins per feature in the histogram used to initialize the centres.
GRID_STEPS = 10
SEED_TRIALS = 12
# Convergence threshold on centre movement, with features scaled to [0, 1].
TOLERANCE = 3e-3

# Numerator and denominator of each feature.
FEATURES = {
    "gross_margin": ("gross_profit", "total_revenue"),
    "operating_margin": ("operating_income", "total_revenue"),
    "net_margin": ("net_income", "total_revenue"),
    "current_ratio": ("total_current_assets", "total_current_liabilities"),
}


@dataclass(frozen=True)
class Clustering:
    """Each company's ``cluster_id``, plus cluster sizes and centres in scaled feature space."""

    members: DataFrame
    sizes: list[int]
    centres: np.ndarray


def ranked_features(facts: DataFrame) -> DataFrame:
    """Return each company's latest complete period with its zero-based rank on each feature."""
    ratios = [
        (F.col(num) / F.col(denom)).alias(name)
        for name, (num, denom) in FEATURES.items()
    ]
    latest = materialize(
        pivot_reported(facts)
        .dropna()
        .where(F.least("total_revenue", "total_current_liabilities") > 0)
        .withColumn("is_latest", is_latest())
        .where("is_latest")
        .unpivot(PERIOD_KEY, ratios, "feature", "value")
    )
    rank_cols = [
        F.max(F.when(F.col("feature") == name, F.col("rank") - 1)).alias(name)
        for name in FEATURES
    ]
    ranked = OrderedGroups.of(latest, ["feature"], ["value"]).ranked("rank")
    return ranked.groupBy(*PERIOD_KEY).agg(*rank_cols)


def cluster_companies(facts: DataFrame, num_clusters: int = CLUSTERS) -> Clustering:
    """Cluster companies with k-means on the percentile ranks of their features.

    Each iteration assigns all companies and recomputes the centres in one Spark aggregation. The
    loop runs until convergence, which is guaranteed as the total squared distance keeps decreasing.
    """
    points = materialize(ranked_features(facts))
    num_points = points.count()
    if num_points == 0:
        empty_members = points.select(*PERIOD_KEY, F.lit(0).alias("cluster_id"))
        return Clustering(empty_members, [], np.empty((0, len(FEATURES))))
    cell = F.struct(
        *[F.floor(F.col(name) * GRID_STEPS / num_points) for name in FEATURES]
    )
    new_centres = _seed_centres(*_group_means(points, cell, num_points), num_clusters)
    while True:
        centres = new_centres
        distance, cluster = _nearest_centre(centres, num_points)
        sizes, means = _group_means(points, cluster, num_points)
        new_centres = means
        if len(means) < num_clusters:
            new_centres = np.vstack(
                [means, *_farthest_point(points, distance, num_points)]
            )
        if (
            new_centres.shape == centres.shape
            and np.abs(new_centres - centres).max() < TOLERANCE
        ):
            break
    for cluster_id, (size, centre) in enumerate(zip(sizes, means.tolist())):
        log.info(
            "Cluster %d: %d companies at %s",
            cluster_id,
            size,
            dict(zip(FEATURES, centre)),
        )
    members = points.select(*PERIOD_KEY, cluster.alias("cluster_id"))
    return Clustering(members, sizes.tolist(), means)


def _group_means(
    points: DataFrame, key: Column, num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's size and scaled mean in key order. Key cardinality must be bounded."""
    sums = [exact_sum(F.col(name)) for name in FEATURES]
    rows = sorted(points.groupBy(key).agg(F.count("*"), *sums).collect())
    sizes = np.array([row[1] for row in rows])
    return (
        sizes,
        np.array([row[2:] for row in rows], dtype=float) / sizes[:, None] / num_points,
    )


def _nearest_centre(centres: np.ndarray, num_points: int) -> tuple[Column, Column]:
    """Return columns for the squared distance to the nearest centre and that centre's index."""
    distances = [
        sum(
            (F.col(name) / num_points - value) ** 2
            for name, value in zip(FEATURES, centre)
        )
        for centre in centres.tolist()
    ]
    min_distance = F.array_min(F.array(*distances))
    return min_distance, (F.array_position(F.array(*distances), min_distance) - 1).cast(
        "int"
    )


def _farthest_point(
    points: DataFrame, distance: Column, num_points: int
) -> list[np.ndarray]:
    """Return the farthest point to reseed an empty cluster, or [] if all points lie on a centre."""
    candidates = points.where(distance > (0.5 / num_points) ** 2)
    farthest = candidates.orderBy(distance.desc(), *FEATURES).select(*FEATURES).take(1)
    return [np.array(point) / num_points for point in farthest]


def _seed_centres(
    weights: np.ndarray, cells: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Pick initial centres from the best of several k-means++ runs on weighted histogram cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres) ** 2).sum(axis=2)

    def run_trial() -> np.ndarray:
        centres = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centres) < min(num_clusters, len(cells)):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        labels = None
        while not np.array_equal(
            labels, new_labels := squared_distances(centres).argmin(axis=1)
        ):
            labels = new_labels
            for label in np.unique(labels):
                mask = labels == label
                centres[label] = np.average(cells[mask], axis=0, weights=weights[mask])
        return centres

    trials = (run_trial() for _ in range(SEED_TRIALS))
    return min(
        trials, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def peer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each company a peer group based on its latest period with all six measures."""
    return cluster_companies(
        read_table(spark, tables_dir, "financial_statements")
    ).members
