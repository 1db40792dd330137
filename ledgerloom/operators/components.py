"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The iteration count is logarithmic in path length, and the edge count never grows. Neighbours are
only aggregated, never collected into lists, so high-degree nodes need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import prepare_for_skew_join
from ledgerloom.sources.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node in their connected component.

    Both input and output are pairs of ``high`` and ``low`` with ``high > low``. In the output,
    ``low`` is a component's smallest node and every other member occurs once as ``high``.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return (
        edges.join(prepare_for_skew_join(min_neighbours), "low", "left")
        .select("high", F.coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(prepare_for_skew_join(min_neighbours), "high")
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("neighbour").alias("smallest"))
    )
    return degrees.where(
        (F.col("smallest") < F.col("node")) & (F.col("links") > 1)
    ).isEmpty()
