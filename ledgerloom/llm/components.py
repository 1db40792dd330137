"""Connected components for graphs that consist mostly of dense clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import rebatch_by_rows
from ledgerloom.llm.steps import saved
from ledgerloom.operators.components import component_roots


def group_roots(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Map each linked node ``high`` to ``low``, the smallest node in its connected component.

    Tasks first contract each bounded chunk of edges to one star per local component, so the
    distributed connected-components step shuffles far fewer edges and needs fewer iterations.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_rows(batches, links_per_task):
            yield _local_components(chunk["high"].to_numpy(), chunk["low"].to_numpy())

    edges = saved(edges.select("high", "low"))
    coalesced = edges.coalesce(edges.count() // links_per_task + 1)
    return component_roots(coalesced.mapInArrow(contract, "high BIGINT, low BIGINT"))


def _local_components(high: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node to its component's smallest node, by hooking and pointer jumping."""
    nodes, edges = np.unique(np.concatenate([high, low]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parent][is_non_root]}
    )
