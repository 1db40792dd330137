"""Cosine nearest-neighbour search, using one vantage-point tree per shard.

The trees follow Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General
Metric Spaces" (1993). The metric is the Euclidean distance between unit vectors, which decreases as
cosine similarity increases. The triangle inequality gives a lower bound on the distance from a
query to any vector in a subtree. The subtree is pruned if ``relaxation`` times that bound exceeds
the distance to the current k-th neighbour. Each result is therefore at most ``relaxation`` times as
far away as the true neighbour, and a factor of 1 gives an exact search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.steps import saved

# Tolerances that stop floating-point error from excluding candidates from exact scoring.
_COSINE_MARGIN = 1e-9
_DISTANCE_MARGIN = 1e-6

_INDEX_SCHEMA = (
    "dimensions INT, shard BIGINT, ids ARRAY<BIGINT>, vectors BINARY, nodes BINARY"
)
_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def build_index(
    vectors: DataFrame, shard_size: int = 8192, leaf_size: int = 128
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, as a DataFrame with one row per tree.

    Rows are hash-partitioned by id into shards of about ``shard_size``, so duplicate vectors are
    distributed evenly. Rows with a null id are dropped, as are vectors that are null, empty or all
    zeros, or that contain a null or non-finite value. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matrix = _to_scaled_matrix(shard["embedding"].combine_chunks())
        tree = _Tree.grow(shard["vec_id"].to_numpy(), matrix, leaf_size)
        return pa.table(
            {
                "dimensions": shard["dimensions"][:1],
                "shard": shard["part"][:1],
                "ids": [tree.ids],
                "vectors": [tree.vectors.tobytes()],
                "nodes": [tree.nodes.tobytes()],
            }
        )

    shards = _assign_shards(vectors, shard_size).groupBy("dimensions", "part")
    return saved(shards.applyInArrow(build_shard_tree, _INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_size: int = 1024,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``rank``, ``vec_id`` and the cosine similarity ``score``. Queries
    have ``vec_id`` and ``embedding``, are filtered and deduplicated as in ``build_index``, and are
    replicated to every shard in blocks. A query only matches vectors of the same dimension, and
    never its own id. Ties are broken by ascending id. An empty index or query set returns no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, nodes, block in zip(*batch.columns):
                tree = _Tree.load(ids.values.to_numpy(), vectors.as_py(), nodes.as_py())
                query_ids, embeddings = block.values.flatten()
                yield _TreeSearch(
                    tree, query_ids.to_numpy(), _to_scaled_matrix(embeddings), k
                ).run(relaxation)

    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    query_blocks = (
        _assign_shards(queries, block_size)
        .groupBy("dimensions", "part")
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("block"))
        .withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(max_shard_id).cast("long")))
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_blocks.join(index.hint("merge"), ["dimensions", "shard"])
        .select("ids", "vectors", "nodes", "block")
        .mapInArrow(search_shards, _MATCHES_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def recall(approx_matches: DataFrame, exact_matches: DataFrame) -> float:
    """Return the fraction of exact neighbours an approximate search found; 1 if there are none."""
    exact_count = exact_matches.count()
    hits = exact_matches.join(
        approx_matches, ["query_id", "vec_id"], "left_semi"
    ).count()
    return hits / exact_count if exact_count else 1.0


def _assign_shards(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Drop invalid rows, deduplicate by id, and add ``dimensions`` and the hash bucket ``part``.

    Each bucket holds about ``shard_size`` rows.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    num_shards = vectors.count() // shard_size + 1
    return (
        vectors.where(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)))
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two.

    The scaling prevents overflow without changing any cosine similarity.
    """
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class _Tree:
    """A vantage-point tree, stored as an array-backed complete binary tree.

    The root is node 1, and node n has children 2n and 2n + 1. Each child covers half of its
    parent's slice of ``vectors``. A row of ``nodes`` holds the minimum and maximum distance from
    the parent's vantage point to the node's vectors, followed by the node's own vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray

    @classmethod
    def grow(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "_Tree":
        depth = ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        nodes = np.zeros((2 << depth, 2 + vectors.shape[1]))
        unit_vectors = vectors / _norms(vectors)[:, None]
        order = np.arange(len(ids))

        def split_node(node: int, indices: np.ndarray) -> None:
            if 2 * node >= len(nodes):
                return
            # Use the last vector as the vantage point: it is the farthest from the parent's
            # vantage point, so it lies near the boundary.
            nodes[node, 2:] = unit_vectors[indices[-1]]
            distances = _cosine_to_euclidean(unit_vectors[indices] @ nodes[node, 2:])
            distance_order = np.argsort(distances, kind="stable")
            indices[:], distances = indices[distance_order], distances[distance_order]
            for child, child_span in cls.children(node, slice(0, len(indices))):
                nodes[child, :2] = distances[child_span][[0, -1]]
                split_node(child, indices[child_span])

        split_node(1, order)
        return cls(ids[order], vectors[order], nodes)

    @classmethod
    def load(cls, ids: np.ndarray, vectors: bytes, nodes: bytes) -> "_Tree":
        matrix = np.frombuffer(vectors).reshape(len(ids), -1)
        return cls(ids, matrix, np.frombuffer(nodes).reshape(-1, 2 + matrix.shape[1]))

    @staticmethod
    def children(node: int, span: slice) -> list[tuple[int, slice]]:
        middle = (span.start + span.stop) // 2
        return [
            (2 * node, slice(span.start, middle)),
            (2 * node + 1, slice(middle, span.stop)),
        ]

    def is_leaf(self, node: int) -> bool:
        return 2 * node >= len(self.nodes)

    def child_bounds(self, node: int, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each unit vector to each child's vectors."""
        distances = _cosine_to_euclidean(unit_vectors @ self.nodes[node, 2:])
        child_nodes = self.nodes[2 * node : 2 * node + 2]
        return np.maximum(
            child_nodes[:, :1] - distances, distances - child_nodes[:, 1:2]
        )


class _TreeSearch:
    """Searches one tree for a block of queries, tracking the top ``k`` matches of each."""

    def __init__(self, tree: _Tree, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.tree = tree
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.norms = _norms(vectors)
        self.tree_norms = _norms(tree.vectors)
        self.units = vectors / self.norms[:, None]
        self.home = np.zeros(len(ids), int)
        self.best_scores = np.full((len(ids), k), -np.inf)
        self.best_ids = np.zeros((len(ids), k), np.int64)

    def run(self, relaxation: float) -> pa.RecordBatch:
        queries = np.arange(len(self.ids))
        root_span = slice(0, len(self.tree.ids))
        self._descend(1, root_span, queries)
        self._visit(1, root_span, queries, np.zeros(len(queries)), relaxation)
        has_match = self.best_scores > -np.inf
        return pa.record_batch(
            {
                "query_id": self.ids[has_match.nonzero()[0]],
                "vec_id": self.best_ids[has_match],
                "score": self.best_scores[has_match],
            }
        )

    def _descend(self, node: int, span: slice, queries: np.ndarray) -> None:
        """Scan each query's most promising leaf first, to get an initial radius for pruning."""
        if not len(queries):
            return
        if self.tree.is_leaf(node):
            self.home[queries] = node
            self._scan(span, queries)
            return
        nearest_side = self.tree.child_bounds(node, self.units[queries]).argmin(axis=0)
        for side, (child, child_span) in enumerate(self.tree.children(node, span)):
            self._descend(child, child_span, queries[nearest_side == side])

    def _visit(
        self,
        node: int,
        span: slice,
        queries: np.ndarray,
        bounds: np.ndarray,
        relaxation: float,
    ) -> None:
        radius = _cosine_to_euclidean(self.best_scores[queries, -1])
        within_radius = (bounds - _DISTANCE_MARGIN) * relaxation <= radius
        queries = queries[within_radius]
        bounds = bounds[within_radius]
        if not len(queries):
            return
        if self.tree.is_leaf(node):
            self._scan(span, queries[self.home[queries] != node])
            return
        child_bounds = np.maximum(
            self.tree.child_bounds(node, self.units[queries]), bounds
        )
        for (child, child_span), lower_bounds in zip(
            self.tree.children(node, span), child_bounds
        ):
            self._visit(child, child_span, queries, lower_bounds, relaxation)

    def _scan(self, leaf: slice, queries: np.ndarray) -> None:
        """Select a leaf's candidates by matrix product, rescore them, and update the top ``k``.

        Candidates are rescored pairwise because rounding in the matrix product depends on a
        vector's position, and duplicate vectors must get identical scores.
        """
        approx_scores = (
            self.units[queries] @ self.tree.vectors[leaf].T / self.tree_norms[leaf]
        )
        approx_scores[self.ids[queries, None] == self.tree.ids[leaf]] = -np.inf
        combined_scores = np.hstack([approx_scores, self.best_scores[queries]])
        kth_score = np.partition(combined_scores, -self.k, axis=1)[:, [-self.k]]
        rows, columns = (approx_scores > kth_score - _COSINE_MARGIN).nonzero()
        query_idx = queries[rows]
        candidate_idx = leaf.start + columns
        dot_products = (self.vectors[query_idx] * self.tree.vectors[candidate_idx]).sum(
            axis=1
        )
        exact_scores = dot_products / (
            self.norms[query_idx] * self.tree_norms[candidate_idx]
        )

        update_idx = np.unique(query_idx)
        query_keys = np.concatenate([np.repeat(update_idx, self.k), query_idx])
        scores = np.concatenate([self.best_scores[update_idx].ravel(), exact_scores])
        ids = np.concatenate(
            [self.best_ids[update_idx].ravel(), self.tree.ids[candidate_idx]]
        )
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], update_idx)[:, None] + np.arange(self.k)
        ]
        self.best_scores[update_idx], self.best_ids[update_idx] = (
            scores[top_k],
            ids[top_k],
        )
