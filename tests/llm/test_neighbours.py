"""Test vantage-point tree search against brute-force k-NN."""

import numpy as np

from ledgerloom.llm import neighbours, queries
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1) / (
            norms * norms[ids == query_id]
        )
        nearest = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(nearest, 1)
        )


def test_approximation_factor_one_is_exact_with_ties_and_invalid_rows(frame):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(600, 3)).tolist()))
    vectors |= {vec_id: vectors[0] for vec_id in range(3, 600, 3)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [1.0, np.nan, 0.0],
        [np.inf, 1.0, 0.0],
    ]
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        (None, vectors[1]),
        *enumerate(invalid_vectors, 700),
    ]
    vectors_df = frame(rows, VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df, shard_size=200, leaf_size=4)
    actual = neighbours.search(
        index, vectors_df.where("vec_id < 40 OR vec_id >= 700"), 5, block_size=16
    )
    assert collect_sorted_rows(actual) == list(brute_force_knn(vectors, range(40), 5))


def test_returns_all_same_dimension_candidates_when_fewer_than_k(frame):
    rows = [(1, [1e200, 0.0]), (2, [0.0, 1e-200]), (3, [-3.0, 0.0]), (4, [1.0])]
    vectors_df = frame(rows, VECTOR_SCHEMA)
    actual = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id IN (1, 4)"), 5
    )
    assert collect_sorted_rows(actual) == [(1, 1, 2, 0.0), (1, 2, 3, -1.0)]


def test_larger_approximation_factor_scans_fewer_vectors_within_error_bound(
    monkeypatch,
):
    vectors = np.random.default_rng(0).normal(size=(4000, 6))
    ids = np.arange(4000)
    tree = neighbours._Tree.grow(ids, vectors, 16)
    original_scan = neighbours._TreeSearch._scan
    scan_counts, distances = [], []

    def counting_scan(search, leaf, query_indices):
        scan_counts[-1] += len(query_indices) * (leaf.stop - leaf.start)
        original_scan(search, leaf, query_indices)

    monkeypatch.setattr(neighbours._TreeSearch, "_scan", counting_scan)
    for factor in (1.0, 2.0):
        scan_counts.append(0)
        results = neighbours._TreeSearch(tree, ids[:50], vectors[:50], 5).run(factor)
        distances.append(np.sqrt(2 - 2 * results["score"].to_numpy()))
    assert scan_counts[1] < scan_counts[0] < 50 * 4000 / 3
    assert (distances[1] <= 2 * distances[0]).all()


def test_production_search_recall_is_at_least_90_percent(spark, large_dir):
    vectors_df = queries.read(spark, large_dir, "embeddings")
    vectors = dict(collect_sorted_rows(vectors_df, "vec_id", "embedding"))
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    ground_truth = spark.createDataFrame(
        [(query_id, int(neighbour_id)) for query_id, _, neighbour_id, _ in ground_truth]
    )
    actual = queries.nearest_neighbours(spark, large_dir)
    assert neighbours.recall(actual, ground_truth.toDF("query_id", "vec_id")) >= 0.9


def test_empty_input_returns_no_rows(frame):
    empty_df = frame([], VECTOR_SCHEMA)
    assert (
        neighbours.search(neighbours.build_index(empty_df), empty_df, 5).collect() == []
    )
