"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from fareloom.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from fareloom.llm.exact_search import SortedLists, top_inner_products
from fareloom.llm.nearest_neighbours import (
    IndexSettings,
    build_index,
    nearest_neighbours,
)
from fareloom.llm.queries import run_nearest_neighbours
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.building import embeddings, sample_rows, with_clashing_columns

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 1.0]),
    (902, [math.nan, 1.0, 1.0]),
    (903, [1.0, -math.inf, 1.0]),
    (None, [9.0, 9.0, 9.0]),
]


def quantised_product(left, right):
    return sum(
        math.floor(256 * x) * math.floor(256 * y)
        for x, y in zip(left, right, strict=False)
    )


def cosine(left, right):
    left, right = (np.divide(vector, math.hypot(*vector)) for vector in (left, right))
    return float(left[: len(right)] @ right[: len(left)])


def brute_force_top_k(similarity_fn, queries, rows, k=5):
    for query_id, query in queries:
        scored = sorted(
            (-similarity_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -score


def recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def random_unit_vectors(n_rows, n_dims, seed=0):
    points = np.random.default_rng(seed).normal(size=(n_rows, n_dims))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_exact_search_handles_ties_duplicates_and_edge_cases_across_tiles(spark):
    vectors = (np.random.default_rng(0).integers(-3, 4, (150, 3)) / 300).tolist()
    rows = list(
        enumerate([*vectors, *[[0.01, -0.01, 0.0]] * 70, [0.0] * 3, [0.02], []])
    )
    rows.append((904, [0.0, 0.0, 0.0, 1e300]))
    edge_case_rows = [*INVALID_VECTORS, rows[0], (7, [8.0, 8.0, 8.0])]
    embeddings_df = with_clashing_columns(embeddings(spark, [*rows, *edge_case_rows]))
    result_df = top_inner_products(
        embeddings_df, embeddings_df, shard_rows=60, queries_per_tile=100
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_top_k(quantised_product, rows, rows)
    )


def test_supports_large_magnitude_vectors_when_top_scores_fit_bigint(spark):
    rows = [(1, [1.0, 2.0]), (2, [-3.0, 1.0]), (3, [2e7, 0.0]), (4, [-1e12, 0.5])]
    embeddings_df = embeddings(spark, rows)
    result_df = top_inner_products(embeddings_df, embeddings_df, k=2, shard_rows=1)
    assert dict(result_df.dtypes)["score"] == "bigint"
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_top_k(quantised_product, rows, rows, 2)
    )


@pytest.mark.parametrize("component", [1e300, -1e308])
def test_raises_when_returned_score_overflows(spark, component):
    embeddings_df = embeddings(spark, [(1, [1.0]), (904, [component, 0.0, 0.0])])
    with pytest.raises(SparkRuntimeException, match="1 and 904 does not fit a long"):
        top_inner_products(embeddings_df, embeddings_df.filter("vec_id = 1")).collect()


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [5e6, n / 256]) for n in range(1, 40)]
    embeddings_df = embeddings(spark, rows)
    result_df = top_inner_products(
        embeddings_df, embeddings_df.filter("vec_id = 1"), k=3
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_top_k(quantised_product, rows[:1], rows, 3)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, n_rows):
    rows = list(enumerate(random_unit_vectors(n_rows, 4).tolist()))
    embeddings_df = embeddings(spark, rows + INVALID_VECTORS * bool(rows))
    assert to_sorted_tuples(
        top_inner_products(embeddings_df, embeddings_df)
    ) == to_sorted_tuples(brute_force_top_k(quantised_product, rows, rows))
    assert_same_rows(
        nearest_neighbours(build_index(embeddings_df), embeddings_df),
        brute_force_top_k(cosine, rows, rows),
    )


def test_scan_stops_early_when_no_unseen_row_can_reach_top_k():
    matrix = np.random.default_rng(0).integers(-9, 10, (1000, 4)).astype(float)
    matrix[[10, 20]] = 50
    weights = np.ones((1, 4))
    is_excluded = np.zeros((1, 1000), bool)
    ((depth, _, rows),) = SortedLists(matrix).contenders(weights, is_excluded, k=2)
    assert (depth, rows.tolist()) == (250, [10, 20])


def test_clusters_are_balanced_on_skewed_data():
    points = random_unit_vectors(4000, 8)
    points[:3000] += 5 * points[-1]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    sizes = np.bincount(
        (points @ fit_balanced_centroids(points, 50, seed=0).T).argmax(axis=1)
    )
    assert sizes.max() < 2.5 * 4000 / 50


def test_graph_search_finds_nearest_centroids():
    centroids = random_unit_vectors(2000, 8).astype(np.float32)
    points = random_unit_vectors(200, 8, seed=1)
    graph = CentroidGraph.over(centroids, seed=0)
    nodes, _ = graph.search(points, beam=16)
    assert (nodes[:, 0] == (points @ centroids.T).argmax(axis=1)).mean() > 0.98
    nodes, distances = graph.search(points[:3], beam=5000)
    assert (np.sort(nodes) == np.arange(2000)).all()
    assert (np.diff(distances) >= 0).all()


def test_sharded_search_finds_clustered_vectors_with_few_probes(spark):
    points = np.repeat(
        random_unit_vectors(40, 16), 50, axis=0
    ) + 0.4 * random_unit_vectors(2000, 16, seed=1)
    rows = list(enumerate([*points.tolist(), *[points[0].tolist()] * 1000]))
    embeddings_df = embeddings(spark, rows)
    index = build_index(embeddings_df, IndexSettings(sample_rows=1500))
    assert index.rows.count() == len(rows) < index.list_sizes.sum()
    assert index.beam < len(index.list_sizes) / 4
    assert index.measured_recall >= 0.98
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    actual = to_sorted_tuples(
        nearest_neighbours(index, queries_df, shard_rows=300, queries_per_tile=10)
    )
    assert recall(actual, brute_force_top_k(cosine, rows[::50], rows)) >= 0.93
    assert [row[2] for row in actual if row[0] == 2000] == [0, 2001, 2002, 2003, 2004]


def test_cosine_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1e300, 2e300, 0.0]),
        (2, [3e-300, -1e-300, 1e-300]),
        (3, [0.5]),
        (4, [1.0] * 4),
    ]
    edge_case_rows = [
        *INVALID_VECTORS,
        (5, [0.0, -0.0, 0.0]),
        (6, []),
        rows[0],
        (3, [7.0]),
    ]
    embeddings_df = with_clashing_columns(embeddings(spark, [*rows, *edge_case_rows]))
    assert_same_rows(
        nearest_neighbours(build_index(embeddings_df), embeddings_df),
        brute_force_top_k(cosine, rows, rows),
    )


def test_recall_on_sample_embeddings(spark, corpus_dir):
    rows = sample_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    queries = [row for row in rows if row[0] % 50 == 0]
    vectors = dict(rows)
    actual = to_sorted_tuples(run_nearest_neighbours(spark, corpus_dir))
    assert [row[1] for row in actual] == [1, 2, 3, 4, 5] * len(queries)
    assert recall(actual, brute_force_top_k(cosine, queries, rows)) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
