"""Tests for collision-counting nearest neighbour search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chainsift.llm import queries
from chainsift.llm.neighbours import CollisionIndex, find_nearest_neighbours
from tests.support import rows, collect_sorted_tuples


def table(spark, vectors: list[tuple]):
    return spark.createDataFrame(
        vectors, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 shard", "2 score")


def compute_recall(results: list[tuple], vectors: dict[int, list], k: int) -> float:
    """Return mean recall@k, asserting that every query has k results in rank order with exact scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    recalls = []
    for query_id in ids[ids % 20 == 0]:
        exact_scores = dict(zip(ids, matrix @ np.array(vectors[query_id], np.float64)))
        expected_ids = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )[:k]
        _, ranks, actual_ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, k + 1)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(
            [exact_scores[vec_id] for vec_id in actual_ids], rel=1e-12
        )
        recalls.append(len(set(actual_ids) & set(expected_ids)) / k)
    return float(np.mean(recalls))


def test_query_recall_is_at_least_90_percent(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    vectors = dict(
        collect_sorted_tuples(
            queries.table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert (
        compute_recall(
            collect_sorted_tuples(queries.nearest_embeddings(spark, sf_dir)),
            vectors,
            20,
        )
        >= 0.9
    )


def test_recall_holds_for_clustered_vectors_with_varying_norms_across_shards(spark):
    rng = np.random.default_rng(11)
    points = rng.standard_normal((7, 24))[
        np.arange(1500) % 7
    ] + 0.4 * rng.standard_normal((1500, 24))
    vectors = dict(enumerate((points * rng.lognormal(0, 0.7, (1500, 1))).tolist()))
    vectors_df = table(spark, list(vectors.items()))
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k=10,
        shard_rows=70,
        block_queries=70,
    )
    assert compute_recall(collect_sorted_tuples(neighbours_df), vectors, 10) >= 0.9


def test_index_selects_small_fraction_of_vectors_as_candidates():
    points = np.random.default_rng(12).standard_normal((4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), points, miss_chance=0.05, seed=0)
    assert (
        np.mean(
            [
                index.candidates(query, index.usual_radius(20)).mean()
                for query in points[:20]
            ]
        )
        < 0.3
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    valid_vectors = [(i, [1.0, 1.0]) for i in range(10, 40)] + [
        (0, [1.0, 0.0]),
        (10, [1.0, 1.0]),
        (50, [3.0, 0.0]),
    ]
    invalid_vectors = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [9.0, None]),
        (4, [math.nan, 9.0]),
        (5, [math.inf, 0.0]),
        (6, []),
    ]
    vectors_df = table(
        spark,
        [*valid_vectors, *invalid_vectors, (None, [9.0, 9.0]), (7, [2.0]), (8, [-4.0])],
    )
    assert collect_sorted_tuples(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 8"), k=3, shard_rows=8
        )
    ) == [
        (0, 1, 50, 3.0),
        (0, 2, 10, 1.0),
        (0, 3, 11, 1.0),
        (7, 1, 8, -8.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, vectors):
    assert (
        rows(find_nearest_neighbours(table(spark, vectors), table(spark, vectors)))
        == []
    )
