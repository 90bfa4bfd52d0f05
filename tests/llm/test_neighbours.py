"""Test multi-index nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from hazeline.llm import jobs, neighbours
from hazeline.llm.codebooks import Codebooks
from hazeline.llm.neighbours import MultiIndex
from tests.llm.texts import sort_canonically

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id], np.float64), axis=1)[
            :, -1
        ]
        ranked_rows = [
            row for row in np.lexsort((ids, -scores)) if ids[row] != query_id
        ]
        for rank, row in enumerate(ranked_rows[:k], 1):
            yield query_id, rank, int(ids[row]), float(scores[row])


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert len(actual) == len(ground_truth)
    return len(
        {(row.query_id, row.vec_id, row.score) for row in actual} & ground_truth
    ) / len(ground_truth)


def test_cells_are_traversed_by_descending_summed_dot_product():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(500, 7)), 9)
    query = rng.normal(size=7)
    dot_products = np.add.outer(
        codebooks.front @ query[:4], codebooks.back @ query[4:]
    ).ravel()
    assert list(codebooks.traverse(query)) == list(np.argsort(-dot_products))


def test_clustered_vectors_with_varying_norms_need_only_partial_index_scan(frame):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=6_000)]
    points = (points + 0.2 * rng.normal(size=points.shape)) * rng.uniform(
        0.5, 2, (6_000, 1)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = frame(vectors.items(), VECTORS_SCHEMA)
    index = MultiIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    expected = brute_force(vectors, range(0, 6_000, 10), 10)
    assert (
        recall(index.search(queries_df, 10, shard_rows=500).collect(), expected) >= 0.9
    )
    assert index.shards(10).budget_for(queries_df.toArrow(), 0.97) < 1_500


@pytest.mark.parametrize(("noise", "reranked"), [(0, 406), (1e-3, 600)])
def test_duplicates_do_not_skew_shards_and_ties_break_by_lowest_id(
    frame, monkeypatch, noise, reranked
):
    monkeypatch.setattr(neighbours, "_TASK_QUERIES", 16)
    points = np.random.default_rng(2).normal(size=(600, 9)).astype(np.float32)
    points[::3] = 2 * points[0] + noise * points[::3]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = frame(vectors.items(), VECTORS_SCHEMA)
    index = MultiIndex.build(vectors_df)
    shard_sizes = [
        size
        for _, size in index.shards(5, 40).entries.groupBy("shard").count().collect()
    ]
    assert (
        max(shard_sizes) < 80
        and sum(shard_sizes) == reranked
        and index.entries.count() == 600
    )
    actual = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 5, recall=1, shard_rows=40
    ).collect()
    assert sort_canonically(actual) == sort_canonically(
        brute_force(vectors, range(0, 600, 10), 5)
    )


def test_ignores_invalid_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.5, 0.5]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = frame([*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA)
    vectors_df = vectors_df.selectExpr("*", "1 AS cell", "2 AS score")
    expected = brute_force({1: [1, 2], 2: [-3, 0], 3: [0.5, 0.5]}, [1, 2, 3], 20)
    assert sort_canonically(
        MultiIndex.build(vectors_df).search(vectors_df, 20).collect()
    ) == sort_canonically(expected)


@pytest.mark.parametrize(("entries", "queries"), [(0, 0), (0, 1), (1, 1)])
def test_search_returns_no_rows_when_index_has_no_other_vectors(
    frame, entries, queries
):
    index = MultiIndex.build(frame([(1, [1.0])] * entries, VECTORS_SCHEMA))
    assert (
        index.search(frame([(1, [1.0])] * queries, VECTORS_SCHEMA), 3).collect() == []
    )


def test_nearest_embeddings_meets_recall_threshold(spark, medium_dir):
    embeddings_df = jobs.read(spark, medium_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert recall(jobs.nearest_embeddings(spark, medium_dir).collect(), expected) >= 0.9
