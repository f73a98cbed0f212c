"""Test tree-based nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.compare import records, to_sorted_tuples
from tillmart.llm import neighbours, queries
from tillmart.llm.neighbours import VectorIndex, nearest_neighbours


def make_embeddings_df(spark, rows):
    extended_rows = [(*row, "extra", "extra") for row in rows]
    schema = "vec_id long, embedding array<double>, leaf string, vector string"
    return spark.createDataFrame(extended_rows, schema).coalesce(2)


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        )


def recall(actual, expected):
    retrieved = {(query_id, vec_id, score) for query_id, _, vec_id, score, *_ in actual}
    return np.mean(
        [
            (query_id, vec_id, score) in retrieved
            for query_id, _, vec_id, score in expected
        ]
    )


def test_exhaustive_search_is_exact_when_skewed_leaf_is_tiled(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_FAN_IN", 3)
    matrix = np.random.default_rng(0).normal(size=(450, 7))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(
        embeddings_df, sample_rows=300, branching=3, leaf_rows=1, tile_rows=40
    )
    result_df = index.search(
        embeddings_df.filter("vec_id % 5 = 0"), 10, len(index.leaf_sizes)
    )
    assert sum(index.leaf_sizes) == len(vectors)
    assert to_sorted_tuples(result_df) == list(
        brute_force_neighbours(vectors, range(0, 450, 5), 10)
    )


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 5))
    matrix[::3] = 4 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(embeddings_df).for_nearest(6)
    assert index.rows.count() == 200 + 7
    result_df = index.search(embeddings_df, 6, len(index.leaf_sizes))
    assert to_sorted_tuples(result_df) == list(
        brute_force_neighbours(vectors, vectors, 6)
    )


def test_clustered_vectors_with_varying_norms_reach_target_recall_with_few_leaves(
    spark,
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (4_000, 16)
    )
    vectors = dict(enumerate((matrix * rng.lognormal(0, 0.4, (4_000, 1))).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 8 = 0")
    index = VectorIndex.build(embeddings_df)
    calibration = index.calibrate(queries_df, 10, recall=0.95, probes=100)
    actual = to_sorted_tuples(index.search(queries_df, 10, calibration.visits))
    assert calibration.recall >= 0.95
    assert calibration.visits < len(index.leaf_sizes) / 5
    assert len(actual) == 500 * 10
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 4_000, 8), 10)) > 0.93
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [-1.0, 0.0], 4: [0.0, -1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [*valid.items(), (1, valid[1]), (None, [1.0, 1.0]), *enumerate(invalid, 5)]
    result_df = nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), 20
    )
    assert [row[:4] for row in to_sorted_tuples(result_df)] == list(
        brute_force_neighbours(valid, valid, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), 20
    ).isEmpty()


def test_sample_embeddings_reach_target_recall(spark, large_tables):
    rows = records(queries.read_table(spark, large_tables, "embeddings"))
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = to_sorted_tuples(queries.nearest_vectors(spark, large_tables))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
    assert recall(actual, expected) == pytest.approx(actual[0][4], abs=0.01)
