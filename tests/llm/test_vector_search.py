"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_rows, get_sample_data_dir
from tillbook.llm.ball_tree import NO_SCORE, BallTree, QueryBatch
from tillbook.llm.queries import nearest_vectors
from tillbook.llm.queries_sql import NEAREST_VECTORS
from tillbook.llm.vector_search import quantize, top_inner_products


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = [
        (vec_id, int(score))
        for vec_id, score in enumerate(vectors @ vectors[query_id])
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda hit: -hit[1])[:k]


@pytest.mark.parametrize("magnitude", [0, 1, 100, 127, 128, 2**15, 2**29])
def test_ball_tree_is_exact_with_ties_and_large_components(magnitude):
    vectors = np.random.default_rng(0).integers(-magnitude, magnitude + 1, (500, 4))
    queries = QueryBatch(np.arange(60), vectors[:60], np.full(60, NO_SCORE), 5)
    for shard in (np.arange(1, 500, 2), np.arange(0, 500, 2)):
        BallTree.from_bytes(BallTree.build(shard, vectors[shard], 8).to_bytes()).search(
            queries
        )
    actual = [list(zip(*hits)) for hits in zip(queries.hits, queries.scores)]
    assert actual == [brute_force_top_k(vectors, n, 5) for n in range(60)]


def measure_scored_fraction(vectors: np.ndarray, min_score: int = NO_SCORE) -> float:
    queries = QueryBatch(np.arange(20), vectors[:20], np.full(20, min_score), 5)
    BallTree.build(np.arange(len(vectors)), vectors, 16).search(queries)
    return queries.products_computed / (20 * len(vectors))


def test_bounds_prune_candidates_and_score_threshold_prunes_more():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (4000, 3))
    assert (
        measure_scored_fraction(vectors, 2_000_000)
        < measure_scored_fraction(vectors)
        < 0.35
    )


def test_prunes_clusters_in_high_dimensions():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-50, 50, (20, 64))
    assert (
        measure_scored_fraction(
            centroids[rng.integers(0, 20, 4000)] + rng.integers(-15, 15, (4000, 64))
        )
        < 0.5
    )


def test_sharded_batched_search_matches_brute_force_on_skewed_data(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (600, 5))
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (5, vectors[5].tolist()),
        (None, [9] * 5),
        (700, None),
        (701, [9, None]),
    ]
    candidates_df = with_conflicting_columns(
        create_df(spark, "vec_id long, vector array<long>", rows)
    )
    queries_df = candidates_df.filter("vec_id % 5 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(0, 600, 5)
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 4), 1)
    ]
    result_df = top_inner_products(
        queries_df, candidates_df, 4, shard_components=200, batch_components=250
    )
    assert sorted(collect_rows(result_df)) == expected


def test_quantize(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [2.0**100],
    ]
    result_df = create_df(
        spark, "x array<float>", [(vector,) for vector in vectors]
    ).select(quantize("x").alias("vector"))
    assert [vector for (vector,) in collect_rows(result_df)] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
        [2**108],
    ]


def test_search_includes_all_finite_vectors(spark, tmp_path):
    vectors = {
        0: [1, 0],
        1: [2e7, 0],
        2: [0.5, 0],
        50: [0, 2e7],
        3: [0, 0, 2.0**100, -(2.0**100)],
        100: [0, 0, 1, 1],
    }
    actual = collect_rows(
        nearest_vectors(spark, write_corpus(tmp_path, embeddings=vectors.items()))
    )
    assert len(actual) == 15 and sorted(hit for hit in actual if hit[3]) == [
        (0, 1, 1, 2e7 * 2**16),
        (0, 2, 2, 2**15),
    ]


def test_raises_overflow_only_for_returned_scores(spark, tmp_path):
    input_dir = write_corpus(
        tmp_path, embeddings=[(0, [1.0]), (1, [-1e30]), (2, [-3.0])]
    )
    assert collect_rows(nearest_vectors(spark, input_dir, k=1)) == [
        (0, 1, 2, -3 * 2**16)
    ]
    with pytest.raises(OverflowError, match="query 0 with vector 1"):
        nearest_vectors(spark, input_dir, k=2)


def test_matches_reference_sql_on_sample_embeddings(spark):
    input_dir = get_sample_data_dir("sf0.01")
    assert_matches_corpus_sql(
        nearest_vectors(spark, input_dir), input_dir, NEAREST_VECTORS
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0])],
        [
            (0, [1.0, 2.0]),
            (1, [-1.0]),
            (2, []),
            (3, [math.nan, 1.0]),
            (50, None),
            (100, [0.0]),
        ],
    ],
)
def test_handles_fewer_than_k_candidates(spark, tmp_path, rows):
    input_dir = write_corpus(tmp_path, embeddings=rows)
    assert_matches_corpus_sql(
        nearest_vectors(spark, input_dir), input_dir, NEAREST_VECTORS
    )
