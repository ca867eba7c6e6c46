"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.llm.corpora import read_snapshot_rows, with_conflicting_columns
from tests.support.comparison import assert_matches_sql, collect_rows
from tests.support.inputs import table
from tierhouse.llm.arrays import mix64
from tierhouse.llm.ball_tree import Ball, BallTreeSearch, exact_top_k
from tierhouse.llm.jobs import approximate_neighbours, exact_neighbours
from tierhouse.llm.jobs_sql import EXACT_NEIGHBOURS
from tierhouse.llm.multi_index import MultiIndex, approximate_top_k, learn_rotation
from tierhouse.llm.vector_search import Vectors, recall

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(vectors, query_ids, k, score_fn):
    rows = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-score_fn(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def product(a, b):
    total = 0
    for x, y in zip(a, b, strict=False):
        total += x * y
    return total


def quantized_product(a, b):
    return max(
        -(2**63),
        min(
            2**63 - 1,
            product(*([math.floor(256 * x) for x in vector] for vector in (a, b))),
        ),
    )


def make_edge_case_vectors():
    """Build vectors with widely varying norms: a third are duplicates, and some have fewer dimensions or huge values."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 4)) * rng.lognormal(size=(300, 1))
    points[::3] = points[0]
    return dict(enumerate(points.tolist(), -20)) | {
        400: [1.0],
        410: [3e15, 1.0, -2.0, 0.5],
        420: [-4e15, 0.0],
    }


def test_exact_neighbours_matches_sql(spark, large_snapshot):
    assert_matches_sql(
        exact_neighbours(spark, large_snapshot), EXACT_NEIGHBOURS, large_snapshot
    )


def test_exact_search_matches_brute_force_across_shards_and_batches(spark):
    vectors = make_edge_case_vectors() | {430: [], 440: [0.0, 0.0]}
    df = with_conflicting_columns(
        table(
            spark, EMBEDDINGS_SCHEMA, *vectors.items(), *INVALID_VECTORS, (400, [1.0])
        )
    )
    result_df = exact_top_k(df, df, k=5, components_per_task=64)
    assert collect_rows(result_df) == brute_force_top_k(
        vectors, vectors, 5, quantized_product
    )


def test_bounds_prune_most_dot_products_and_score_threshold_prunes_more():
    matrix = np.floor(256 * np.random.default_rng(0).normal(size=(8000, 3)))
    shard = Vectors(np.arange(8000), matrix)
    queries = Vectors(np.arange(50), matrix[:50])
    tree = Ball.around(matrix, shard.ids, leaf_rows=32)

    def count_dot_products(min_scores):
        search = BallTreeSearch(shard, queries, min_scores, k=5)
        search.visit(tree, queries.ids)
        return search.products

    assert (
        count_dot_products((matrix[:50] @ matrix.T).max(axis=1))
        < count_dot_products(np.full(50, -np.inf))
        < 0.2 * 50 * 8000
    )


@pytest.mark.parametrize("size", [1, 300, 20_000])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(size):
    ids = np.arange(size, dtype=np.uint64)
    codes = mix64(ids) & np.where(ids % 2, mix64(ids, 1) & mix64(ids, 2), ~np.uint64(0))
    index = MultiIndex(codes)
    distances = np.bitwise_count(codes ^ codes[-1])
    for radius in range(65):
        assert np.array_equal(
            index.within(codes[-1], radius), np.flatnonzero(distances <= radius)
        )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(20, 64)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (1000, 64)
    )
    learned_rotation = learn_rotation(sample)
    random_rotation = learn_rotation(sample[:0])
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(64))
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.1 * np.abs(sample @ random_rotation).sum()
    )


def test_approximate_neighbours_reaches_90_percent_recall_with_exact_scores(
    spark, large_snapshot
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_snapshot_rows(large_snapshot, "embeddings")
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20, math.sumprod
    )
    result_df = approximate_neighbours(spark, large_snapshot)
    assert recall(result_df, table(spark, NEIGHBOURS_SCHEMA, *expected)) >= 0.9
    rows = collect_rows(result_df)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert all(
        score == product(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, score in rows
    )


def test_approximate_search_is_exact_at_full_recall(spark):
    vectors = make_edge_case_vectors()
    df = with_conflicting_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            *vectors.items(),
            *INVALID_VECTORS,
            (430, []),
            (440, [0.0]),
            (400, [1.0]),
        )
    )
    result_df = approximate_top_k(
        df.filter("vec_id % 10 = 0"), df, 5, wanted_recall=1, components_per_task=400
    )
    assert collect_rows(result_df) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 5, product
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_search_handles_fewer_than_k_candidates_and_empty_input(spark, search):
    df = table(spark, EMBEDDINGS_SCHEMA, (1, [1.0]), (2, [-1.0]), (3, [-1.0]))
    empty_df = table(spark, EMBEDDINGS_SCHEMA)
    assert collect_rows(search(df.filter("vec_id = 1"), df, 20).drop("score")) == [
        (1, 1, 2),
        (1, 2, 3),
    ]
    assert (
        search(df, empty_df, 20).collect()
        == search(empty_df, empty_df, 20).collect()
        == []
    )
