"""Test top-k search against brute-force inner product ranking."""

import numpy as np
import pytest

from tests.support import make_df, values
from wardlake.llm.ball_tree import NO_SCORE, ShardSearch
from wardlake.llm.search import quantize, top_k_search


def brute_force_search(queries, vectors, k):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(queries.items())
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )[:k],
            start=1,
        )
    ]


def table(spark, rows):
    records = [
        {"vec_id": vec_id, "vector": vector, "score": 1, "shard": 2}
        for vec_id, vector in rows
    ]
    return make_df(
        spark, "vec_id long, vector array<long>, score int, shard int", records
    )


@pytest.mark.parametrize("shard_rows", [40, 600, 5000])
def test_matches_brute_force_with_ties_and_duplicates(spark, shard_rows):
    matrix = np.random.default_rng(1).integers(-2, 3, (1500, 5))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), start=-700))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    input_dfs = (table(spark, rows.items()) for rows in (queries, vectors))
    result_df = top_k_search(*input_dfs, k=50, shard_rows=shard_rows, block_rows=30)
    assert values(result_df) == brute_force_search(queries, vectors, 50)


def test_ball_tree_and_lower_bound_prune_most_products_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-500, 500, (32, 8))
    vectors = centroids.repeat(512, axis=0) + rng.integers(-5, 5, (16384, 8))
    ids = np.arange(len(vectors))

    def search(lower_bound):
        lower_bounds = np.full(64, lower_bound)
        shard = ShardSearch(ids, vectors, ids[::256], vectors[::256], lower_bounds, 5)
        return shard.run()[2].tolist(), shard.products_computed

    products = vectors[::256] @ vectors.T
    products[range(64), ids[::256]] = NO_SCORE
    scores, num_computed = search(NO_SCORE)
    assert scores == np.sort(products)[:, :-6:-1].ravel().tolist()
    assert num_computed < products.size / 4
    assert search(10 * products.max()) == ([], 0)


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_vectors = {1: [2**30, 1], 2: [2**30, 2], 3: [2**30, 3, 9], 4: [], 5: [-1]}
    edge_case_rows = [
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
        (1, [2**30, 1]),
        (5, [7]),
    ]
    vectors_df = table(spark, [*valid_vectors.items(), *edge_case_rows])
    assert values(top_k_search(vectors_df, vectors_df, 20)) == brute_force_search(
        valid_vectors, valid_vectors, 20
    )


def test_handles_empty_queries_or_vectors(spark):
    vectors_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_k_search(vectors_df, empty_df, 3).isEmpty()
        and top_k_search(empty_df, vectors_df, 3).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.999, -0.001],
        [float("nan")],
        [1.0, float("-inf")],
        [1.0, None],
        None,
    ]
    embeddings_df = make_df(
        spark,
        "embedding array<float>",
        [{"embedding": embedding} for embedding in embeddings],
    )
    result_df = embeddings_df.select(quantize("embedding", 64).alias("vector"))
    assert values(result_df, "vector") == [None, None, None, None, [63, -1]]
