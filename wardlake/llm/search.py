"""Exact top-k inner product search over quantised embeddings.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size. A
task searches one shard for one block using a ball tree. Shards are searched in waves of increasing
size, and each wave uses a query's current k-th best score as a lower bound. The bound prunes the
trees and limits a wave's output to a small multiple of k per query, regardless of the number of
shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from wardlake.llm.arrays import to_matrix
from wardlake.llm.ball_tree import NO_SCORE, ShardSearch
from wardlake.llm.tasks import distribute_library
from wardlake.operators.skew import first_per_group, spread, top_per_group
from wardlake.session import materialize

WAVE_GROWTH = 8


def quantize(embedding: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    doubles = coalesce(embedding).cast("array<double>")
    is_finite = forall(doubles, lambda component: F.abs(component) < float("inf"))
    return when(
        is_finite, transform(doubles, lambda component: floor(component * scale))
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the ``k`` highest-scoring vectors for each query, or all if there are fewer.

    Both inputs have a ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the inner product as ``score``. Ties go to the smaller id, and the
    vector with the query's own id is excluded.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the vector that sorts
    first. Shorter vectors are zero-padded. A score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_library()
    queries = _prepare_vectors(queries).toDF("query_id", "query")
    vectors = _prepare_vectors(vectors)
    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    vectors = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    queries = queries.withColumn("block", pmod(xxhash64("query_id"), lit(num_blocks)))

    initial_queries = queries.withColumn("floor", lit(NO_SCORE))
    top_k = _select_top_k(
        _search_wave(initial_queries, vectors, range(1), num_blocks, k), k
    )
    next_shard = 1
    while next_shard < num_shards:
        shard_ids = range(next_shard, min(next_shard * WAVE_GROWTH, num_shards))
        top_k = materialize(top_k)
        lower_bounds = top_k.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        candidates = _search_wave(
            queries.join(lower_bounds, "query_id", "left"),
            vectors,
            shard_ids,
            num_blocks,
            k,
        )
        top_k = _select_top_k(candidates.unionByName(top_k.drop("rank")), k)
        next_shard = shard_ids.stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.dropna().filter(
        forall("vector", lambda component: component.isNotNull())
    )
    return materialize(first_per_group(valid, ["vec_id"], [asc("vector")]))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )


def _search_wave(
    queries: DataFrame, vectors: DataFrame, shard_ids: range, num_blocks: int, k: int
) -> DataFrame:
    """Search one wave of shards for every query block."""

    def explode_range(ids: range) -> Column:
        return explode(sequence(lit(ids[0]).cast("long"), lit(ids[-1])))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    group_keys = ["shard", "block"]
    wave_queries = queries.withColumn("shard", explode_range(shard_ids))
    wave_vectors = vectors.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
    wave_vectors = wave_vectors.withColumn("block", explode_range(range(num_blocks)))
    cogrouped = (
        spread(wave_queries, group_keys)
        .groupBy(*group_keys)
        .cogroup(spread(wave_vectors, group_keys).groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty(0, np.int64)] * 3
    if len(block) and len(shard):
        vectors = to_matrix(shard["vector"].combine_chunks(), 0)
        queries = to_matrix(block["query"].combine_chunks(), 0)
        num_dims = min(vectors.shape[1], queries.shape[1])
        results = ShardSearch(
            shard["vec_id"].to_numpy(),
            vectors[:, :num_dims],
            block["query_id"].to_numpy(),
            queries[:, :num_dims],
            block["floor"].fill_null(NO_SCORE).to_numpy(),
            k,
        ).run()
    return pa.table(list(results), ["query_id", "vec_id", "score"])
