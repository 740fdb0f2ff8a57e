"""Exact top-k search by inner product, over shards of vectors and blocks of queries.

Each task builds a ball tree for one shard and searches it with one block of queries. Shards are
searched in rounds of increasing size. Each query's current kth best score is its threshold for the
next round, which prunes tree nodes and avoids shuffling matches that cannot reach the top k.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from editwake.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from editwake.workspace import ScratchSpace, save

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_ROUND_GROWTH_FACTOR = 16
_MAX_SQUARED_NORM = 2.0**62


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Map each component x to floor(`scale` * x), or null if that is not a valid 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return when(F.abs(value) < 2.0**63, floor(value))

    return transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_size: int = 8_192,
    block_size: int = 4_096,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by the smaller id. Each
    task holds about `shard_size` candidates and `block_size` queries; neither affects the result.

    A row is dropped if its id, vector or any component is null, or if its norm exceeds 2 ** 31,
    since scores could overflow. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    with ScratchSpace() as scratch:
        valid_queries = scratch.save(_filter_valid_vectors(queries))
        valid_candidates = scratch.save(_filter_valid_vectors(candidates))
        num_blocks = ceil(valid_queries.size / block_size) or 1
        num_shards = ceil(valid_candidates.size / shard_size) or 1
        query_blocks = valid_queries.rows.withColumn(
            "block", pmod(F.hash("vec_id"), lit(num_blocks))
        )
        candidate_shards = valid_candidates.rows.withColumn(
            "shard", pmod(F.hash("vec_id"), lit(num_shards))
        )
        search = partial(
            _search_shard_range, blocks=num_blocks, k=k, skip_own_id=skip_own_id
        )

        matches, next_shard = (
            search(
                query_blocks.withColumn("floor", lit(NO_SCORE)), candidate_shards, 0, 1
            ),
            1,
        )
        while next_shard < num_shards:
            top_k = scratch.save(_top_k_matches(matches, k)).rows
            thresholds = top_k.filter(col("rank") == k).select("query_id", "score")
            bounded_queries = query_blocks.join(
                thresholds.toDF("vec_id", "floor"), "vec_id", "left"
            )
            end = min(num_shards, next_shard * _ROUND_GROWTH_FACTOR)
            matches, next_shard = (
                top_k.drop("rank").union(
                    search(bounded_queries, candidate_shards, next_shard, end)
                ),
                end,
            )
        return save(_top_k_matches(matches, k), "matches").rows


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squares = transform("vector", lambda component: F.pow(component, 2))
    squared_norm = aggregate(squares, lit(0.0), lambda total, square: total + square)
    return (
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _search_shard_range(
    queries: DataFrame,
    candidates: DataFrame,
    first: int,
    end: int,
    blocks: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Search every shard in [`first`, `end`) with every query block."""

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(block, shard, k, skip_own_id)
            if block and shard
            else _MATCH_SCHEMA.empty_table()
        )

    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(first), lit(end - 1)))
    )
    replicated_candidates = candidates.filter(
        col("shard").between(first, end - 1)
    ).withColumn("block", explode(sequence(lit(0), lit(blocks - 1))))
    cogrouped = replicated_queries.groupBy("shard", "block").cogroup(
        replicated_candidates.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    queries, vectors = _to_padded_matrices(block["vector"], shard["vector"])
    query_ids = block["vec_id"].to_numpy()
    thresholds = block["floor"].fill_null(NO_SCORE).to_numpy()
    search = TopKSearch(queries, thresholds, k, query_ids if skip_own_id else None)
    search.run(BallTreeNode(vectors, shard["vec_id"].to_numpy()))
    query_indices, _ = match_indices = np.nonzero(search.scores > NO_SCORE)
    return pa.table(
        [
            query_ids[query_indices],
            search.ids[match_indices],
            search.scores[match_indices],
        ],
        schema=_MATCH_SCHEMA,
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths_by_column = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(column_lengths.max() for column_lengths in lengths_by_column)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in list_arrays]
    for matrix, vectors, lengths in zip(matrices, list_arrays, lengths_by_column):
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrices
