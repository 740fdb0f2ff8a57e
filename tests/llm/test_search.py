"""Tests for exact top-k search against a brute-force reference that scores every pair."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from editwake.definitions import load_sql_statement
from editwake.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from editwake.llm.queries import nearest_vectors
from editwake.llm.search import quantize, top_inner_products
from tests.llm.support import run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        others = {n: vector for n, vector in candidates.items() if n != query_id}
        scores = sorted(
            (-sum(a * b for a, b in zip(query, others[n])), n) for n in others
        )
        rows += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scores[:k], start=1)
        ]
    return rows


def test_top_k_with_ties_across_shards_and_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (900, 3)).tolist())
    )
    vectors |= {n: [2, 2, 2] for n in range(0, 900, 3)}
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    result_df = top_inner_products(
        df.filter("vec_id < 20"), df, shard_size=40, block_size=8
    )
    queries = {n: vectors[n] for n in range(20)}
    assert sorted(result_df.collect()) == brute_force_top_k(queries, vectors, 10)


@pytest.mark.parametrize("spread", [3, 2**27], ids=["ties", "beyond_floats"])
def test_deep_ball_tree_matches_brute_force(spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, (5_000, 4))
    search = TopKSearch(vectors[:30], np.full(30, NO_SCORE), 5, own=np.arange(30))
    search.run(BallTreeNode(vectors, np.arange(len(vectors))))
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = brute_force_top_k(
        {n: vectors_by_id[n] for n in range(30)}, vectors_by_id, 5
    )
    assert list(zip(search.ids.flat, search.scores.flat)) == [
        row[2:] for row in expected
    ]


def test_search_prunes_using_bounds_and_shared_thresholds(monkeypatch):
    vectors = np.random.default_rng(2).integers(-1_000, 1_000, (20_000, 2))
    tree = BallTreeNode(vectors, np.arange(len(vectors)))
    score_calls = []
    original_score = TopKSearch._score
    monkeypatch.setattr(
        TopKSearch, "_score", lambda *args: score_calls.append(original_score(*args))
    )
    TopKSearch(vectors[:1], np.array([10**8]), 3, None).run(tree)
    assert not score_calls
    TopKSearch(vectors[:1], np.array([NO_SCORE]), 3, None).run(tree)
    assert 0 < len(score_calls) < 10


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1, 2], 2: [5], 3: [], 4: [-1, -1, 9]}
    edge_case_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (1, [1, 2]),
        (2, [4, 4]),
    ]
    df = spark.createDataFrame([*valid_vectors.items(), *edge_case_rows], VECTOR_SCHEMA)
    df = df.withColumns(
        {name: lit("own") for name in ("shard", "block", "floor", "score")}
    )
    assert sorted(top_inner_products(df, df).collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert top_inner_products(df.limit(0), df).collect() == []
    assert top_inner_products(df, df.limit(0)).collect() == []


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    values = [-0.0001, 0.5, float("nan"), float("inf"), 1e38, None]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize(col("embedding"))).first()[0] == [-1, 512, *[None] * 4]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir, load_sql_statement("editwake.llm", "nearest_vectors")
    )
    assert (
        sorted(nearest_vectors(spark, sample_dir).collect()) == sorted(expected) != []
    )
