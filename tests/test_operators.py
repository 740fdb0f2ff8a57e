"""Test the generic operators against reference results computed in Python."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
)

from editwake.operators import graphs, running
from editwake.operators.joins import BROADCAST_ROWS_SETTING, find_hot_keys, lookup_join
from editwake.operators.similarity import (
    proposed_pairs,
    order_items_by_frequency,
    find_similar_sets,
)
from editwake.workspace import SizedFrame, save
from tests.support.compare import sorted_column_values, collect_tuples
from tests.support.costs import rows_written
from tests.support.rows import make_df_from_tuples
from tests.support.session import force_large_table_paths, settings


def make_skewed_df(spark, num_rows: int):
    """Build a skewed DataFrame in which every other row has key 0."""
    return spark.range(num_rows).withColumn("key", col("id") * (col("id") % 2))


def largest_share(df, group_col) -> float:
    group_sizes = sorted_column_values(df.groupBy(group_col).count(), "count")
    return group_sizes[-1] / sum(group_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [0] * 30 + [1] * 30 + [None] * 30 + [2, 3]
    df = make_df_from_tuples(spark, enumerate(keys), "id LONG, key LONG")
    lookup_df = make_df_from_tuples(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key LONG, name STRING"
    )
    with force_large_table_paths(spark):
        salted_rows = collect_tuples(
            lookup_join(df, SizedFrame(lookup_df, 4, text_bytes=4), ["key"], how)
        )
    assert Counter(salted_rows) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )


def test_hot_key_is_detected_and_spread_across_partitions(spark):
    df = make_skewed_df(spark, 300_000)
    assert len(find_hot_keys(df, ["key"])) == 1
    lookup = SizedFrame(spark.range(300_000).toDF("key"), 300_000, text_bytes=0)
    with force_large_table_paths(spark):
        assert (
            largest_share(lookup_join(df, lookup, ["key"]), spark_partition_id()) < 0.3
        )


def test_duplicate_rows_are_spread_across_partitions(spark):
    df = spark.range(400_000, numPartitions=64).select((col("id") * 0).alias("key"))
    lookup = SizedFrame(spark.range(9).toDF("key"), 9, text_bytes=0)
    with force_large_table_paths(spark):
        assert (
            largest_share(lookup_join(df, lookup, ["key"]), spark_partition_id()) < 0.3
        )


def is_broadcast(lookup_df) -> bool:
    joined_df = lookup_join(
        lookup_df.sparkSession.range(3), save(lookup_df, "lookup"), ["id"]
    )
    return "strategy=broadcast" in joined_df._jdf.queryExecution().analyzed().toString()


def test_broadcast_hint_respects_row_threshold(spark):
    with settings(spark, {BROADCAST_ROWS_SETTING: "10"}):
        assert is_broadcast(spark.range(10)) and not is_broadcast(spark.range(11))


def test_no_broadcast_hint_for_few_rows_with_large_strings(spark):
    small_df, large_df = (
        spark.range(40).withColumn("title", repeat(lit("x"), n)) for n in (9, 2**20)
    )
    assert is_broadcast(small_df) and not is_broadcast(large_df)


def test_no_broadcast_hint_for_few_rows_with_large_arrays(spark):
    array_cols = (array_repeat(struct("id"), length) for length in (9, 2**16))
    small_df, large_df = (
        spark.range(40).withColumn("spans", spans) for spans in array_cols
    )
    assert is_broadcast(small_df) and not is_broadcast(large_df)


@pytest.mark.parametrize("reach", [100, 10**18], ids=["dense", "sparse"])
def test_running_aggregates_span_block_boundaries(spark, reach):
    rng = random.Random(2)
    positions = rng.sample(range(-reach, reach), k=200)
    rows = [
        (rng.choice("aaaabc"), pos, rng.choice([None, rng.randint(-9, 9)]))
        for pos in positions
    ]
    df = make_df_from_tuples(spark, rows, "name STRING, at LONG, value LONG")
    with force_large_table_paths(spark):
        blocks_df = running.split_into_blocks(df, ["name"], ["at"])
        assert len(set(sorted_column_values(blocks_df, running.BLOCK))) == 8
        assert largest_share(blocks_df, struct("name", running.BLOCK)) < 0.2
        result_df = running.with_running_aggregates(
            df,
            ["name"],
            ["at"],
            sum_before=running.sum_before("value"),
            sum_after=running.sum_after("value"),
            max_before=running.max_before("value"),
            min_after=running.min_after("value"),
        )
        actual = collect_tuples(result_df.select("name", "at", *result_df.columns[-4:]))

    def compute_expected_row(name, current_pos):
        non_null_values = [
            (pos, v) for row_name, pos, v in rows if row_name == name and v is not None
        ]
        preceding = [v for pos, v in non_null_values if pos < current_pos]
        following = [v for pos, v in non_null_values if pos > current_pos]
        extrema = max(preceding, default=None), min(following, default=None)
        return name, current_pos, sum(preceding), sum(following), *extrema

    assert Counter(actual) == Counter(
        compute_expected_row(name, pos) for name, pos, _ in rows
    )


def test_connected_components_on_long_path_star_and_pair(spark):
    components = [list(range(200)), list(range(300, 340)), [-5, 900]]
    star_edges = [(leaf, 339) for leaf in components[1]]
    edges = [
        *pairwise(components[0]),
        *star_edges,
        components[2],
        (900, -5),
        (700, 700),
    ]
    labels_df = graphs.connected_components(
        make_df_from_tuples(spark, edges, "a LONG, b LONG")
    ).rows
    actual = collect_tuples(
        labels_df.groupBy("label").agg(sort_array(collect_list("node")))
    )
    assert sorted(members for _, members in actual) == sorted(components)
    assert all(label in members for label, members in actual)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_dangling_and_isolated_nodes(spark, iterations):
    nodes = ["", "n", "hub", "dead end", "loner"]
    edges = [("", "hub"), ("n", "hub"), ("hub", ""), ("hub", "dead end")]
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(iterations):
        contributions = Counter()
        for node, score in scores.items():
            targets = [target for source, target in edges if source == node] or nodes
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {node: 0.15 / 5 + 0.85 * contributions[node] for node in nodes}
    ranks_df = graphs.page_rank(
        make_df_from_tuples(spark, [(node,) for node in nodes], "node STRING"),
        make_df_from_tuples(spark, edges, "source STRING, target STRING"),
        iterations,
    )
    assert dict(collect_tuples(ranks_df)) == pytest.approx(scores)


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = [(left, right) for left in (0, 1) for right in (0, 1)]
    path_edges = [(left, right) for left in range(2, 6) for right in (left - 1, left)]
    edges = save(
        make_df_from_tuples(spark, core_edges + path_edges, "left LONG, right LONG"),
        "links",
    )
    assert (
        sorted(collect_tuples(graphs.bipartite_core(edges, 2).select("left", "right")))
        == core_edges
    )
    assert graphs.bipartite_core(edges, 3).isEmpty()


def test_pruning_does_not_rewrite_large_core_in_every_iteration(spark):
    core_edges = [(-left, -right) for left in range(50) for right in range(50)]
    path_edges = [(left, right) for left in range(1, 9) for right in (left - 1, left)]
    edges = save(
        make_df_from_tuples(spark, core_edges + path_edges, "left LONG, right LONG"),
        "links",
    )
    assert rows_written(spark, lambda: graphs.bipartite_core(edges, 2)) < 5 * len(
        core_edges
    )


def test_resolve_roots_on_deep_and_wide_trees(spark):
    deep_tree = [("deep", node, node - 1, 2) for node in range(1, 300)]
    wide_tree = [("wide", node, 0, 1) for node in range(1, 9)]
    parents_df = make_df_from_tuples(
        spark,
        deep_tree + wide_tree,
        "tree STRING, node LONG, ancestor LONG, distance LONG",
    )
    roots_df = graphs.resolve_roots(parents_df, ["tree"]).rows
    assert (
        sorted(collect_tuples(roots_df))
        == [("deep", node, 0, 2 * node) for node in range(1, 300)] + wide_tree
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    sets = {
        f"s{n:03}": {0, *rng.choices(range(14), k=rng.randint(1, 12))}
        for n in range(120)
    }
    sets["twin"] = sets["s000"] = sets["s000"] | {97, 98, 99}
    members = [(owner, item) for owner, items in sets.items() for item in items]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    pairs_df = find_similar_sets(
        make_df_from_tuples(spark, members, "owner STRING, item LONG"), 3, threshold
    )
    assert sorted(collect_tuples(pairs_df)) == expected


def test_frequent_items_do_not_cause_all_pairs_comparison(spark):
    rng = random.Random(5)
    item_sets = [frozenset(rng.sample(range(100), k=4)) for _ in range(20_000)]
    members = [
        (n, item) for n, items in enumerate(item_sets) for item in (*items, 100 + n)
    ]
    ranked_df = save(
        order_items_by_frequency(
            make_df_from_tuples(spark, members, "owner LONG, item LONG"), 5
        ),
        "ranked",
    ).rows
    candidate_pairs = collect_tuples(
        proposed_pairs(ranked_df, 5, Fraction(1, 2)).rows.select("small", "large")
    )
    num_similar_pairs = sum(
        count * (count - 1) // 2 for count in Counter(item_sets).values()
    )
    assert (
        sum(item_sets[a] == item_sets[b] for a, b in candidate_pairs)
        == num_similar_pairs
        > 0
    )
    assert len(candidate_pairs) < 2 * len(item_sets)
