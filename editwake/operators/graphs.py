"""Graph algorithms implemented as iterative joins.

Iterations are checkpointed to shared storage, which truncates lineage and limits recomputation
after executor loss to the work since the last checkpoint. High-degree nodes are salted wherever
edges are joined on a node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from editwake.operators.joins import find_hot_keys, lookup_join, salted_join
from editwake.workspace import SizedFrame, MaterializedFrame, ScratchSpace, save

_CHECKPOINT_INTERVAL = 5

# ID of the virtual node in `page_rank`; real node IDs start at 0.
_VIRTUAL_NODE_ID = -1


def connected_components(edges: DataFrame) -> SizedFrame:
    """Assign each node of the undirected edges (`a`, `b`) a component representative as `label`.

    Each iteration contracts every node into the minimum-hash node within two hops, until no edges
    remain (Lacki, Mirrokni and Wlodarczyk, 2018). A star collapses in one iteration, and any graph
    shrinks by a constant factor. Nodes with only self-loops are excluded.
    """
    with ScratchSpace() as scratch:
        contractions: list[SizedFrame] = []
        graph = save(_canonicalize_edges(edges), "edges")
        while graph.size or not contractions:
            contractions.append(
                scratch.save(
                    _min_hash_within_two_hops(graph, seed=len(contractions)), "merges"
                )
            )
            relabelled = graph.rows
            for endpoint in ("a", "b"):
                labels = contractions[-1].renamed(endpoint, f"new_{endpoint}")
                relabelled = lookup_join(
                    relabelled, labels, [endpoint], keyed_like=graph.rows
                )
            graph = graph.replace_with(
                _canonicalize_edges(relabelled.select("new_a", "new_b"))
            )
        graph.files.remove()

        labels = contractions.pop()
        for prev_labels in reversed(contractions):
            labels = _compose_labels(prev_labels, labels)
        return save(labels.rows, "labels")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order endpoints so that `a` < `b`, dropping self-loops and duplicate edges."""
    ordered = edges.select(least(*edges.columns), greatest(*edges.columns)).toDF(
        "a", "b"
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _min_hash_within_two_hops(graph: SizedFrame, seed: int) -> DataFrame:
    """Label each `node` with the minimum-hash node within two hops."""
    adjacency = graph.rows.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_label = min_by("label", xxhash64("label", lit(seed))).alias("label")
    one_hop = (
        adjacency.withColumn("label", explode(array(*adjacency.columns)))
        .groupBy("node")
        .agg(min_label)
    )
    neighbour_labels = graph.bounding(
        one_hop.withColumnRenamed("node", "neighbour"), times=2
    )
    return (
        lookup_join(adjacency, neighbour_labels, ["neighbour"])
        .groupBy("node")
        .agg(min_label)
    )


def _compose_labels(labels: SizedFrame, next_labels: SizedFrame) -> SizedFrame:
    """Map each node's `label` through `next_labels`, leaving unmatched labels unchanged."""
    joined = lookup_join(
        labels.rows, next_labels.renamed("label", "next"), ["label"], "left"
    )
    return labels.bounding(
        joined.select("node", coalesce("next", "label").alias("label"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over distinct (`source`, `target`) edges.

    Dangling nodes distribute their score across all nodes. A virtual node collects the mass to be
    redistributed uniformly in the next iteration. Each iteration is then one join and one sum over
    fixed weighted edges between integer IDs, with no total collected to the driver in between.
    """
    endpoints = nodes.select("node", lit(0).alias("degree")).union(
        edges.select("source", lit(1))
    )
    out_degrees = endpoints.groupBy("node").agg(F.sum("degree").alias("degree"))
    indexed_nodes = save(
        out_degrees.withColumn("id", monotonically_increasing_id()), "nodes"
    )
    weights = save(
        _build_transition_weights(indexed_nodes, edges, damping), "rank_weights"
    ).rows
    hot_keys = find_hot_keys(weights, ["id"])

    def propagate_scores(scores: DataFrame) -> DataFrame:
        # Use a hash join to avoid re-sorting the same edges in every iteration.
        contributions = salted_join(
            weights, scores.hint("shuffle_hash"), ["id"], hot_keys
        )
        new_score = F.sum(col("score") * col("weight"))
        return contributions.groupBy(col("target_id").alias("id")).agg(
            new_score.alias("score")
        )

    # Initialize the scores by distributing a mass of 1 from the virtual node.
    scores = (
        weights.filter(col("id") == _VIRTUAL_NODE_ID)
        .select("target_id", "weight")
        .toDF("id", "score")
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = save(scores, "scores").rows
        scores = propagate_scores(scores)
    return indexed_nodes.rows.join(scores, "id").select("node", "score")


def _build_transition_weights(
    nodes: SizedFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition `weight` from each `id` to `target_id`, including the virtual node."""
    indexed_edges = edges
    for endpoint in ("source", "target"):
        node_lookup = nodes.renamed(endpoint, f"{endpoint}_degree", f"{endpoint}_id")
        indexed_edges = lookup_join(
            indexed_edges, node_lookup, [endpoint], keyed_like=edges
        )
    edge_weights = indexed_edges.select(
        col("source_id").alias("id"),
        "target_id",
        "target_degree",
        (damping / col("source_degree")).alias("weight"),
    )
    teleport_weights = nodes.rows.select(
        lit(_VIRTUAL_NODE_ID), "id", "degree", lit(1 / max(nodes.size, 1))
    )
    # Credit the virtual node with the incoming mass that the target will not pass along its edges.
    virtual_weight = col("weight") * when(
        col("target_degree") > 0, 1 - damping
    ).otherwise(1.0)
    transitions = stack(
        lit(2),
        "target_id",
        "weight",
        lit(_VIRTUAL_NODE_ID).cast("long"),
        virtual_weight,
    )
    return (
        edge_weights.union(teleport_weights)
        .select("id", transitions.alias("target_id", "weight"))
        .groupBy("id", "target_id")
        .agg(F.sum("weight").alias("weight"))
    )


def bipartite_core(edges: SizedFrame, min_degree: int) -> DataFrame:
    """Return the k-core (k = `min_degree`) of a bipartite graph of distinct two-column edges.

    Each iteration decrements the `degree` of the neighbours of newly removed nodes in a state table
    of the nodes affected so far. Edges are rewritten only once the state writes have cost as much,
    so peeling a long chain off a large core does not rewrite the core in every iteration.
    """
    sides = edges.rows.columns
    # Represent each node as a struct with one field per side, null for the opposite side.
    endpoints = [
        struct(*(when(lit(s == side), col(s)).alias(s) for s in sides))
        for side in sides
    ]
    adjacency = edges.rows.select(
        stack(lit(2), *endpoints, *reversed(endpoints)).alias("node", "neighbour")
    )
    remaining = None
    while True:
        with ScratchSpace() as scratch:
            degrees = scratch.save(
                adjacency.groupBy("node").agg(count("*").alias("degree"))
            )
            with_degrees = scratch.save(
                lookup_join(adjacency, degrees, ["node"]), "steps"
            )
            state, converged = _peel_low_degree_nodes(
                with_degrees, degrees.rows, min_degree
            )
            removed = state.bounding(
                state.rows.filter(col("degree") < min_degree).select("node")
            )
            adjacency = with_degrees.rows.drop("degree")
            for endpoint in ("neighbour", "node"):
                adjacency = lookup_join(
                    adjacency,
                    removed.renamed(endpoint),
                    [endpoint],
                    "left_anti",
                    with_degrees.rows,
                )
            remaining = (
                remaining.replace_with(adjacency)
                if remaining
                else save(adjacency, "core")
            )
            state.files.remove()
        adjacency = remaining.rows
        if converged:
            return adjacency.select(
                f"node.{sides[0]}", f"neighbour.{sides[1]}"
            ).dropna()


def _peel_low_degree_nodes(
    adjacency: SizedFrame, degrees: DataFrame, min_degree: int
) -> tuple[MaterializedFrame, bool]:
    """Peel low-degree nodes until none remain or the write budget is spent; return (state, converged)."""
    should_remove = (col("degree") < min_degree).alias("going")
    state = save(degrees.select("*", should_remove).filter("going"), "ledger")
    rows_written = 0
    while rows_written <= adjacency.size:
        frontier = state.rows.filter("going").select(col("node").alias("neighbour"))
        if frontier.isEmpty():
            return state, True
        affected_edges = lookup_join(
            adjacency.rows, state.bounding(frontier), ["neighbour"]
        )
        decrements = affected_edges.select("node", "degree", lit(1).alias("lost"))
        next_state = (
            decrements.union(state.rows.select("node", "degree", lit(0)))
            .groupBy("node")
            .agg(
                F.min("degree").alias("before"),
                (F.min("degree") - F.sum("lost")).alias("degree"),
            )
            .select(
                "node",
                "degree",
                (should_remove & (col("before") >= min_degree)).alias("going"),
            )
        )
        state = state.replace_with(next_state)
        rows_written += state.size
    return state, False


def resolve_roots(parents: DataFrame, group_cols: Sequence[str]) -> SizedFrame:
    """Resolve each `node`'s `ancestor` to its root, summing `distance` along the path.

    The rows must form a forest within each group; roots have no row. Pointer jumping doubles the
    hops covered in each iteration, so a chain of n nodes takes log2(n) iterations.
    """
    join_key = [*group_cols, "ancestor"]
    initial = parents.select(
        *group_cols, "node", "ancestor", "distance", lit(True).alias("climbing")
    )
    ancestors = save(initial, "ancestors")
    while not ancestors.rows.filter("climbing").isEmpty():
        next_ancestors = ancestors.renamed(
            *join_key, "further", "further_distance", "further_climbing"
        )
        updated = lookup_join(ancestors.rows, next_ancestors, join_key, "left").select(
            *group_cols,
            "node",
            coalesce("further", "ancestor").alias("ancestor"),
            (col("distance") + zeroifnull("further_distance")).alias("distance"),
            # A node is resolved once its ancestor is a root or is already resolved.
            coalesce("further_climbing", lit(False)).alias("climbing"),
        )
        ancestors = ancestors.replace_with(updated)
    return ancestors.bounding(ancestors.rows.drop("climbing"))
