"""Editor-page community detection by optimizing bipartite modularity (Barber, 2007).

Each editor starts in a singleton community. Pages and editors alternately move to the community
where their edge count most exceeds the expected count. Single-node moves soon reach a local
optimum, so whole communities are merged between steps by the same criterion. Editor pairs are
never generated, so each iteration is linear in the number of edges regardless of page degree.

Edges are partitioned once by each endpoint and are not reshuffled. Each step shuffles one side's
nodes to their edges, which send the community labels as messages to the other side. Editors and
communities use small integer IDs, which compress far better in a shuffle than names or hashes.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from editwake.operators.joins import get_hot_key_threshold, find_hot_keys, shuffled_join
from editwake.operators.running import sum_before, with_running_aggregates
from editwake.workspace import SizedFrame, MaterializedFrame, ScratchSpace, cached, save

_EDITOR, _PAGE = "username", "pageId"
_LINKS_PER_TASK = 500_000


def find_communities(
    edges: SizedFrame, scale: int | None = None, tolerance: float = 1e-4
) -> SizedFrame:
    """Return each editor's `degree` and community `label` from distinct (`username`, `pageId`) edges.

    Iterates until modularity improves by less than `tolerance`, then uses the best iteration.
    `scale` is the total edge count assumed by the null model. It defaults to the actual count,
    so communities grow with the wiki; a fixed value keeps their size constant.
    """
    with ScratchSpace() as scratch:
        editor_ids = scratch.save(_assign_editor_ids(edges.rows), "editors").rows
        indexed_edges = scratch.save(_with_degrees(edges.rows, editor_ids), "links")
        with _optimize_modularity(
            indexed_edges, scale or max(edges.size, 1), tolerance
        ) as votes:
            labels = _select_chosen_labels(votes.rows).select(
                col("node").alias("editor"), "label"
            )
            return save(
                shuffled_join(editor_ids, labels, ["editor"]).drop("editor"),
                "communities",
            )


def _assign_editor_ids(edges: DataFrame) -> DataFrame:
    """Return each editor's `degree` and ID. IDs break ties, so they are ordered by username hash."""
    editors = edges.groupBy(_EDITOR).agg(count("*").alias("degree"))
    hashed = editors.withColumn("lot", xxhash64(_EDITOR))
    return with_running_aggregates(
        hashed, [], ["lot", _EDITOR], editor=sum_before(lit(1))
    ).drop("lot")


def _with_degrees(edges: DataFrame, editor_ids: DataFrame) -> DataFrame:
    """Return each edge's `editor` and `page`, with the degree of both endpoints."""
    page_degrees = edges.groupBy(_PAGE).agg(count("*").alias("page_degree"))
    joined = shuffled_join(
        edges, editor_ids, [_EDITOR], find_hot_keys(edges, [_EDITOR])
    ).drop(_EDITOR)
    joined = shuffled_join(joined, page_degrees, [_PAGE], find_hot_keys(edges, [_PAGE]))
    return joined.withColumnsRenamed({_PAGE: "page", "degree": "editor_degree"})


def _optimize_modularity(
    edges: SizedFrame, scale: int, tolerance: float
) -> MaterializedFrame:
    """Iterate to convergence and return the editor votes with the highest modularity."""
    with _cache_partitioned_links(
        edges, "editor", "page"
    ) as to_pages, _cache_partitioned_links(edges, "page", "editor") as to_editors:
        # Materialize both caches first; joins can only reuse their partitioning once computed.
        to_pages.union(to_editors).count()
        initial_messages = edges.rows.select(
            "page", "page_degree", "editor", "editor_degree"
        )
        pages = _assign_page_communities(
            initial_messages.toDF("node", "degree", "label", "volume"), scale
        )
        best_votes, prev_modularity = None, -inf
        while True:
            with pages:
                votes = save(
                    _vote_on_labels(_propagate_labels(to_editors, pages.rows), scale),
                    "votes",
                )
                gain = (
                    votes.rows.filter(_is_chosen())
                    .agg(F.sum(_modularity_gain(scale)))
                    .first()[0]
                )
                modularity = (gain or 0) / max(edges.size, 1)
                improvement, prev_modularity = modularity - prev_modularity, modularity
                best_votes, discarded = (
                    (votes, best_votes) if improvement > 0 else (best_votes, votes)
                )
                if discarded:
                    discarded.files.remove()
                if improvement < tolerance:
                    return best_votes
                merged = save(
                    _merge_communities(votes.rows, pages.rows, scale),
                    "merged_communities",
                )
            with merged:
                pages = _assign_page_communities(
                    _propagate_labels(to_pages, merged.rows), scale
                )


def _max_salt(degree_col: str, df: DataFrame) -> Column:
    """Return a node's maximum salt. Its edges are salted from 0 to this value to avoid skew."""
    return floor(col(degree_col) / get_hot_key_threshold(df))


def _cache_partitioned_links(
    edges: SizedFrame, source: str, target: str
) -> AbstractContextManager[DataFrame]:
    """Cache edges with their target `node` and its `degree`, partitioned by `source` and `part`."""
    salt = pmod(xxhash64(target), _max_salt(f"{source}_degree", edges.rows) + 1)
    salted_edges = edges.rows.select(source, salt, target, f"{target}_degree")
    parallelism = salted_edges.sparkSession.sparkContext.defaultParallelism
    return cached(
        salted_edges.toDF("source", "part", "node", "degree").repartition(
            max(parallelism, edges.size // _LINKS_PER_TASK), "source", "part"
        )
        # Outgoing messages inherit this sort order, which gives the best compression.
        .sortWithinPartitions("degree", "node")
    )


def _community_volumes(members: DataFrame) -> DataFrame:
    """Compute each community's `volume`, the sum of its members' degrees."""
    return members.groupBy("label").agg(F.sum("degree").alias("volume"))


def _propagate_labels(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Emit one message per cached edge, with the label and volume of its source's community."""
    with_volumes = shuffled_join(
        sources,
        _community_volumes(sources),
        ["label"],
        find_hot_keys(sources, ["label"]),
    )
    salts = explode(sequence(lit(0), _max_salt("degree", sources))).alias("part")
    replicated_sources = with_volumes.select(
        col("node").alias("source"), salts, "label", "volume"
    )
    messages = shuffled_join(edges, replicated_sources, ["source", "part"])
    return messages.select("node", "degree", "label", "volume")


def _modularity_gain(scale: int) -> Column:
    """Return the observed minus the expected edge count between a node and a community."""
    return col("count") - col("degree") * (col("volume") / scale)


def _vote_on_labels(messages: DataFrame, scale: int) -> DataFrame:
    """Return each node's edge `count` per community, with the highest-gain label as `choice`.

    Messages are grouped by node in a single shuffle. Hot nodes are pre-aggregated to avoid skew.
    """
    is_hot = col("degree") >= get_hot_key_threshold(messages)
    window = Window.partitionBy("node").orderBy(
        desc(_modularity_gain(scale)), desc("label")
    )
    regular_choice = first("label").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    regular_counts = (
        messages.filter(~is_hot).repartition("node").groupBy(messages.columns).count()
    )
    hot_counts = messages.filter(is_hot).groupBy(messages.columns).count()
    best_label = F.max(struct(_modularity_gain(scale), "label"))["label"]
    hot_choices = broadcast(hot_counts.groupBy("node").agg(best_label.alias("choice")))
    return regular_counts.withColumn("choice", regular_choice).unionByName(
        hot_counts.join(hot_choices, "node")
    )


def _is_chosen() -> Column:
    return col("label") == col("choice")


def _select_chosen_labels(votes: DataFrame) -> DataFrame:
    return votes.filter(_is_chosen()).select("node", "degree", "label")


def _assign_page_communities(messages: DataFrame, scale: int) -> MaterializedFrame:
    return save(
        _select_chosen_labels(_vote_on_labels(messages, scale)), "page_communities"
    )


def _merge_communities(votes: DataFrame, pages: DataFrame, scale: int) -> DataFrame:
    """Relabel editors, merging each community into its highest-gain neighbour if that is larger."""
    editors = _select_chosen_labels(votes)
    hot_keys = find_hot_keys(
        votes.select(explode(array("label", "choice")).alias("label")), ["label"]
    )
    gain = col("count") - col("own.volume") * (col("other.volume") / (2 * scale))
    merge_targets = (
        _count_community_links(
            votes, _community_volumes(editors.union(pages)), hot_keys
        )
        .filter(gain > 0)
        .groupBy("own")
        .agg(F.max(struct(gain, "other"))["other"].alias("other"))
        .filter(col("own") < col("other"))
        .select("own.label", col("other.label").alias("joins"))
    )
    joined = shuffled_join(editors, merge_targets, ["label"], hot_keys, "left")
    return joined.select("node", "degree", coalesce("joins", "label").alias("label"))


def _count_community_links(
    votes: DataFrame, volumes: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Count edges between communities `own` and `other`, each a (volume, label) struct.

    The editor votes already count every edge, so the edges are not scanned again.
    """
    sides = {"low": least("label", "choice"), "high": greatest("label", "choice")}
    cross_community_votes = votes.filter(~_is_chosen()).withColumns(sides)
    pairs = cross_community_votes.groupBy(*sides).agg(F.sum("count").alias("count"))
    for side in sides:
        pairs = shuffled_join(
            pairs, volumes.toDF(side, f"{side}_volume"), [side], hot_keys
        )
    low, high = (
        struct(col(f"{side}_volume").alias("volume"), col(side).alias("label"))
        for side in sides
    )
    directions = (
        struct(a.alias("own"), b.alias("other")) for a, b in [(low, high), (high, low)]
    )
    return pairs.select(inline(array(*directions)), "count")
