"""Graph analysis of editors connected by shared pages and revisions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, zeroifnull

from editwake.operators.changes import filter_complete_edits, editor_pages
from editwake.operators.communities import find_communities
from editwake.operators.graphs import bipartite_core, connected_components, page_rank
from editwake.operators.joins import lookup_join
from editwake.operators.similarity import find_similar_sets
from editwake.sources.tables import read_table
from editwake.workspace import save


def find_editor_components(stored_changes: DataFrame) -> DataFrame:
    """Return each editor's connected component, identified by its minimum page ID.

    Each editor is contracted into their lowest-ID page, which reduces the editor-page graph
    to a page-only graph.
    """
    edges = save(editor_pages(stored_changes), "editor_pages").rows
    editor_min_pages = save(
        edges.groupBy("username").agg(F.min("pageId").alias("node")), "anchors"
    )
    page_edges = lookup_join(edges, editor_min_pages, ["username"]).select(
        "pageId", "node"
    )
    labels = connected_components(page_edges.toDF("a", "b"))

    def with_component_label(nodes: DataFrame) -> DataFrame:
        joined = lookup_join(nodes, labels, ["node"], "left")
        return joined.withColumn("label", coalesce("label", "node"))

    editors = with_component_label(editor_min_pages.rows)
    pages = with_component_label(edges.select(col("pageId").alias("node")).distinct())
    components = (
        editors.unionByName(pages, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.min("node").alias("component"),
            count("username").alias("editors"),
            count_if(col("username").isNull()).alias("pages"),
        )
    )
    return lookup_join(editors, save(components, "circles"), ["label"]).drop(
        "label", "node"
    )


def compute_editor_pagerank(
    stored_changes: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute editor PageRank, with edges from each revision's author to its parent's author."""
    edits = filter_complete_edits(stored_changes)

    def select_revision_editors(editor_alias: str, revision_column: str) -> DataFrame:
        revision_editors = edits.select(
            "pageId", revision_column, "username"
        ).distinct()
        return revision_editors.toDF("page", "revision", editor_alias)

    editor_pairs = (
        select_revision_editors("source", "old_revisionId")
        .join(select_revision_editors("target", "revisionId"), ["page", "revision"])
        .filter(col("source") != col("target"))
    )
    edges = save(editor_pairs.select("source", "target").distinct(), "links").rows
    nodes = edits.select(col("username").alias("node"))
    in_degrees = edges.groupBy(col("target").alias("node")).count()
    return (
        page_rank(nodes, edges, iterations)
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("username"),
            "score",
            zeroifnull("count").alias("followers"),
        )
    )


def find_k_core_editors(stored_changes: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the editors in the k-core of the editor-page graph, where k is `min_degree`."""
    edges = save(editor_pages(stored_changes), "editor_pages")

    def count_pages_per_editor(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("username").agg(count("*").alias(output_column))

    core_editors = count_pages_per_editor(
        bipartite_core(edges, min_degree), "core_pages"
    )
    return core_editors.join(count_pages_per_editor(edges.rows, "pages"), "username")


def communities(stored_changes: DataFrame) -> DataFrame:
    """Return each editor's community, named after the member who edited the most pages."""
    editors = find_communities(save(editor_pages(stored_changes), "editor_pages"))
    highest_degree_editor = F.min(struct(-col("degree"), "username"))["username"]
    community_stats = editors.rows.groupBy("label").agg(
        highest_degree_editor.alias("community"), count("*").alias("editors")
    )
    return lookup_join(
        editors.rows, editors.bounding(community_stats), ["label"]
    ).select("username", "community", "editors")


def find_similar_editor_pairs(
    stored_changes: DataFrame, min_pages: int = 5, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return editor pairs whose page sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        editor_pages(stored_changes).toDF("owner", "item"), min_pages, threshold
    )
    return pairs.toDF("editor_a", "editor_b", "shared_pages", "similarity")


def editor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of editors in `stored_changes`."""
    return find_editor_components(read_table(spark, data_dir, "stored_changes"))


def editor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores for the editors in `stored_changes`."""
    return compute_editor_pagerank(read_table(spark, data_dir, "stored_changes"))


def editor_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core editors in `stored_changes`."""
    return find_k_core_editors(read_table(spark, data_dir, "stored_changes"))


def editor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect editor communities in `stored_changes` based on shared pages."""
    return communities(read_table(spark, data_dir, "stored_changes"))


def similar_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts in `stored_changes` that may belong to the same person."""
    return find_similar_editor_pairs(read_table(spark, data_dir, "stored_changes"))
