"""Page recommendations for editors, based on the pages their community edits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from editwake.functions.times import utc_literal
from editwake.operators.changes import editor_pages
from editwake.operators.communities import find_communities
from editwake.operators.frames import top_n_per_group
from editwake.operators.joins import find_hot_keys, shuffled_join
from editwake.operators.running import sum_before, with_running_aggregates
from editwake.sources.tables import read_table
from editwake.workspace import save

# Keeps communities at about a dozen editors regardless of wiki size; see `find_communities`.
_COMMUNITY_SCALE = 1_000
_POSITIONS_PER_CHUNK = 4_096

# A candidate list belongs to either one community (tier 0) or the whole wiki (tier 1).
_LIST_KEY = ["tier", "label"]


def recommend_pages(
    changes: DataFrame, top_n: int = 10, min_pages: int = 3
) -> DataFrame:
    """Recommend up to `top_n` new pages to each editor who has edited at least `min_pages`.

    Pages are ranked by editor count within the editor's community, then by overall editor count.
    For an editor with n pages, the top unedited pages are within the first n + `top_n` positions
    of those two lists, so the ranking is exact without cross joining editors and pages.
    """
    edges = save(editor_pages(changes), "editor_pages")
    editors = find_communities(edges, scale=_COMMUNITY_SCALE).rows
    candidates = save(_build_candidate_lists(edges.rows, editors), "page_lists")
    assignments = _assign_candidate_lists(
        editors.filter(col("degree") >= min_pages), candidates.rows, top_n
    )
    positions = _explode_list_positions(save(assignments, "readers").rows)
    join_key = [*_LIST_KEY, "place"]
    unedited_pages = (
        shuffled_join(
            positions, candidates.rows, join_key, find_hot_keys(positions, join_key)
        )
        .groupBy("username", "pageId")
        .agg(
            F.min(col("tier").cast("long") * candidates.size + col("place")).alias(
                "place"
            )
        )
        .join(edges.rows.hint("merge"), ["username", "pageId"], "left_anti")
    )
    top_pages = top_n_per_group(unedited_pages, ["username"], ["place"], top_n, "rank")
    return top_pages.select("username", "rank", "pageId")


def _build_candidate_lists(edges: DataFrame, editors: DataFrame) -> DataFrame:
    """Return the pages in each candidate list, with their zero-based position in `place`."""
    page_counts = edges.groupBy("pageId").agg((-count("*")).alias("by_editors"))
    community_counts = (
        shuffled_join(edges, editors, ["username"], find_hot_keys(edges, ["username"]))
        .groupBy("label", "pageId")
        .agg((-count("*")).alias("by_members"), lit(0).alias("tier"))
    )
    candidates = shuffled_join(
        community_counts, page_counts, ["pageId"], find_hot_keys(edges, ["pageId"])
    ).unionByName(
        page_counts.withColumns({"tier": lit(1), "label": lit(0), "by_members": lit(0)})
    )
    order_by = ["by_members", "by_editors", "pageId"]
    return with_running_aggregates(
        candidates, _LIST_KEY, order_by, place=sum_before(lit(1))
    ).select(*_LIST_KEY, "place", "pageId")


def _assign_candidate_lists(
    editors: DataFrame, candidates: DataFrame, top_n: int
) -> DataFrame:
    """Assign candidate lists to each editor, with the `last` position to read.

    The wiki-wide list is a fallback, assigned only when the community list is too short.
    """
    list_sizes = candidates.filter(col("tier") == 0).groupBy("label").count()
    with_sizes = shuffled_join(
        editors, list_sizes, ["label"], find_hot_keys(editors, ["label"])
    )
    last_position = (col("degree") + top_n - 1).alias("last")
    list_keys = posexplode(array("label", lit(0))).alias(*_LIST_KEY)
    is_needed = (col("tier") == 0) | (col("count") <= col("last"))
    return (
        with_sizes.select("username", "count", last_position, list_keys)
        .filter(is_needed)
        .drop("count")
    )


def _explode_list_positions(assignments: DataFrame) -> DataFrame:
    """Explode to one row per editor, list and position, chunking long ranges to avoid skew."""
    last_position = col("last")
    chunk_start = col("start")
    chunk_starts = sequence(lit(0), last_position, lit(_POSITIONS_PER_CHUNK))
    positions = sequence(
        chunk_start, least(last_position, chunk_start + _POSITIONS_PER_CHUNK - 1)
    )
    return (
        assignments.withColumn("start", explode(chunk_starts))
        .repartition(
            assignments.sparkSession.sparkContext.defaultParallelism,
            "username",
            "start",
        )
        .select("username", *_LIST_KEY, explode(positions).alias("place"))
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2024, 9, 23)
) -> DataFrame:
    """Recommend ten pages per editor, based on the stored edits before `until`."""
    changes = read_table(spark, data_dir, "stored_changes")
    return recommend_pages(changes.filter(col("timestamp") < utc_literal(until)))
