"""Trace contiguous revision chains in page histories."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    row_number,
    when,
    zeroifnull,
)

from editwake.operators.changes import filter_complete_edits
from editwake.operators.graphs import resolve_roots
from editwake.operators.joins import lookup_join
from editwake.operators.running import BLOCK, split_into_blocks
from editwake.sources.tables import read_table
from editwake.workspace import SizedFrame, save


def trace_chains(stored_changes: DataFrame) -> DataFrame:
    """Return each revision with its root revision, depth and chain size.

    A root is a revision whose parent is missing or is not older. Nearly every revision's parent
    is the preceding revision, so these consecutive runs are handled with window functions and
    only the head of each run needs to be resolved with joins.
    """
    revisions = save(_assign_runs(stored_changes), "revision_runs")
    roots = resolve_roots(_build_run_edges(revisions), ["pageId"])
    with_roots = lookup_join(
        revisions.rows.withColumnRenamed("head", "node"),
        roots,
        ["pageId", "node"],
        "left",
    ).select(
        "pageId",
        "revisionId",
        coalesce("ancestor", "node").alias("root_revisionId"),
        (zeroifnull("distance") + col("steps")).alias("depth"),
    )
    chain_keys = ["pageId", "root_revisionId"]
    chain_sizes = save(
        with_roots.groupBy(*chain_keys).agg(count("*").alias("chain_size")),
        "chain_sizes",
    )
    return lookup_join(with_roots, chain_sizes, chain_keys).select(
        *with_roots.columns, "chain_size"
    )


def _assign_runs(stored_changes: DataFrame) -> DataFrame:
    """Return each revision with its `parent`, its run's `head` and its `steps` from that head.

    Runs are split at block boundaries so that each one fits in a single task.
    """
    revisions = (
        filter_complete_edits(stored_changes)
        .groupBy("pageId", "revisionId")
        .agg(F.max("old_revisionId").alias("parent"))
    )
    block_window = Window.partitionBy("pageId", BLOCK).orderBy("revisionId")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_head = ~col("parent").eqNullSafe(lag("revisionId").over(block_window))

    def get_head_value(column: str) -> Column:
        return F.max(when(col("is_head"), col(column))).over(running_window)

    return (
        split_into_blocks(revisions, ["pageId"], ["revisionId"])
        .withColumns({"is_head": is_head, "place": row_number().over(block_window)})
        .select(
            *revisions.columns,
            get_head_value("revisionId").alias("head"),
            (col("place") - get_head_value("place")).cast("long").alias("steps"),
        )
    )


def _build_run_edges(revisions: SizedFrame) -> DataFrame:
    """Build an edge from each run head (`node`) to its parent's run head (`ancestor`), if any."""
    is_head_with_parent = (col("steps") == 0) & (col("parent") < col("revisionId"))
    heads = revisions.rows.filter(is_head_with_parent).select(
        "pageId", col("head").alias("node"), "parent"
    )
    parents = revisions.rows.select(
        "pageId",
        col("revisionId").alias("parent"),
        col("head").alias("ancestor"),
        (col("steps") + 1).alias("distance"),
    )
    return lookup_join(heads, revisions.bounding(parents), ["pageId", "parent"])


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored revision back to the start of its page history or the nearest gap."""
    return trace_chains(read_table(spark, data_dir, "stored_changes"))
