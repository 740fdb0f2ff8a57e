"""Filters and expressions for changes and edits, shared by stored rows and decoded records."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
)

from editwake.schemas import CHANGE_FIELDS, LENGTH_LIMITS

# Change types that create a new page revision.
EDIT_TYPES = ("edit", "new")


def is_complete(fields: Sequence[str] = CHANGE_FIELDS) -> Column:
    """Check whether all the given fields are non-null."""
    return reduce(operator.and_, map(isnotnull, fields))


def is_edit() -> Column:
    """Check whether the change is complete and is a page edit or creation."""
    return is_complete() & col("change_type").isin(*EDIT_TYPES)


def is_blank() -> Column:
    """Check whether all nine change fields are null, as they are for a malformed message."""
    return reduce(operator.and_, map(isnull, CHANGE_FIELDS))


def is_too_long() -> Column:
    """Check whether any field exceeds its length limit, counting trailing spaces."""
    exceeds_limit = (
        char_length(name) > max_length for name, max_length in LENGTH_LIMITS.items()
    )
    return coalesce(reduce(operator.or_, exceeds_limit), lit(False))


def filter_complete_changes(df: DataFrame) -> DataFrame:
    """Select the nine change fields from rows where all are non-null, keeping duplicates."""
    return df.filter(is_complete()).select(*CHANGE_FIELDS)


def filter_complete_edits(df: DataFrame) -> DataFrame:
    """Return complete page edits and creations, keeping duplicates."""
    return df.filter(is_edit()).select(*CHANGE_FIELDS)


def distinct_changes(df: DataFrame) -> DataFrame:
    """Return complete changes, deduplicated."""
    return filter_complete_changes(df).distinct()


def distinct_edits(df: DataFrame) -> DataFrame:
    """Return complete edits, deduplicated."""
    return filter_complete_edits(df).distinct()


def editor_pages(df: DataFrame) -> DataFrame:
    """Return the distinct (`username`, `pageId`) pairs with at least one edit."""
    return filter_complete_edits(df).select("username", "pageId").distinct()


def size_change() -> Column:
    """Return the change in page size in bytes, negative if the page shrank."""
    return col("newsize").cast("long") - col("oldsize")


def page_id_or_null() -> Column:
    """Return the page ID, or null for the sentinel 0 used by log entries without a page."""
    return nullif("pageId", lit(0))


def net_bytes() -> Column:
    """Return the `net_bytes` aggregate, the sum of page size changes."""
    return F.sum(size_change()).alias("net_bytes")


def byte_change_aggregates() -> list[Column]:
    """Return the `bytes_added` and `bytes_removed` aggregates."""
    return [
        F.sum(greatest(size_change(), lit(0))).alias("bytes_added"),
        F.sum(greatest(-size_change(), lit(0))).alias("bytes_removed"),
    ]


def get_revertible_edits(edits: DataFrame, *extra_cols: str) -> DataFrame:
    """Return edits that changed the page size, with the `newsize` that a revert would restore.

    `revisionId`, `username` and any `extra_cols` are prefixed with `undone_`.
    """
    prefixed_cols = (
        col(name).alias(f"undone_{name}")
        for name in ("revisionId", "username", *extra_cols)
    )
    size_changing_edits = edits.filter(col("oldsize") != col("newsize"))
    return size_changing_edits.select(
        "pageId", col("oldsize").alias("newsize"), *prefixed_cols
    )


def find_revert_pairs(edits: DataFrame, parents: DataFrame) -> DataFrame:
    """Join each revert to its parent revision. `parents` comes from `get_revertible_edits`.

    An edit is a revert if its parent is by a different editor and it restores the previous page
    size. The join key includes the revision, so heavily edited pages do not cause skew.
    """
    return (
        edits.withColumnRenamed("old_revisionId", "undone_revisionId")
        .join(parents, ["pageId", "undone_revisionId", "newsize"])
        .filter(col("username") != col("undone_username"))
    )
