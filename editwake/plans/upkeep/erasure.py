"""Erase usernames from a table once the wiki has hidden them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from editwake.folders import Folder
from editwake.operators.changes import EDIT_TYPES
from editwake.operators.feed import has_key, read_entries
from editwake.operators.joins import lookup_join
from editwake.schemas import LONG, STORED_CHANGE_SCHEMA, STRING, struct
from editwake.sinks.day_table import REPLACED_DIR, DayTable, collect_day_partitions
from editwake.sources.tables import read_table
from editwake.workspace import SizedFrame, new_folder, save

# Change types that have a revision ID.
_REVISION_TYPES = (*EDIT_TYPES, "categorize")


def hidden_revisions(responses: DataFrame) -> SizedFrame:
    """Return each distinct `revisionId` flagged as `userhidden` in any feed entry."""
    # The flag is rare, so prefilter on its key (or a Unicode escape that could encode part of it)
    # to avoid parsing every body.
    candidates = responses.filter(col("body").rlike(r'"userhidden"|\\u00[67]'))
    entries = read_entries(
        candidates, struct(type=STRING, revid=LONG, userhidden=STRING)
    )
    is_hidden = (
        has_key("userhidden") & col("type").isin(*_REVISION_TYPES) & (col("revid") > 0)
    )
    return save(
        entries.filter(is_hidden).select("revid").distinct().toDF("revisionId"),
        "hidden",
    )


def with_hidden_flag(df: DataFrame, revisions: SizedFrame) -> DataFrame:
    """Add a `hidden` flag for rows in `revisions`. To be safe, a null `change_type` also matches."""
    flags = revisions.bounding(revisions.rows.withColumn("marked", lit(True)))
    has_revision = coalesce(col("change_type").isin(*_REVISION_TYPES), lit(True))
    is_hidden = (col("marked").isNotNull() & has_revision).alias("hidden")
    return lookup_join(df, flags, ["revisionId"], "left").select(*df.columns, is_hidden)


def erase_usernames(
    target: DayTable, revisions: SizedFrame, archive_path: str
) -> set[str]:
    """Set `username` to null on hidden rows and return the rewritten day partitions.

    No previous version remains in the table directory. The replaced files and any backups from
    earlier reloads are moved to `archive_path`, which its owner must then delete.
    """
    flagged = with_hidden_flag(
        target.read().filter(col("username").isNotNull()), revisions
    )
    if days := collect_day_partitions(flagged.filter("hidden")):
        affected_df = with_hidden_flag(target.read(days), revisions)
        redacted_username = when(~col("hidden"), col("username"))
        target.replace(
            affected_df.withColumn("username", redacted_username), days, archive_path
        )
    table_dir = Folder(target.spark, target.path)
    archive_dir = Folder(target.spark, archive_path)
    for name in table_dir.names():
        if name.startswith(REPLACED_DIR):
            archive_dir.create()
            (table_dir / name).move_to(archive_dir / name)
    return days


def erase_hidden_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored table into day partitions and erase usernames hidden in landed responses."""
    target = DayTable(spark, new_folder(spark, "changes"), STORED_CHANGE_SCHEMA)
    target.append(read_table(spark, data_dir, "stored_changes"))
    revisions = hidden_revisions(read_table(spark, data_dir, "feed_responses"))
    erase_usernames(target, revisions, new_folder(spark, "retired"))
    return with_hidden_flag(target.read(), revisions)
