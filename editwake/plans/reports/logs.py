"""Resolve page IDs for log entries that lack one, such as deletions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when, zeroifnull

from editwake.operators.changes import EDIT_TYPES
from editwake.operators.joins import lookup_join
from editwake.operators.running import max_before, with_running_aggregates
from editwake.sources.tables import read_table
from editwake.workspace import ScratchSpace, save


def resolve_pages(log_entries: DataFrame, stored_changes: DataFrame) -> DataFrame:
    """Match each log entry without a page ID to the page last observed under its title.

    The `outcome` is `unknown` if no page matches, `moved` if the page was observed under another
    title after `seen_at`, `deleted` if the title was deleted in between, and `resolved`
    otherwise. `pageId` is populated only for resolved entries.
    """
    with ScratchSpace() as scratch:
        without_page_id = log_entries.filter(zeroifnull("pageId") == 0)
        entries = without_page_id.select(
            "logid", "log_action", "title", "timestamp"
        ).distinct()
        observations = scratch.save(
            _title_observations(log_entries, stored_changes), "sightings"
        ).rows
        deletions = log_entries.filter(col("log_action") == "delete").select(
            "title", "timestamp"
        )
        with_page = _join_as_of(entries, observations, "title", "seen", scratch)
        with_page = with_page.withColumn("pageId", col("seen.pageId"))
        with_last_seen = _join_as_of(
            with_page, observations.drop("title"), "pageId", "last_seen", scratch
        )
        with_deletion = _join_as_of(
            with_last_seen, deletions, "title", "deletion", scratch, strict=True
        )

        seen_at = col("seen.timestamp")
        # `seen_at` is the title's latest observation, so any later observation of the page
        # must be under a different title.
        outcome = (
            when(seen_at.isNull(), "unknown")
            .when(col("last_seen.timestamp") > seen_at, "moved")
            .when(col("deletion.timestamp") >= seen_at, "deleted")
            .otherwise("resolved")
        )
        page_id = when(outcome == "resolved", col("pageId")).alias("pageId")
        result_columns = outcome.alias("outcome"), page_id, seen_at.alias("seen_at")
        return save(
            with_deletion.select(*entries.columns, *result_columns), "log_pages"
        ).rows


def _title_observations(log_entries: DataFrame, stored_changes: DataFrame) -> DataFrame:
    """Return distinct (`timestamp`, `pageId`, `title`) observations from log entries and edits."""
    title = when(col("log_type") == "move", col("target_title")).otherwise(col("title"))
    edits = stored_changes.filter(col("change_type").isin(*EDIT_TYPES))
    log_observations = log_entries.select("timestamp", "pageId", title.alias("title"))
    observations = log_observations.union(edits.select(*log_observations.columns))
    return observations.dropna().filter(col("pageId") > 0).distinct()


def _join_as_of(
    entries: DataFrame,
    events: DataFrame,
    join_key: str,
    output_column: str,
    scratch: ScratchSpace,
    strict: bool = False,
) -> DataFrame:
    """As-of join each entry to the latest event with the same `join_key`, as `output_column`.

    Events at or before the entry's timestamp match, or only earlier events if `strict` is set.
    Entries and events are unioned and sorted to avoid a many-to-many join on hot keys.
    """
    is_joinable = col(join_key).isNotNull() & col("timestamp").isNotNull()
    entries = scratch.save(entries, "entries")
    entry_keys = entries.bounding(entries.rows.select(join_key).distinct())
    event = struct(*events.drop(join_key).columns).alias("event")
    events = events.dropna().distinct().select(join_key, "timestamp", event)
    matching_events = lookup_join(events, entry_keys, [join_key], "left_semi")
    combined = entries.rows.filter(is_joinable).unionByName(
        matching_events, allowMissingColumns=True
    )
    with_tiebreaker = combined.withColumn("goes_last", col("event").isNull() != strict)
    sort_columns = ["timestamp", "goes_last", "event", "logid"]
    joined = with_running_aggregates(
        with_tiebreaker,
        [join_key],
        sort_columns,
        **{output_column: max_before("event")}
    )
    joined = joined.filter(col("event").isNull()).drop("event", "goes_last")
    return joined.unionByName(
        entries.rows.filter(~is_joinable), allowMissingColumns=True
    )


def log_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve log entries without a page ID to the page that had their title at the time."""
    log_entries = read_table(spark, data_dir, "log_entries")
    return resolve_pages(log_entries, read_table(spark, data_dir, "stored_changes"))
