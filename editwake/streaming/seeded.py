"""Streaming jobs seeded from the stored change history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, stack

from editwake.folders import Folder
from editwake.functions.times import day_of
from editwake.operators.changes import (
    filter_complete_changes,
    filter_complete_edits,
    distinct_changes,
    net_bytes,
    page_id_or_null,
)
from editwake.operators.joins import lookup_join
from editwake.operators.messages import decode
from editwake.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    WIDE_CHANGE_SCHEMA,
    struct,
)
from editwake.sinks.batch_tables import SEED_BATCH_ID, UpsertTable
from editwake.sinks.day_table import DayTable
from editwake.sources.tables import read_table, stream_table
from editwake.streaming.runs import StreamRun
from editwake.workspace import new_folder, save

NEWCOMER_SCHEMA = struct(
    username=STRING,
    first_change=TIMESTAMP_NTZ,
    revisionId=LONG,
    pageId=LONG,
    change_type=STRING,
    page_known=BOOLEAN,
)

# Sort key that determines a page's latest edit, in order of precedence.
_LATEST_EDIT_FIELDS = ("timestamp", "revisionId", "size", "username", "title")


def track_pages(
    stored: DataFrame, records: DataFrame, path: str, run: StreamRun
) -> UpsertTable:
    """Maintain the current title, size and revision of every `pageId`, and its first edit time.

    Stored pages are written to the table and loaded into streaming state once. A page's state is
    only replaced by a later one, so out-of-order and duplicate records do not affect the result.
    """
    seed = _merge_states(_edit_states(stored))
    table = UpsertTable(stored.sparkSession, path, ["pageId"], seed.schema)
    if not table.has_batch(SEED_BATCH_ID):
        table.upsert(seed, SEED_BATCH_ID)
    states = _prepend_seed_rows(
        _edit_states(decode(records)), f"{path}/batch={SEED_BATCH_ID}"
    )
    merged = _merge_states(states, bool_or(~col("is_seed")).alias("is_streamed"))
    run.each_batch(merged.filter("is_streamed"), table.upsert)
    return table


def _prepend_seed_rows(stream: DataFrame, seed_path: str) -> DataFrame:
    """Add all rows at `seed_path` to the stream's first batch, flagged with `is_seed`."""
    seed = stream.sparkSession.readStream.schema(stream.schema).parquet(seed_path)
    return seed.withColumn("is_seed", lit(True)).union(
        stream.withColumn("is_seed", lit(False))
    )


def _edit_states(changes: DataFrame) -> DataFrame:
    """Map each complete edit to a page state based on that edit alone."""
    return (
        filter_complete_edits(changes)
        .withColumn("size", col("newsize").cast("long"))
        .select("pageId", *_LATEST_EDIT_FIELDS, col("timestamp").alias("first_edit_at"))
    )


def _merge_states(states: DataFrame, *extra_aggs: Column) -> DataFrame:
    latest = F.max(F.struct(*_LATEST_EDIT_FIELDS)).alias("latest")
    first_edit_at = F.min("first_edit_at").alias("first_edit_at")
    merged = states.groupBy("pageId").agg(latest, first_edit_at, *extra_aggs)
    fields = (f"latest.{name}" for name in reversed(_LATEST_EDIT_FIELDS))
    return merged.select("pageId", *fields, *merged.columns[2:])


def summarize_days(changes: DataFrame) -> DataFrame:
    """Count distinct changes, editors and pages, and sum net bytes, per UTC day and change type."""
    return (
        distinct_changes(changes)
        .groupBy(day_of("timestamp").alias("day"), "change_type")
        .agg(
            count("*").alias("changes"),
            count_distinct("username").alias("editors"),
            count_distinct(page_id_or_null()).alias("pages"),
            net_bytes(),
        )
    )


def refresh_days(
    stored: DataFrame, records: DataFrame, folder: str, run: StreamRun
) -> UpsertTable:
    """Maintain a combined summary of the stored table and the topic by `day` and `change_type`.

    Exact distinct counts are not additive, so changes are partitioned by day and each batch
    recomputes only the affected days. The stored table is partitioned once, on the first run.
    """
    spark = stored.sparkSession
    stored_table, topic_table = (
        DayTable(spark, f"{folder}/{name}", WIDE_CHANGE_SCHEMA)
        for name in ("stored", "topic")
    )
    schema = summarize_days(stored).schema
    summary = UpsertTable(spark, f"{folder}/summary", ["day", "change_type"], schema)
    if not summary.has_batch(SEED_BATCH_ID):
        stored_table.replace(filter_complete_changes(stored))
        summary.upsert(summarize_days(stored_table.read()), SEED_BATCH_ID)

    def refresh_summary(batch: DataFrame, batch_id: int) -> None:
        if summary.has_batch(batch_id):
            return
        days = topic_table.append(batch)
        summary.upsert(
            summarize_days(stored_table.read(days).union(topic_table.read(days))),
            batch_id,
        )

    run.each_batch(filter_complete_changes(decode(records)), refresh_summary)
    return summary


def track_newcomers(
    stored: DataFrame, records: DataFrame, path: str, run: StreamRun
) -> UpsertTable:
    """Upsert the earliest change on the topic for each `username` missing from the stored table.

    The streaming state has one row per editor and one per page, seeded once from the stored table.
    A change updates both its editor and page rows, so its batch includes both `known` flags.
    """
    folder = Folder(stored.sparkSession, path)
    change = F.struct("timestamp", "revisionId", "pageId", "change_type")
    if not (folder / "known").exists():
        folder.add_once("known", stored.select(_explode_editor_and_page()).distinct())
    keyed_changes = filter_complete_changes(decode(records)).select(
        _explode_editor_and_page(), change.alias("first")
    )
    state_updates = (
        _prepend_seed_rows(keyed_changes, (folder / "known").path)
        .groupBy("editor", "page")
        .agg(F.min("first").alias("first"), bool_or("is_seed").alias("known"))
        .filter(col("first").isNotNull())
    )
    table = UpsertTable(stored.sparkSession, path, ["username"], NEWCOMER_SCHEMA)

    def upsert_newcomers(batch: DataFrame, batch_id: int) -> None:
        with save(batch, "editors_and_pages") as saved_batch:
            pages = saved_batch.rows.dropna(subset="page").select("page", "known")
            page_lookup = saved_batch.bounding(pages).renamed("pageId", "page_known")
            new_editors = saved_batch.rows.filter("page IS NULL AND NOT known")
            first_changes = new_editors.select("editor", "first.*").toDF(
                *NEWCOMER_SCHEMA.names[:-1]
            )
            # If a first change's page is not in this batch, an earlier batch already wrote the change.
            table.upsert(lookup_join(first_changes, page_lookup, ["pageId"]), batch_id)

    run.each_batch(state_updates, upsert_newcomers)
    return table


def _explode_editor_and_page() -> Column:
    """Explode a change into two rows: one with only its `editor`, and one with only its `page`."""
    null_col = lit(None)
    return stack(lit(2), "username", null_col, null_col, "pageId").alias(
        "editor", "page"
    )


def page_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table of page states from the stored table, and stream the retained topic into it."""
    stored = read_table(spark, data_dir, "stored_changes")
    records = stream_table(spark, data_dir, "topic_records")
    return track_pages(
        stored, records, new_folder(spark, "pages"), StreamRun.once(spark)
    ).read()


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored table by day, and refresh the summary from the retained topic."""
    stored = read_table(spark, data_dir, "stored_changes")
    records = stream_table(spark, data_dir, "topic_records")
    return refresh_days(
        stored, records, new_folder(spark, "days"), StreamRun.once(spark)
    ).read()


def stream_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of editors who are not in the stored table."""
    stored = read_table(spark, data_dir, "stored_changes")
    records = stream_table(spark, data_dir, "topic_records")
    return track_newcomers(
        stored, records, new_folder(spark, "newcomers"), StreamRun.once(spark)
    ).read()
