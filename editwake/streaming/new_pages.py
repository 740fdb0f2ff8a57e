"""Detect new pages that only their creator has edited."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from editwake.functions.times import DAY, add_micros
from editwake.operators.joins import lookup_join, filter_by_batch_keys
from editwake.schemas import CHANGE_SCHEMA, BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, struct
from editwake.sinks.batch_tables import UpsertTable
from editwake.sinks.hour_table import HourTable, hour_number, expand_hour_partitions
from editwake.sources.tables import stream_table
from editwake.streaming.history import validate_span, process_edit_batches
from editwake.streaming.runs import StreamRun
from editwake.workspace import SizedFrame, new_folder, save

# Column order matters: if a page has several creation events, the one that sorts first is used.
PAGE_CREATION_SCHEMA = struct(
    pageId=LONG,
    created_at=TIMESTAMP_NTZ,
    revisionId=LONG,
    creator=STRING,
    title=STRING,
    own_edits=LONG,
    attended=BOOLEAN,
)

_CREATION_KEY = PAGE_CREATION_SCHEMA.names[:-2]


class NewPages(NamedTuple):
    """Tables of page creations with their follow-up activity, and of the review cutoff time."""

    creations: UpsertTable
    clock: UpsertTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "NewPages":
        return cls(
            UpsertTable(
                spark, f"{folder}/creations", _CREATION_KEY, PAGE_CREATION_SCHEMA
            ),
            UpsertTable(spark, f"{folder}/clock", [], struct(due_until=TIMESTAMP_NTZ)),
        )


def watch_new_pages(
    records: DataFrame, folder: str, run: StreamRun, grace: int = DAY
) -> NewPages:
    """Maintain the tables that `review_queue` uses to list the pages that need review.

    A page is queued once the latest event time is `grace` past its creation with no edit by another
    user in between, even if no more records arrive for it. A late-arriving edit can dequeue it.
    Each batch re-evaluates only the recent creations of the pages in that batch.
    """
    validate_span(grace, DAY)
    tables = NewPages.at(records.sparkSession, folder)
    history = HourTable(records.sparkSession, f"{folder}/edits", CHANGE_SCHEMA)

    def update_tables(batch_edits: SizedFrame, hours: set[int], batch_id: int) -> None:
        nearby_edits = filter_by_batch_keys(
            history.read(expand_hour_partitions(hours, grace, grace)),
            batch_edits,
            "pageId",
        )
        with save(nearby_edits.distinct(), "nearby_edits") as edits:
            # The partitions read cover the full grace period only for creations in these hours.
            recent_edits = edits.rows.filter(
                hour_number().isin(*expand_hour_partitions(hours, back=grace))
            )
            first_creations = edits.bounding(_first_creations(recent_edits))
            tables.creations.upsert(
                _with_follow_up_edits(first_creations, edits.rows, grace), batch_id
            )
        cutoffs = batch_edits.rows.select(
            add_micros("timestamp", -grace).alias("due_until")
        )
        if batch_id:
            cutoffs = cutoffs.union(
                tables.clock.changes(batch_id - 1).select("due_until")
            )
        tables.clock.upsert(
            cutoffs.agg(F.max("due_until").alias("due_until")), batch_id
        )

    process_edit_batches(records, history, run, update_tables)
    return tables


def _first_creations(edits: DataFrame) -> DataFrame:
    return (
        edits.filter(col("change_type") == "new")
        .withColumnsRenamed({"timestamp": "created_at", "username": "creator"})
        .groupBy("pageId")
        .agg(F.min(F.struct(*_CREATION_KEY[1:])).alias("first"))
    )


def _with_follow_up_edits(
    first_creations: SizedFrame, edits: DataFrame, grace: int
) -> DataFrame:
    """For each creation, count the creator's edits and flag edits by other users within `grace`."""
    created_at = col("first.created_at")
    by_creator = col("username") == col("first.creator")
    return (
        lookup_join(edits, first_creations, ["pageId"])
        .filter(col("timestamp").between(created_at, add_micros(created_at, grace)))
        .groupBy("pageId", "first")
        .agg(
            count_if(by_creator).alias("own_edits"),
            bool_or(~by_creator).alias("attended"),
        )
        .select("pageId", "first.*", "own_edits", "attended")
    )


def review_queue(new_pages: NewPages) -> DataFrame:
    """Return the pages whose grace period ended with no edits by anyone but their creator."""
    creations = new_pages.creations.read()
    first_creations = creations.groupBy("pageId").agg(
        F.min(F.struct(*PAGE_CREATION_SCHEMA.names)).alias("first")
    )
    is_due = col("created_at") <= new_pages.clock.read().scalar()
    queued_pages = first_creations.select("first.*").filter(is_due & ~col("attended"))
    return queued_pages.select("pageId", "title", "creator", "created_at", "own_edits")


def stream_unattended_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a queue of new pages that only their creator edited."""
    records = stream_table(spark, data_dir, "topic_records")
    return review_queue(
        watch_new_pages(records, new_folder(spark, "new_pages"), StreamRun.once(spark))
    )
