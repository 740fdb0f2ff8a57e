"""Streaming sessionization of editor activity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from editwake.functions.times import MINUTE, add_micros, truncate_time, to_micros
from editwake.operators.changes import is_complete, net_bytes
from editwake.operators.joins import broadcast_if_small
from editwake.operators.messages import decode
from editwake.schemas import (
    CHANGE_FIELDS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    struct,
    field_types,
)
from editwake.sinks.batch_tables import UpsertTable
from editwake.sources.tables import stream_table
from editwake.streaming.runs import StreamRun
from editwake.streaming.state import HorizonMonitoredRun, deduplicate_stream
from editwake.workspace import SizedFrame, new_folder, save

SESSION_SCHEMA = struct(
    username=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    changes=LONG,
    net_bytes=LONG,
)


class SessionTable(UpsertTable):
    """Upsert table of sessions, keyed by `username` and `session_start`.

    The session end is also stored as `end_micros`, because Spark cannot push down TIMESTAMP_NTZ
    predicates to skip files.
    """

    def __init__(self, spark: SparkSession, path: str):
        storage_schema = struct(**field_types(SESSION_SCHEMA), end_micros=LONG)
        super().__init__(spark, path, ["username", "session_start"], storage_schema)

    def upsert(self, df: DataFrame, *args, **options) -> None:
        super().upsert(
            df.withColumn("end_micros", to_micros("session_end")), *args, **options
        )

    def read(self, *args, **options) -> DataFrame:
        return super().read(*args, **options).drop("end_micros")


def track_sessions(
    records: DataFrame,
    path: str,
    run: StreamRun,
    gap: int = 30 * MINUTE,
    horizon: str | None = None,
) -> SessionTable:
    """Sessionize the stream into a `SessionTable`. Inactivity longer than `gap` ends a session.

    A late change can extend a stored session or merge two. Spark's `session_window` could only
    do that by rewriting all sessions on every micro-batch.
    """
    table = SessionTable(records.sparkSession, path)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with save(_build_partial_sessions(batch_df, gap), "pieces") as incoming:
            stored_df = table.read(
                batch_id, partial(_filter_mergeable_sessions, arrived=incoming, gap=gap)
            )
            partial_sessions = stored_df.withColumn("is_stored", lit(True)).unionByName(
                incoming.rows.withColumn("is_stored", lit(False))
            )
            table.upsert(
                _merge_partial_sessions(partial_sessions, gap),
                batch_id,
                removed=~col("opens"),
            )

    changes = decode(records).filter(is_complete())
    deduplicated_df = deduplicate_stream(changes.select(*CHANGE_FIELDS), horizon)
    HorizonMonitoredRun(run, changes, horizon, path).each_batch(
        deduplicated_df, upsert_sessions
    )
    return table


def _filter_mergeable_sessions(
    sessions: DataFrame, arrived: SizedFrame, gap: int
) -> DataFrame:
    """Return sessions that end late enough to merge with their editor's incoming partial sessions.

    The batch-wide lower bound is applied as a literal so that the scan can skip older files.
    """
    cutoff = add_micros(F.min("session_start"), -gap)
    editor_cutoffs = arrived.rows.groupBy(col("username").alias("editor")).agg(
        cutoff.alias("reach")
    )
    (min_end_micros,) = arrived.rows.agg(to_micros(cutoff)).first()
    join_condition = (col("username") == col("editor")) & (
        col("session_end") >= col("reach")
    )
    recent_df = sessions.filter(col("end_micros") >= min_end_micros)
    return recent_df.join(
        broadcast_if_small(arrived.bounding(editor_cutoffs)),
        join_condition,
        "left_semi",
    )


def _build_partial_sessions(changes: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate each editor's changes into fixed time buckets of length `gap`.

    A bucket is too short to contain a session boundary. Even for a very active editor, the window
    function then has only one row per bucket to sort.
    """
    return (
        changes.groupBy("username", truncate_time("timestamp", gap))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("changes"),
            net_bytes(),
        )
        .select(*SESSION_SCHEMA.names)
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each editor's partial sessions that are at most `gap` apart.

    Return new or updated sessions (`opens` is true) and the stored sessions merged into them
    (`opens` is false).
    """
    start = col("session_start")
    is_stored = col("is_stored")
    opens_session = col("opens")
    editor_window = Window.partitionBy("username").orderBy(start, is_stored.desc())
    prev_end = F.max("session_end").over(
        editor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("username", "opened_at")
    return (
        partial_sessions.withColumn(
            "opens", coalesce(start > add_micros(prev_end, gap), lit(True))
        )
        .withColumn("opened_at", F.max(when(opens_session, start)).over(editor_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "changes": F.sum("changes").over(session_window),
                "net_bytes": F.sum("net_bytes").over(session_window),
                "changed": bool_or(~is_stored).over(session_window),
            }
        )
        .filter(col("changed") & (opens_session | is_stored))
    )


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic records into a table of editor sessions."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_sessions(
        records, new_folder(spark, "sessions"), StreamRun.once(spark)
    ).read()
