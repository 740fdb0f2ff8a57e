"""Streaming aggregations. Running values are kept in state, so a batch processes only its own rows.

Late changes are always counted unless a watermark `horizon` is set; see `deduplicate_stream`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    octet_length,
    posexplode,
    when,
    window,
    zeroifnull,
)

from editwake.functions.sketches import distinct_sketch
from editwake.functions.times import (
    HOUR,
    MINUTE,
    add_micros,
    truncate_time,
    to_instant,
    to_utc,
)
from editwake.operators.changes import (
    byte_change_aggregates,
    filter_complete_changes,
    is_complete,
    is_edit,
    net_bytes,
    page_id_or_null,
)
from editwake.operators.messages import decode, is_late
from editwake.schemas import CHANGE_FIELDS
from editwake.sinks.batch_tables import UpsertTable
from editwake.sources.tables import stream_table
from editwake.streaming.runs import StreamRun
from editwake.streaming.state import (
    INSTANT_COLUMN,
    HorizonMonitoredRun,
    deduplicate_stream,
    upsert_stream,
)
from editwake.workspace import new_folder

# Slide interval of the one-hour sliding windows.
_SLIDE_DURATION = 15 * MINUTE


def track_minutes(
    records: DataFrame, path: str, run: StreamRun, horizon: str | None = None
) -> UpsertTable:
    """Maintain distinct change counts and byte totals per event-time `minute` and `change_type`."""
    changes = decode(records).filter(is_complete())
    minute_totals = (
        deduplicate_stream(changes.select(*CHANGE_FIELDS), horizon)
        .groupBy(window(INSTANT_COLUMN, "1 minute").alias("minute"), "change_type")
        .agg(count("*").alias("changes"), *byte_change_aggregates())
        .withColumn("minute", to_utc("minute.start"))
    )
    monitored_run = HorizonMonitoredRun(run, changes, horizon, path)
    return upsert_stream(minute_totals, ["minute", "change_type"], path, monitored_run)


def track_editors(
    records: DataFrame, path: str, run: StreamRun, horizon: str | None = None
) -> UpsertTable:
    """Maintain totals per `username`. Each batch upserts only the editors with new changes."""
    changes = decode(records).filter(is_complete())
    totals = (
        deduplicate_stream(changes.select(*CHANGE_FIELDS), horizon)
        .groupBy("username")
        .agg(
            count("*").alias("changes"),
            count_if(col("change_type") == "new").alias("pages_created"),
            net_bytes(),
            F.min("timestamp").alias("first_change"),
            F.max("timestamp").alias("last_change"),
        )
    )
    return upsert_stream(
        totals, ["username"], path, HorizonMonitoredRun(run, changes, horizon, path)
    )


def track_hot_pages(
    records: DataFrame,
    path: str,
    run: StreamRun,
    least_editors: int = 3,
    horizon: str | None = None,
) -> UpsertTable:
    """Upsert each `window_start` and `pageId` with at least `least_editors` distinct editors.

    Windows last one hour and slide every 15 minutes. Streaming does not support exact distinct
    counts, and a set of usernames would grow with a page's editor count. Instead, each edit also
    emits a visit row for its editor in each of its windows; counting the deduplicated visits
    gives the distinct editors. The state stores only a hash of each edit and visit.
    """
    edits = decode(records).filter(is_edit())
    is_visit = col("is_visit")
    deduplicated = deduplicate_stream(
        _add_window_editor_rows(edits.select(*CHANGE_FIELDS)), horizon
    )
    window_ends = when(is_visit, array("timestamp")).otherwise(_window_end_times())
    # Copy the event-time metadata so that a window's state is evicted once the watermark passes it.
    window_end = to_instant("closing").alias(
        INSTANT_COLUMN, metadata=deduplicated.schema[INSTANT_COLUMN].metadata
    )
    windows = (
        deduplicated.withColumn("closing", explode(window_ends))
        .select(window_end, "pageId", "is_visit", "oldsize", "newsize")
        .groupBy(INSTANT_COLUMN, "pageId")
        .agg(
            count_if(~is_visit).alias("edits"),
            count_if(is_visit).alias("editors"),
            net_bytes(),
        )
        .filter(col("editors") >= least_editors)
        .withColumn(INSTANT_COLUMN, add_micros(to_utc(INSTANT_COLUMN), 1 - HOUR))
        .withColumnRenamed(INSTANT_COLUMN, "window_start")
    )
    monitored_run = HorizonMonitoredRun(run, edits, horizon, path)
    return upsert_stream(windows, ["window_start", "pageId"], path, monitored_run)


def _window_end_times() -> Column:
    """Return the inclusive end time of each sliding window that contains the event time."""
    end_offsets = range(_SLIDE_DURATION, HOUR + 1, _SLIDE_DURATION)
    return array(
        *(
            add_micros(truncate_time("timestamp", _SLIDE_DURATION), offset - 1)
            for offset in end_offsets
        )
    )


def _add_window_editor_rows(edits: DataFrame) -> DataFrame:
    """Return each edit, plus one visit row per window with only the page, editor and timestamp.

    Visits use the window's inclusive end time, so they outlive that window's edits in state.
    """
    timestamps = array_prepend(_window_end_times(), col("timestamp"))
    is_visit = col("nth") > 0
    detail_cols = edits.drop("pageId", "username", "timestamp").columns
    return edits.select("*", posexplode(timestamps).alias("nth", "time")).select(
        "pageId",
        "username",
        col("time").alias("timestamp"),
        is_visit.alias("is_visit"),
        *(when(~is_visit, col(name)).alias(name) for name in detail_cols),
    )


def track_distinct_counts(records: DataFrame, path: str, run: StreamRun) -> UpsertTable:
    """Maintain approximate distinct editor and page counts per `hour`, using an HLL sketch for each."""
    hourly_counts = (
        filter_complete_changes(decode(records))
        .groupBy(truncate_time("timestamp", HOUR).alias("hour"))
        .agg(
            hll_sketch_estimate(distinct_sketch("username")).alias("editors"),
            hll_sketch_estimate(distinct_sketch(page_id_or_null())).alias("pages"),
        )
    )
    return upsert_stream(hourly_counts, ["hour"], path, run)


def track_health(
    records: DataFrame, path: str, run: StreamRun, allowance: int = 10 * MINUTE
) -> UpsertTable:
    """Maintain throughput and incomplete and late record counts per `topic` and record-time `hour`."""
    hourly_metrics = (
        decode(records)
        .groupBy("topic", truncate_time("record_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("records"),
            F.sum(zeroifnull(octet_length("value"))).alias("bytes"),
            count_if(~is_complete()).alias("incomplete"),
            count_if(is_late(allowance)).alias("late"),
            F.max("timestamp").alias("newest_event"),
        )
    )
    return upsert_stream(hourly_metrics, ["topic", "hour"], path, run)


def stream_minute_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of activity per minute."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_minutes(
        records, new_folder(spark, "minutes"), StreamRun.once(spark)
    ).read()


def stream_editor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of totals per editor."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_editors(
        records, new_folder(spark, "editors"), StreamRun.once(spark)
    ).read()


def stream_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of pages with several editors within an hour."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_hot_pages(
        records, new_folder(spark, "hot_pages"), StreamRun.once(spark)
    ).read()


def stream_approx_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of approximate editor and page counts per hour."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_distinct_counts(
        records, new_folder(spark, "estimates"), StreamRun.once(spark)
    ).read()


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of hourly ingestion health metrics."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_health(
        records, new_folder(spark, "health"), StreamRun.once(spark)
    ).read()
