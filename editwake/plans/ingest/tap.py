"""Print records from a live topic to the console."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from editwake.functions.json import decode_utf8, serialize_object
from editwake.functions.times import format_iso_time, to_utc
from editwake.schemas import INT, LONG, STRING, TOPIC_PARTITION_COLUMNS, struct
from editwake.sinks.batch_tables import AppendTable
from editwake.sources.topics import Topic, retained_topic
from editwake.streaming.runs import StreamRun
from editwake.workspace import new_folder

TAP_TRIGGER_INTERVAL = "2 seconds"

_PRINT = partial(print, flush=True)

BATCH_OFFSET_RANGE_SCHEMA = struct(
    batch_id=LONG,
    topic=STRING,
    partition=INT,
    records=LONG,
    first_offset=LONG,
    last_offset=LONG,
)


def tap(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    preview_rows: int | None = None,
    trigger_interval: str = TAP_TRIGGER_INTERVAL,
    drain: bool = False,
    duration_seconds: float | None = None,
    echo: Callable[[str], None] = _PRINT,
) -> AppendTable:
    """Print each raw record as a JSON line, and log each batch's record counts and offset ranges.

    Records are serialized and passed to `echo` on the executors, so on a cluster they appear in
    executor output. If `preview_rows` is set, the driver shows only that many rows per batch.
    The batch log and checkpoint are stored in `output_dir`, so other consumers are unaffected.
    Bytes are shown as text, or as hex if they are not valid UTF-8. Spark's console sink is
    avoided because it collects the entire batch to the driver just to print a few rows.
    """
    offset_log = AppendTable(spark, f"{output_dir}/batches", BATCH_OFFSET_RANGE_SCHEMA)
    display_columns = {
        name: coalesce(decode_utf8(col(name)), F.hex(name)) for name in ("key", "value")
    }
    display_columns["timestamp"] = format_iso_time(to_utc("timestamp"))

    def process_batch(records: DataFrame, batch_id: int) -> None:
        formatted = records.withColumns(display_columns).select(
            lit(batch_id).alias("batch"), "*"
        )
        if preview_rows is None:
            formatted.select(serialize_object("*")).foreach(lambda row: echo(row[0]))
        else:
            formatted.show(preview_rows, truncate=False, vertical=True)
        offset_ranges = records.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
            lit(batch_id).alias("batch_id"),
            count("*").alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        offset_log.append(offset_ranges, batch_id)

    StreamRun(
        f"{output_dir}/progress", trigger_interval, drain, duration_seconds
    ).each_batch(topic.stream(spark), process_batch)
    return offset_log


def topic_console_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the entire retained topic and return offset ranges per batch and partition."""
    return tap(
        spark, retained_topic(data_dir), new_folder(spark, "tap"), drain=True
    ).read()
