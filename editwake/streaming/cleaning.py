"""Streaming jobs that deduplicate valid changes and quarantine rejected records."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, struct, uuid, when

from editwake.functions.times import DAY
from editwake.operators.changes import is_complete
from editwake.operators.messages import decode, is_late, verdict
from editwake.schemas import (
    CHANGE_SCHEMA,
    CHANGE_FIELDS,
    RECORD_POSITION_COLUMNS,
    REJECTED_RECORD_SCHEMA,
    STORED_CHANGE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from editwake.sinks.batch_tables import AppendTable
from editwake.sources.tables import stream_table
from editwake.streaming.runs import StreamRun
from editwake.streaming.state import HorizonMonitoredRun, deduplicate_stream
from editwake.workspace import cached, new_folder


class DeduplicationTables(NamedTuple):
    changes: AppendTable
    set_aside: AppendTable


class FanOutTables(NamedTuple):
    archive: AppendTable
    rejects: AppendTable
    clean: AppendTable


def _deduplicate_keeping_rejects(
    classified: DataFrame, horizon: str | None
) -> DataFrame:
    """Deduplicate valid changes, and pass through records that have a rejection `reason`.

    Both share one pipeline so that each record is decoded once. Rejected records are keyed by
    topic position and have a null event time, so the watermark does not apply to them.
    """
    is_valid = col("reason").isNull()
    rows = classified.select(
        *(when(is_valid, col(name)).alias(name) for name in CHANGE_FIELDS),
        *(
            when(~is_valid, col(name)).alias(name)
            for name in REJECTED_RECORD_SCHEMA.names
        ),
    )
    return deduplicate_stream(
        rows, horizon, key=[*CHANGE_FIELDS, *RECORD_POSITION_COLUMNS]
    )


def deduplicate(
    records: DataFrame,
    folder: str,
    run: StreamRun,
    allowance: int = DAY,
    horizon: str | None = None,
) -> DeduplicationTables:
    """Append deduplicated changes to one table, and rejected records to another.

    A record is rejected if it is `incomplete`, or `late`: sent more than `allowance` microseconds
    after its event. Lateness uses the record timestamp, so it is independent of batch boundaries.
    """
    spark = records.sparkSession
    tables = DeduplicationTables(
        AppendTable(spark, f"{folder}/changes", CHANGE_SCHEMA),
        AppendTable(spark, f"{folder}/set_aside", REJECTED_RECORD_SCHEMA),
    )
    reason = when(~is_complete(), "incomplete").when(is_late(allowance), "late")
    classified = decode(records).withColumn("reason", reason)
    is_valid = col("reason").isNull()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            tables.changes.append(batch.filter(is_valid), batch_id)
            tables.set_aside.append(batch.filter(~is_valid), batch_id)

    monitored_run = HorizonMonitoredRun(
        run, classified.filter(is_valid), horizon, folder
    )
    monitored_run.each_batch(
        _deduplicate_keeping_rejects(classified, horizon), write_batch
    )
    return tables


def fan_out(
    records: DataFrame,
    folder: str,
    run: StreamRun,
    horizon: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> FanOutTables:
    """Archive every record, quarantine the invalid ones and store deduplicated valid changes.

    `after_batch` is called with the batch ID once all three tables are written, for example to
    trigger a downstream job. If the callback or a write fails, the next run replays the batch.
    Writes are idempotent, so tables that already contain the batch are unchanged.
    """
    spark = records.sparkSession
    tables = FanOutTables(
        AppendTable(spark, f"{folder}/archive", TOPIC_RECORD_SCHEMA),
        AppendTable(spark, f"{folder}/rejects", REJECTED_RECORD_SCHEMA),
        AppendTable(spark, f"{folder}/clean", STORED_CHANGE_SCHEMA),
    )
    classified = decode(records).withColumn(
        "reason", nullif(verdict(), lit("accepted"))
    )
    is_valid = col("reason").isNull()
    is_raw = col("raw").isNotNull()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            tables.archive.append(batch.filter(is_raw).select("raw.*"), batch_id)
            tables.rejects.append(batch.filter(~is_valid), batch_id)
            tables.clean.append(
                batch.filter(is_valid & ~is_raw).withColumn("uid", uuid()), batch_id
            )
        if after_batch:
            after_batch(batch_id)

    raw = records.select(struct(*TOPIC_RECORD_SCHEMA.names).alias("raw"))
    rows = _deduplicate_keeping_rejects(classified, horizon).unionByName(
        raw, allowMissingColumns=True
    )
    HorizonMonitoredRun(run, classified.filter(is_valid), horizon, folder).each_batch(
        rows, write_batch
    )
    return tables


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic, deduplicating the changes sent within a day of their event time."""
    records = stream_table(spark, data_dir, "topic_records")
    return deduplicate(
        records, new_folder(spark, "deduplicated"), StreamRun.once(spark)
    ).changes.read()
