"""Deduplication, late-data handling and upserts shared by the stateful streaming jobs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from editwake.functions.json import serialize_object
from editwake.functions.times import to_instant, to_micros
from editwake.schemas import RECORD_POSITION_COLUMNS, REJECTED_RECORD_SCHEMA
from editwake.sinks.batch_tables import AppendTable, UpsertTable
from editwake.streaming.runs import BatchWriter, StreamRun
from editwake.workspace import cached

INSTANT_COLUMN = "instant"
BEYOND_HORIZON_TABLE = "beyond_horizon"

_CLOCK_SKEW_TOLERANCE = timedelta(minutes=10)


def deduplicate_stream(
    df: DataFrame, horizon: str | None = None, key: Sequence[str] | None = None
) -> DataFrame:
    """Emit each distinct row, or `key` and event time, once, in the micro-batch where it first arrives.

    The state store holds one digest per row and grows without bound unless `horizon` sets a watermark
    delay such as "7 days". State behind the watermark is then evicted and late rows are dropped.
    Future-dated rows are dropped too, since a single one would make all other rows look late.
    `HorizonMonitoredRun` quarantines both kinds.

    The result also exposes the event time as `instant`, for windows that should use the same watermark.
    """
    key_columns = (name for name in key or df.columns if name != "timestamp")
    digest = unhex(
        sha2(serialize_object(*key_columns, to_micros("timestamp").alias("at")), 224)
    )
    hashed_df = df.withColumns(
        {INSTANT_COLUMN: to_instant("timestamp"), "digest": digest}
    )
    # Deduplicate locally first to limit skew: the shuffle sends all duplicates of a row to one task.
    hashed_df = hashed_df.mapInArrow(_local_merge(), hashed_df.schema.toNullable())
    if horizon:
        hashed_df = hashed_df.filter(~_is_in_future()).withWatermark(
            INSTANT_COLUMN, horizon
        )
    return hashed_df.dropDuplicates(["digest", INSTANT_COLUMN]).drop("digest")


def _local_merge():
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    return deduplicate_batches


def _is_in_future() -> Column:
    is_future = to_instant("timestamp") > current_timestamp() + _CLOCK_SKEW_TOLERANCE
    return coalesce(is_future, lit(False))


@dataclass(frozen=True)
class HorizonMonitoredRun:
    """A stream run that quarantines the late and future-dated `records` that `deduplicate_stream` drops.

    `records` must already be decoded. Rejected records are appended with their full payload to the
    `beyond_horizon` table in `folder`, with the reason `future` or `expired`.
    """

    run: StreamRun
    records: DataFrame
    horizon: str | None
    folder: str

    def each_batch(self, stream_df: DataFrame, write_batch: BatchWriter) -> None:
        if not self.horizon:
            return self.run.each_batch(stream_df, write_batch)
        spark = stream_df.sparkSession
        quarantine = AppendTable(
            spark, f"{self.folder}/{BEYOND_HORIZON_TABLE}", REJECTED_RECORD_SCHEMA
        )
        reason = when(_is_in_future(), "future").otherwise("expired").alias("reason")
        record = struct(
            *RECORD_POSITION_COLUMNS, "record_time", "value", "timestamp", reason
        )

        def quarantine_and_write(batch_df: DataFrame, batch_id: int) -> None:
            is_expired = to_micros("timestamp") <= self.run.expired_until(
                spark, batch_id
            )
            with cached(batch_df):
                records = batch_df.select("record.*")
                quarantine.append(
                    records.filter(is_expired | (col("reason") == "future")), batch_id
                )
                write_batch(
                    batch_df.filter(col("record").isNull()).drop("record"), batch_id
                )

        records = self.records.select(record.alias("record"))
        self.run.each_batch(
            stream_df.unionByName(records, allowMissingColumns=True),
            quarantine_and_write,
        )


def upsert_stream(
    updates: DataFrame,
    key: Sequence[str],
    path: str,
    run: StreamRun | HorizonMonitoredRun,
) -> UpsertTable:
    """Run a streaming aggregation and upsert each micro-batch's updated rows into a table."""
    table = UpsertTable(updates.sparkSession, path, key, updates.schema)
    run.each_batch(updates, table.upsert)
    return table
