"""Streaming query lifecycle: startup, time limits and shutdown."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from editwake.folders import Folder
from editwake.functions.times import MILLISECOND
from editwake.workspace import new_folder

BatchWriter = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.05

# Start queries one at a time so that none picks up another's temporary config. They must start in
# the caller's session to be visible to its listeners and `spark.streams`.
_START_LOCK = Lock()

# Defaults for `foreachBatch` queries, applied unless already set in the session.
_STREAM_SETTINGS = {
    # Keep state on disk in RocksDB, and checkpoint only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Batches are cached too briefly to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and timeout configuration for one run of a streaming query.

    `progress` is the checkpoint directory from which the next run resumes, and `every` is the
    trigger interval. The query runs until it fails, is interrupted or times out after `seconds`,
    in which case the current batch completes first. With `drain`, it instead processes all
    available data and stops.

    Methods that run a query block until it stops, and raise its exception if it fails.
    """

    progress: str
    every: str = "10 seconds"
    drain: bool = False
    seconds: float | None = None

    @classmethod
    def once(cls, spark: SparkSession) -> StreamRun:
        """Create a run with a new checkpoint that processes all available data and stops."""
        return cls(new_folder(spark, "progress"), drain=True)

    def part(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, progress=f"{self.progress}/{name}")

    def begun_batches(self, spark: SparkSession) -> set[int]:
        """Return the recent batch IDs from the offset log. A batch that reuses one is a replay."""
        return {int(name) for name in self._plans(spark).names() if name.isdigit()}

    def expired_until(self, spark: SparkSession, batch_id: int) -> int:
        """Return the event time, in microseconds, up to which Spark drops a batch's rows as late.

        This is the watermark recorded in the offset log for the previous batch.
        """
        if not batch_id:
            return 0
        offset_file = self._plans(spark) / str(batch_id - 1)
        return (
            spark.read.json(offset_file.path, "batchWatermarkMs long")
            .dropna()
            .first()[0]
            * MILLISECOND
        )

    def each_batch(self, stream: DataFrame, write_batch: BatchWriter) -> None:
        """Run the stream in update mode, passing each batch's new or updated rows to `write_batch`."""
        writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
        with _START_LOCK, _session_defaults(stream.sparkSession, _STREAM_SETTINGS):
            query = self._paced(writer).start()
        self._see_through(query)

    def into_folder(self, stream: DataFrame, path: str) -> None:
        """Append every row exactly once to a Parquet directory that only this stream writes to."""
        spark = stream.sparkSession
        # With a new checkpoint, Spark would treat new batches as replays of old ones and skip them.
        if (
            Folder(spark, path).is_stream_output()
            and not Folder(spark, self.progress).names()
        ):
            raise ValueError(f"{path} was written under another progress record")
        self._see_through(self._paced(stream.writeStream).start(path, format="parquet"))

    def _plans(self, spark: SparkSession) -> Folder:
        return Folder(spark, self.progress) / "offsets"

    def _paced(self, writer: DataStreamWriter) -> DataStreamWriter:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.every}
        )
        return writer.option("checkpointLocation", self.progress).trigger(**trigger)

    def _see_through(self, query: StreamingQuery) -> None:
        try:
            if not query.awaitTermination(self.seconds):
                _await_current_batch(query)
        finally:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the current or first batch to complete, so that even a short run makes progress."""

    def get_last_trigger_time() -> str | None:
        progress = query.lastProgress
        return progress["timestamp"] if progress else None

    previous_trigger_time = get_last_trigger_time()
    while query.isActive and get_last_trigger_time() == previous_trigger_time:
        if previous_trigger_time is not None and not query.status["isTriggerActive"]:
            break
        query.awaitTermination(_POLL_SECONDS)
    if error := query.exception():
        raise error


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not set in the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
