"""Parquet tables that a streaming query writes one micro-batch at a time.

Each batch is written atomically to a subdirectory named after its ID. Writes are idempotent:
a batch replayed after a failure is a no-op if its subdirectory exists. Readers may omit
the schema once the first batch has been written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from editwake.folders import Folder
from editwake.operators.frames import conform_to_schema, empty_dataframe
from editwake.schemas import BOOLEAN, LONG, struct, field_types

# Batch ID for seed rows written before the stream's first batch.
SEED_BATCH_ID = -1


def current_stream_id(spark: SparkSession) -> str | None:
    """Return the streaming query ID from within a batch writer. It is stable per checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class _BatchFolders:
    """The batch subdirectories of a table owned by a single streaming query."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None):
        self._folder = Folder(spark, path)
        self._schema = schema

    def batches(self) -> list[int]:
        return sorted(map(int, self.suffixes("batch=")))

    def add(self, name: str, df: DataFrame) -> None:
        self._claim()
        self._folder.add_once(
            name, conform_to_schema(df, self._schema) if self._schema else df
        )

    def read(self, names: Sequence[str]) -> DataFrame:
        spark = self._folder.spark
        paths = [(self._folder / name).path for name in names]
        if self._schema is None:
            return spark.read.parquet(*paths or [self._folder.path])
        if not paths:
            return empty_dataframe(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*paths)

    def suffixes(self, prefix: str) -> list[str]:
        names = self._folder.names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _claim(self) -> None:
        """Mark the table as owned by the current query, or raise if another query owns it.

        A second query's batch IDs would restart at 0 and be mistaken for replays.
        """
        query_id = current_stream_id(self._folder.spark)
        owner_marker = self._folder / f"_stream-{query_id}"
        if query_id is None or owner_marker.exists():
            return
        if self.suffixes("_stream-"):
            raise ValueError(
                f"{self._folder.path} was written under another progress record"
            )
        owner_marker.create()


class AppendTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._folders = _BatchFolders(spark, path, schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._folders.add(f"batch={batch_id}", df)

    def read(self) -> DataFrame:
        return self._folders.read(["batch=*"] if self._folders.batches() else [])

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._folders.read([f"batch={batch_id}"])


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads return the latest version of each key. To keep reads fast, every `merge_every` batches
    are compacted into one directory, as are every `merge_every` of those, and so on. After n
    batches a row has been rewritten about log(n) times. The seed batch, usually the bulk of the
    table, is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        merge_every: int = 30,
    ):
        if merge_every < 2:
            raise ValueError(f"merge_every must be at least 2, got {merge_every}")
        self._key = list(key)
        self._merge_every = merge_every
        versioned_schema = (
            struct(**field_types(schema), removed=BOOLEAN, version=LONG)
            if schema
            else None
        )
        self._folders = _BatchFolders(spark, path, versioned_schema)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return any(committed_id >= batch_id for committed_id in self._folders.batches())

    def upsert(
        self, df: DataFrame, batch_id: int, removed: Column | bool = False
    ) -> None:
        """Write one row per changed key. Rows where `removed` is true delete their key."""
        versions = df.withColumns({"removed": lit(removed), "version": lit(batch_id)})
        self._folders.add(f"batch={batch_id}", versions)
        merge_start = self._merged_from(batch_id)
        if merge_start < batch_id:
            recent = self._folders.read(
                self._sources(before=batch_id + 1, first=merge_start)
            )
            self._folders.add(f"merged={merge_start}-{batch_id}", self._newest(recent))

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`.

        `prefilter` filters row versions before the shuffle. If it keeps a version of
        a key, it must also keep all later versions of that key.
        """
        source_dirs = self._sources(before)
        versions = self._folders.read(source_dirs)
        if prefilter:
            versions = prefilter(versions)
        if len(source_dirs) > 1:
            versions = self._newest(versions)
        return versions.filter(~col("removed")).drop("removed", "version")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch, including `removed`, for incremental consumers."""
        return self._folders.read([f"batch={batch_id}"]).drop("version")

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in versions.columns if name not in self._key]
        latest = max_by(F.struct(*value_cols), "version").alias("newest")
        return versions.groupBy(*self._key).agg(latest).select(*self._key, "newest.*")

    def _merged_from(self, batch_id: int) -> int:
        """Return the first batch ID of the range to compact after writing `batch_id`."""
        span = 1
        while (
            batch_id != SEED_BATCH_ID
            and (batch_id + 1) % (span * self._merge_every) == 0
        ):
            span *= self._merge_every
        return batch_id + 1 - span

    def _sources(self, before: int | None, first: int = SEED_BATCH_ID) -> list[str]:
        """Return the fewest directories that cover the batch IDs in [`first`, `before`)."""
        spans = [
            (batch_id, batch_id, f"batch={batch_id}")
            for batch_id in self._folders.batches()
        ]
        for name in self._folders.suffixes("merged="):
            spans.append((*map(int, name.split("-")), f"merged={name}"))
        source_dirs = []
        for start, end, name in sorted(spans, key=lambda span: (span[0], -span[1])):
            if start >= first and (before is None or end < before):
                source_dirs.append(name)
                first = end + 1
        return source_dirs
