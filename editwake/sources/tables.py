"""Readers for a data directory's tables, each stored as `<name>.parquet` with an explicit schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from editwake import schemas
from editwake.folders import Folder

TABLE_SCHEMAS = {
    "account_labels": schemas.ACCOUNT_LABEL_SCHEMA,
    "consumer_commits": schemas.CONSUMER_COMMIT_SCHEMA,
    "cursor_requests": schemas.CURSOR_REQUEST_SCHEMA,
    "feed_requests": schemas.FEED_REQUEST_SCHEMA,
    "feed_responses": schemas.FEED_RESPONSE_SCHEMA,
    "log_entries": schemas.LOG_ENTRY_SCHEMA,
    "revision_labels": schemas.REVISION_LABEL_SCHEMA,
    "stored_changes": schemas.STORED_CHANGE_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "wiki_namespaces": schemas.NAMESPACE_SCHEMA,
}

# Cap the micro-batch size so that a large backlog is processed and checkpointed incrementally.
_BYTES_PER_BATCH = 256 << 30


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or all Parquet files under a directory recursively."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at `path`: existing files first, then new files as they arrive."""
    source = Folder(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"nothing to stream at {path}")
    if source.is_file():
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(path)
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` from `data_dir`."""
    return read_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` from `data_dir` as a stream."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
