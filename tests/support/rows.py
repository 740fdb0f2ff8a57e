"""Builders for test input rows. All names, titles and payloads in the tests are synthetic."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editwake.schemas import (
    FEED_KEYS,
    FEED_RESPONSE_SCHEMA,
    STORED_CHANGE_SCHEMA,
    TOPIC_NAME,
    TOPIC_RECORD_SCHEMA,
)
from editwake.sources.tables import TABLE_SCHEMAS

NOON = datetime(2024, 9, 25, 12)


def change(**fields) -> dict:
    """Build a fully populated edit, overriding the defaults with `fields`."""
    return {
        "title": "Heron",
        "username": "Ann",
        "change_type": "edit",
        "pageId": 7,
        "oldsize": 100,
        "newsize": 120,
        "revisionId": 3_000_000_002,
        "old_revisionId": 3_000_000_001,
        "timestamp": NOON,
    } | fields


def after(**duration) -> datetime:
    return NOON + timedelta(**duration)


def message(fields: dict | None = None, **replaced) -> dict:
    """Build a change in the producer's message format, with overrides from `replaced`."""
    values = dict(fields or change())
    timestamp = values.pop("timestamp")
    return values | {"time": timestamp and f"{timestamp.isoformat()}Z"} | replaced


def entry(fields: dict | None = None, **replaced) -> dict:
    """Build a change in the feed's entry format, with overrides from `replaced`."""
    values = message(fields)
    return {key: values[name] for key, name in FEED_KEYS.items()} | replaced


def omit_keys(mapping: dict, *keys: str) -> dict:
    return {key: value for key, value in mapping.items() if key not in keys}


def body(*entries) -> str:
    return json.dumps({"query": {"recentchanges": list(entries)}})


def record(value: dict | str | bytes | None, offset: int = 0, **overrides) -> dict:
    """Build a topic record, serializing dict values as JSON and encoding strings as UTF-8."""
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "value": value.encode() if isinstance(value, str) else value,
        "topic": TOPIC_NAME,
        "partition": 0,
        "offset": offset,
        "timestamp": NOON,
        "timestampType": 0,
    } | overrides


def make_response(text: str | None, poll_id: int = 0, **overrides) -> dict:
    return {
        "poll_id": poll_id,
        "received_at": NOON,
        "status": 200,
        "body": text,
    } | overrides


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table, treating naive timestamps as UTC."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_df_from_tuples(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as `a LONG, b STRING`."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def make_records_df(spark: SparkSession, values) -> DataFrame:
    return make_df(
        spark,
        [record(value, offset) for offset, value in enumerate(values)],
        TOPIC_RECORD_SCHEMA,
    )


def make_responses_df(spark: SparkSession, bodies) -> DataFrame:
    return make_df(
        spark,
        [make_response(text, poll_id) for poll_id, text in enumerate(bodies)],
        FEED_RESPONSE_SCHEMA,
    )


def make_stored_df(spark: SparkSession, changes) -> DataFrame:
    rows = [{"uid": f"uid-{i}"} | fields for i, fields in enumerate(changes)]
    return make_df(spark, rows, STORED_CHANGE_SCHEMA)


def append_parquet_file(
    directory: Path, rows: list[dict], schema: StructType = TOPIC_RECORD_SCHEMA
) -> None:
    """Add a Parquet file, advancing its mtime so a file stream reads it after existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    part_number = len(list(directory.iterdir()))
    path = directory / f"part-{part_number}.parquet"
    pq.write_table(arrow_table(rows, schema), path)
    os.utime(path, (path.stat().st_atime, path.stat().st_mtime + part_number))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to `data_dir` and return its path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
