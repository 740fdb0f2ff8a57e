"""JDBC ingestion: load typed changes, or archive raw records and load a typed table from them."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from editwake.functions.ids import derived_uid
from editwake.functions.times import to_utc
from editwake.operators.changes import is_too_long
from editwake.operators.frames import conform_to_schema
from editwake.operators.messages import parse_changes
from editwake.plans.ingest.consumer import archive
from editwake.plans.ingest.loads import SECOND_LOAD_FROM
from editwake.schemas import (
    CHANGE_FIELDS,
    LENGTH_LIMITS,
    RECORD_POSITION_COLUMNS,
    STORED_CHANGE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from editwake.sinks.jdbc import Appended, JdbcTable
from editwake.sources.tables import read_table
from editwake.sources.topics import Topic, retained_topic
from editwake.streaming.runs import StreamRun
from editwake.workspace import new_folder, unique_name

JDBC_URL_SETTING = "spark.editwake.jdbcUrl"

# Some databases measure VARCHAR length in UTF-16 code units or bytes, so allow four per code point.
DECLARED_TYPES = {
    name: f"VARCHAR({4 * max_len})" for name, max_len in LENGTH_LIMITS.items()
} | {"uid": "VARCHAR(36)"}


def archive_in_database(
    spark: SparkSession, topic: Topic, target: JdbcTable, run: StreamRun
) -> None:
    """Append raw topic records to `target`. Replayed batches insert only the missing records."""
    target.create(spark, TOPIC_RECORD_SCHEMA)
    started_batch_ids = run.begun_batches(spark)

    def write_batch(records: DataFrame, batch_id: int) -> None:
        if batch_id in started_batch_ids:
            target.append_new(records, RECORD_POSITION_COLUMNS)
        else:
            target.append(records)

    archive(spark, topic, write_batch, run)


def read_archived_records(spark: SparkSession, raw_table: JdbcTable) -> DataFrame:
    """Read archived records with the same schema as a topic source."""
    return raw_table.with_options(preferTimestampNTZ="false").read(spark)


def load_declared_table(
    records: DataFrame,
    target: JdbcTable,
    column_types: Mapping[str, str] = DECLARED_TYPES,
) -> Appended:
    """Decode archived records into the typed table, skipping rows that exceed its length limits.

    The load is idempotent because each `uid` is derived from the record's position in the topic.
    """
    num_partitions = records.sparkSession.sparkContext.defaultParallelism
    deduplicated = records.repartition(
        num_partitions, *RECORD_POSITION_COLUMNS
    ).dropDuplicates(list(RECORD_POSITION_COLUMNS))
    changes = conform_to_schema(
        parse_changes(deduplicated, derived_uid()).filter(~is_too_long()),
        STORED_CHANGE_SCHEMA,
    )
    return replace(target, column_types=column_types).append_new(changes)


def _new_tables(spark: SparkSession, *labels: str) -> list[JdbcTable]:
    """Return a uniquely named table per label in the database at `spark.editwake.jdbcUrl`.

    If the setting is absent, fall back to an embedded Derby database. This requires a local
    session because only one process can open the database.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url is None:
        folder = urlparse(new_folder(spark, "database"))
        if folder.scheme not in ("", "file"):
            raise ValueError(
                f"set {JDBC_URL_SETTING} to a database that every executor reaches"
            )
        url = f"jdbc:derby:{folder.path};create=true"
    return [JdbcTable(url, unique_name(label)) for label in labels]


def database_append(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Append parsed records to a new JDBC table in two batches, split at `second_load_from`."""
    (target,) = _new_tables(spark, "changes")
    records = read_table(spark, data_dir, "topic_records")
    in_first_load = col("timestamp") < second_load_from
    for batch in (records.filter(in_first_load), records.filter(~in_first_load)):
        target.append(parse_changes(batch))
    return target.read(spark)


def database_archive_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the retained topic over JDBC, load the typed table, and return both tables joined."""
    raw_table, typed_table = _new_tables(spark, "records", "changes")
    archive_in_database(
        spark, retained_topic(data_dir), raw_table, StreamRun.once(spark)
    )
    records = read_archived_records(spark, raw_table)
    load_declared_table(records, typed_table)
    envelopes = records.select(
        *RECORD_POSITION_COLUMNS,
        F.hex("key").alias("key_hex"),
        F.hex("value").alias("value_hex"),
        to_utc("timestamp").alias("record_time"),
    )
    return envelopes.join(
        typed_table.read(spark), derived_uid() == col("uid"), "left"
    ).select(*envelopes.columns, col("uid").isNotNull().alias("loaded"), *CHANGE_FIELDS)
