"""Quarantine invalid records and responses with a rejection reason, for inspection and replay."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from editwake.operators.feed import find_invalid_responses
from editwake.operators.messages import decode, verdict
from editwake.schemas import (
    CHANGE_WITH_OFFSET_SCHEMA,
    RECORD_POSITION_COLUMNS,
    REJECTED_RECORD_SCHEMA,
    STRING,
    struct,
    field_types,
)
from editwake.sinks.catalog import CatalogTable
from editwake.sources.tables import read_table
from editwake.workspace import new_folder


class ValidationResult(NamedTuple):
    """Accepted typed changes, and rejected records with their raw bytes and rejection reason."""

    accepted: DataFrame
    rejected: DataFrame


def validate_records(records: DataFrame, path: str) -> ValidationResult:
    """Append each record to the accepted or rejected table under `path`, and return both tables.

    The tables are two partitions of a single write, so records are decoded once without
    caching, and either both tables are updated or neither is.
    """
    is_accepted = col("reason") == "accepted"
    validated = (
        decode(records)
        .withColumn("reason", verdict())
        .select(
            *CHANGE_WITH_OFFSET_SCHEMA.names,
            "record_time",
            when(~is_accepted, col("value")).alias("value"),
            "reason",
            when(is_accepted, "accepted").otherwise("rejected").alias("outcome"),
        )
    )
    validated.write.parquet(path, mode="append", partitionBy="outcome")

    def read_partition(outcome: str, schema: StructType) -> DataFrame:
        reader = records.sparkSession.read.schema(
            struct(**field_types(schema), outcome=STRING)
        )
        return reader.parquet(path).filter(col("outcome") == outcome).drop("outcome")

    return ValidationResult(
        read_partition("accepted", CHANGE_WITH_OFFSET_SCHEMA),
        read_partition("rejected", REJECTED_RECORD_SCHEMA),
    )


def quarantine_responses(responses: DataFrame, target: CatalogTable) -> None:
    """Append the distinct responses the producer skips, with full body and rejection reason."""
    rejected = find_invalid_responses(responses).distinct()
    target.create(responses.sparkSession, rejected.schema)
    target.append(rejected)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the retained topic and return the validation result for each record."""
    records = read_table(spark, data_dir, "topic_records")
    accepted, rejected = validate_records(records, new_folder(spark, "screened"))
    accepted_results = accepted.select(
        *RECORD_POSITION_COLUMNS, lit("accepted").alias("verdict")
    )
    return rejected.select(
        *RECORD_POSITION_COLUMNS, col("reason").alias("verdict")
    ).unionByName(accepted_results)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed responses and return the rejection reason for each."""
    target = CatalogTable.in_new_database(spark, "rejected_responses")
    quarantine_responses(read_table(spark, data_dir, "feed_responses"), target)
    return target.read(spark).select("poll_id", "status", "reason", "detail")
