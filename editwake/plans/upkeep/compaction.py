"""Remove duplicates and blank rows caused by polling, restarts and malformed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from editwake.operators.changes import is_blank
from editwake.operators.messages import decode
from editwake.schemas import CHANGE_FIELDS
from editwake.sinks.day_table import DayTable
from editwake.sources.tables import read_table
from editwake.workspace import new_folder


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per change in the topic, with its record count and first and last seen times.

    Deduplication compares decoded values, so JSON whitespace, key order and time zone notation
    do not matter.
    """
    return (
        decode(records)
        .filter(~is_blank())
        .groupBy(*CHANGE_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )


def compact(stored: DataFrame, path: str) -> DayTable:
    """Write a new deduplicated table, keeping each change's lowest `uid` and dropping blank rows.

    Fails unless the written `copies` and the blank rows reconcile with the input row count.
    """
    deduplicated = (
        stored.filter(~is_blank())
        .groupBy(*CHANGE_FIELDS)
        .agg(F.min("uid").alias("uid"), count("*").alias("copies"))
    )
    table = DayTable(stored.sparkSession, path, deduplicated.schema)
    if table.days():
        raise FileExistsError(f"{path} already holds a table")
    table.append(deduplicated)
    input_count, blank_count = stored.agg(count("*"), count_if(is_blank())).first()
    (copy_count,) = table.read().agg(zeroifnull(F.sum("copies"))).first()
    if copy_count + blank_count != input_count:
        raise RuntimeError(
            f"{copy_count} copies and {blank_count} blank rows do not add up to {input_count}"
        )
    return table


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct changes retained in the topic."""
    return deduplicate_records(read_table(spark, data_dir, "topic_records"))


def compact_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored table into a new one."""
    stored = read_table(spark, data_dir, "stored_changes")
    return compact(stored, new_folder(spark, "compacted")).read()
