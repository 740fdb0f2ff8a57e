"""Backfill and repair the stored table from records still retained in the topic."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from editwake.functions.ids import derived_uid
from editwake.operators.changes import distinct_changes, is_complete
from editwake.operators.frames import conform_to_schema
from editwake.operators.joins import lookup_join
from editwake.operators.messages import decode, value_fields
from editwake.schemas import (
    CHANGE_FIELDS,
    RECORD_POSITION_COLUMNS,
    STORED_CHANGE_SCHEMA,
    STRING,
    WIDE_CHANGE_WITH_OFFSET_SCHEMA,
    struct,
    field_types,
)
from editwake.sinks.day_table import DayTable, collect_day_partitions
from editwake.sources.tables import read_table
from editwake.workspace import cached, new_folder, save

# `origin` distinguishes a table's original rows (`stored`) from backfilled rows (`topic`).
CHANGE_WITH_ORIGIN_SCHEMA = struct(**field_types(STORED_CHANGE_SCHEMA), origin=STRING)


def partition_by_day(stored: DataFrame, path: str) -> DayTable:
    """Copy stored rows, including duplicates, into day partitions that can be repaired separately."""
    table = DayTable(stored.sparkSession, path, CHANGE_WITH_ORIGIN_SCHEMA)
    table.append(stored.withColumn("origin", lit("stored")))
    return table


def _decode_wide(records: DataFrame) -> DataFrame:
    """Decode records and cast to the table's types so a join can reuse an aggregation's shuffle."""
    return conform_to_schema(decode(records), WIDE_CHANGE_WITH_OFFSET_SCHEMA)


def _distinct_topic_changes(records: DataFrame) -> DataFrame:
    """Return distinct complete changes, each with a `uid` derived from its first topic position."""
    return (
        _decode_wide(records)
        .filter(is_complete())
        .groupBy(*CHANGE_FIELDS)
        .agg(F.min(F.struct(*RECORD_POSITION_COLUMNS)).alias("first"))
        .select(*CHANGE_FIELDS, "first.*")
        .select(
            *CHANGE_FIELDS, derived_uid().alias("uid"), lit("topic").alias("origin")
        )
    )


def merge(records: DataFrame, target: DayTable) -> None:
    """Insert the complete changes missing from `target`, scanning only the relevant partitions."""
    with cached(_distinct_topic_changes(records)) as changes:
        existing = distinct_changes(target.read(collect_day_partitions(changes)))
        target.append(changes.join(existing, list(CHANGE_FIELDS), "left_anti"))


def reload(
    records: DataFrame, target: DayTable, first_day: date, last_day: date
) -> None:
    """Overwrite an inclusive date range from the topic. Days with no topic changes are emptied."""
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    days = [
        str(first_day + timedelta(offset))
        for offset in range((last_day - first_day).days + 1)
    ]
    target.replace(_distinct_topic_changes(records), days)


def backfill_event_times(stored: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Write a copy of the table to `path`, with null event times backfilled from the topic.

    A timestamp is filled in only if the messages matching on the other eight fields have exactly
    one distinct timestamp. Returns each `uid` that had a null timestamp, with its new timestamp
    and the number of `candidates`.
    """
    join_keys = value_fields()
    missing_time_df = stored.filter(col("timestamp").isNull())
    candidates = (
        distinct_changes(_decode_wide(records))
        .groupBy(*join_keys)
        .agg(count("*").alias("candidates"), F.min("timestamp").alias("offer"))
        .join(missing_time_df.select(*join_keys).distinct(), join_keys, "left_semi")
    )
    repaired_df = lookup_join(
        missing_time_df, save(candidates, "offered_times"), join_keys, "left"
    ).withColumns(
        {
            "timestamp": when(col("candidates") == 1, col("offer")),
            "candidates": zeroifnull("candidates"),
        }
    )
    unchanged_df = stored.filter(col("timestamp").isNotNull())
    unchanged_df.unionByName(repaired_df.select(*stored.columns)).write.parquet(path)
    return repaired_df.select("uid", "timestamp", "candidates").distinct()


def merge_topic_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's retained changes into a copy of the stored table."""
    stored = read_table(spark, data_dir, "stored_changes")
    target = partition_by_day(stored, new_folder(spark, "merged"))
    merge(read_table(spark, data_dir, "topic_records"), target)
    return target.read()


def reload_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 9, 24),
    last_day: date = date(2024, 9, 26),
) -> DataFrame:
    """Reload a date range from the topic's retained records into a copy of the stored table."""
    stored = read_table(spark, data_dir, "stored_changes")
    target = partition_by_day(stored, new_folder(spark, "reloaded"))
    reload(read_table(spark, data_dir, "topic_records"), target, first_day, last_day)
    return target.read().select(*CHANGE_FIELDS, "origin")


def repair_missing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null timestamps in a copy of the stored table and return the outcome for each."""
    return backfill_event_times(
        read_table(spark, data_dir, "stored_changes"),
        read_table(spark, data_dir, "topic_records"),
        new_folder(spark, "repaired"),
    )
