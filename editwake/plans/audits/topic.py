"""Audits of the topic: payload schema drift, ingestion delay and out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from editwake.functions.json import json_type, members, decode_utf8
from editwake.functions.times import (
    HOUR,
    MILLISECOND,
    SECOND,
    day_of,
    to_micros,
    to_utc,
    floor_divide,
)
from editwake.operators.messages import TIME_KEYS, event_times
from editwake.operators.running import (
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from editwake.schemas import (
    MESSAGE_SCHEMA,
    RECORD_POSITION_COLUMNS,
    STRING,
    TOPIC_PARTITION_COLUMNS,
    field_types,
)
from editwake.sources.tables import read_table
from editwake.workspace import save

ALLOWED_LATENESS_SECONDS = (0, 10, 600, 3_600, 86_400)


def profile_payload_keys(records: DataFrame) -> DataFrame:
    """List each top-level payload key and JSON type, and whether the schema declares it."""
    declared_types = field_types(MESSAGE_SCHEMA) | dict.fromkeys(TIME_KEYS, STRING)
    key = col("json_key")
    expected_type = when(
        key.isin(
            [name for name, data_type in declared_types.items() if data_type == STRING]
        ),
        "string",
    ).when(key.isin(list(declared_types)), "integer")
    return (
        records.select("timestamp", inline(members(decode_utf8(col("value")))))
        .withColumns(
            {"json_key": col("key"), "json_type": json_type(col("marked_value"))}
        )
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("records"),
            to_utc(F.min("timestamp")).alias("first_seen"),
            to_utc(F.max("timestamp")).alias("last_seen"),
        )
        .withColumn("declared", col("json_type").eqNullSafe(expected_type))
    )


def daily_delay_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of the event-to-record delay, in milliseconds, per record day.

    Percentiles come from a cumulative histogram of each day's delays, so no single task has to
    hold a whole day's values, as it would with Spark's `percentile`.
    """
    delay, count = col("delay"), col("count")
    elapsed_ms = floor_divide(
        to_micros("record_time") - to_micros("timestamp"), MILLISECOND
    )
    histogram = (
        event_times(records)
        .groupBy(day_of("record_time").alias("day"), elapsed_ms.alias("delay"))
        .count()
    )
    ranked = with_running_aggregates(
        histogram,
        ["day"],
        ["delay"],
        shorter=sum_before(count),
        longer=sum_after(count),
    )
    cumulative_count = col("shorter") + count

    def compute_percentile(percentile: int) -> Column:
        reaches_percentile = (
            cumulative_count * 100 >= (cumulative_count + col("longer")) * percentile
        )
        return F.min(when(reaches_percentile, delay)).alias(f"p{percentile}_ms")

    return ranked.groupBy("day").agg(
        F.sum(count).alias("records"),
        *map(compute_percentile, percentiles),
        F.max(delay).alias("max_ms"),
        F.sum(when(delay > HOUR // MILLISECOND, count).otherwise(0)).alias("over_hour"),
        F.sum(when(delay < 0, count).otherwise(0)).alias("negative"),
    )


def count_late_records(
    records: DataFrame, allowed_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the records per partition that each allowed lateness threshold would drop.

    Lateness is how far a record's event time trails the maximum event time at earlier offsets.
    """
    events = event_times(records).select(
        *RECORD_POSITION_COLUMNS, to_micros("timestamp").alias("micros")
    )
    # Range partitioning reads its input twice, so materialize it to decode the records only once.
    events = save(events, "event_times").rows
    ordered = with_running_aggregates(
        events, TOPIC_PARTITION_COLUMNS, ["offset"], newest=max_before("micros")
    )
    lateness = col("newest") - col("micros")
    late_counts = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            F.count("*").alias("records"),
            count_if(lateness > seconds * SECOND).alias("late_records"),
        )
        for seconds in allowed_seconds
    ]
    return (
        ordered.groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(array(*late_counts).alias("losses"))
        .select(*TOPIC_PARTITION_COLUMNS, inline("losses"))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the retained messages and the consumer's schema."""
    return profile_payload_keys(read_table(spark, data_dir, "topic_records"))


def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion delay for the retained topic records."""
    return daily_delay_percentiles(read_table(spark, data_dir, "topic_records"))


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far out of order the retained records are, to help choose a watermark delay."""
    return count_late_records(read_table(spark, data_dir, "topic_records"))
