"""Audits of consumer offset commits: current backlog and historical lag."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    btrim,
    col,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    split,
    struct,
    unix_micros,
    when,
)

from editwake.functions.times import HOUR, from_micros, to_utc, floor_divide
from editwake.operators.calendar import explode_hours
from editwake.operators.joins import lookup_join
from editwake.operators.running import max_before, with_running_aggregates
from editwake.plans.ingest.handover import is_unread, last_commits
from editwake.schemas import RECORD_POSITION_COLUMNS, TOPIC_PARTITION_COLUMNS
from editwake.sources.tables import read_table
from editwake.workspace import save


def backlog(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, largest offset gap, unread records and rewinds."""
    bitmaps = _offset_bitmaps(records, commits)
    bitmaps = with_running_aggregates(
        bitmaps,
        TOPIC_PARTITION_COLUMNS,
        ["word"],
        offset_before=max_before("last_offset"),
    )
    # An offset gap is either a run of zero bits within a word or the gap since the previous word.
    zero_runs = split(btrim(F.bin("bits"), lit("0")), "1")
    gap = greatest(
        length(array_max(zero_runs)), col("first_offset") - col("offset_before") - 1
    )
    partition_stats = bitmaps.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max(gap).alias("largest_gap"),
        F.max("next_offset").alias("next_offset"),
        F.sum("backlog").alias("backlog"),
        to_utc(F.min("oldest_waiting")).alias("oldest_waiting"),
    )
    return partition_stats.join(
        _count_rewinds(commits), list(TOPIC_PARTITION_COLUMNS), "left"
    ).fillna({"rewinds": 0})


def _offset_bitmaps(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate records into one row per 64-offset `word`, with `bits` marking the offsets present.

    Only these aggregated rows are shuffled, not the individual records.
    """
    latest_commits = save(last_commits(commits), "last_commits")
    positions = records.select(*RECORD_POSITION_COLUMNS, "timestamp")
    return (
        lookup_join(positions, latest_commits, TOPIC_PARTITION_COLUMNS, "left")
        .groupBy(
            *TOPIC_PARTITION_COLUMNS, "next_offset", expr("`offset` >> 6").alias("word")
        )
        .agg(
            bit_or(expr("1L << CAST(`offset` & 63 AS INT)")).alias("bits"),
            count("*").alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            count_if(is_unread()).alias("backlog"),
            F.min(when(is_unread(), col("timestamp"))).alias("oldest_waiting"),
        )
    )


def _count_rewinds(commits: DataFrame) -> DataFrame:
    """Count the commits per partition whose offset is lower than the previous commit's."""
    distinct_commits = commits.select(
        *TOPIC_PARTITION_COLUMNS, "epoch_id", "next_offset"
    ).distinct()
    previous_commit = max_before(struct("epoch_id", "next_offset"))
    ordered = with_running_aggregates(
        distinct_commits,
        TOPIC_PARTITION_COLUMNS,
        ["epoch_id"],
        previous=previous_commit,
    )
    is_rewind = col("next_offset") < col("previous.next_offset")
    return ordered.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        count_if(is_rewind).alias("rewinds")
    )


def hourly_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the consumer lag, in offsets, for each partition at the end of each hour.

    Each partition gets a row for every hour from its first record or commit to the last in any
    partition, so a consumer stalled on an idle partition is still reported. Before the first
    commit, the lag is the whole retained offset range. The windows process one row per hour,
    regardless of partition size.
    """

    def to_epoch_hour(timestamp_col: str) -> Column:
        return floor_divide(unix_micros(timestamp_col), HOUR).alias("hour")

    commit = struct("epoch_id", "next_offset").alias("commit")
    events = records.select(
        *RECORD_POSITION_COLUMNS, to_epoch_hour("timestamp")
    ).unionByName(
        commits.select(*TOPIC_PARTITION_COLUMNS, to_epoch_hour("committed_at"), commit),
        allowMissingColumns=True,
    )
    active_hours = events.groupBy(*TOPIC_PARTITION_COLUMNS, "hour").agg(
        count("offset").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("commit").alias("commit"),
    )
    active_hours = save(active_hours, "active_hours").rows
    first_hours = active_hours.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("hour").alias("first")
    )
    hour_spine = explode_hours(
        first_hours.withColumn("last", active_hours.agg(F.max("hour")).scalar()), "hour"
    )
    hourly_stats = hour_spine.join(
        active_hours, [*TOPIC_PARTITION_COLUMNS, "hour"], "left"
    ).fillna({"records": 0})
    running_window = Window.partitionBy(*TOPIC_PARTITION_COLUMNS).orderBy("hour")
    end_offset = F.max("last_offset").over(running_window) + 1
    latest_commit = F.max("commit").over(running_window)
    consumer_offset = greatest(
        latest_commit["next_offset"], F.min("first_offset").over(running_window)
    )
    return hourly_stats.select(
        *TOPIC_PARTITION_COLUMNS,
        from_micros(col("hour") * HOUR).alias("hour"),
        "records",
        end_offset.alias("end_offset"),
        latest_commit["next_offset"].alias("next_offset"),
        greatest(end_offset - consumer_offset, lit(0)).alias("lag"),
    )


def partition_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the committed offsets lag behind the retained topic records."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return backlog(read_table(spark, data_dir, "topic_records"), commits)


def consumer_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly lag, showing when the consumer fell behind and how quickly it caught up."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return hourly_lag(read_table(spark, data_dir, "topic_records"), commits)
