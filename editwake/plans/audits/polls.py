"""Audits of the producer's polling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    unix_micros,
    when,
)

from editwake.functions.times import (
    MILLISECOND,
    day_of,
    parse_iso_time,
    to_utc,
    floor_divide,
)
from editwake.operators.feed import RECENT_CHANGES, is_valid_entry, read_entries
from editwake.operators.running import max_before, min_after, with_running_aggregates
from editwake.schemas import LONG, STRING, struct, field_types
from editwake.sources.tables import read_table


def summarize_runs(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count sent, answered and usable polls, and duplicate and missed changes, per producer run.

    The feed numbers its changes sequentially in `rcid`. An ID between a run's first and last
    counts as missed if no poll returned it as its latest entry.
    """
    poll_results = (
        read_entries(
            responses, struct(rcid=LONG, **field_types(RECENT_CHANGES.entry)), limit=1
        )
        .select("poll_id", is_valid_entry().alias("usable"), "rcid")
        .distinct()
        .withColumn("rcid", when(col("usable"), col("rcid")))
    )
    change_count = count_distinct("rcid")
    return (
        requests.join(poll_results, "poll_id", "left")
        .groupBy("run_id")
        .agg(
            to_utc(F.min("sent_at")).alias("started_at"),
            count("*").alias("polls"),
            count("usable").alias("answered"),
            count_if("usable").alias("usable"),
            change_count.alias("changes"),
            (count_if("usable") - change_count).alias("repeats"),
            (F.max("rcid") - F.min("rcid") + 1 - change_count).alias("missed"),
        )
    )


def get_rcid_timestamps(responses: DataFrame) -> DataFrame:
    """Return each distinct `rcid` in the responses with its earliest valid `timestamp`, if any."""
    return (
        read_entries(responses, struct(rcid=LONG, timestamp=STRING))
        .filter(col("rcid").isNotNull())
        .groupBy("rcid")
        .agg(F.min(parse_iso_time(col("timestamp"))).alias("timestamp"))
    )


def find_rcid_gaps(rcid_timestamps: DataFrame) -> DataFrame:
    """Find the missing `rcid` ranges, each with the nearest known timestamp on either side.

    A request needs these two timestamps to backfill the range.
    """
    timestamped_rcid = when(col("timestamp").isNotNull(), F.struct("rcid", "timestamp"))
    time_bounds = {
        "since": max_before(timestamped_rcid),
        "until": min_after(timestamped_rcid),
    }
    ordered = with_running_aggregates(
        rcid_timestamps, [], ["rcid"], below=max_before("rcid"), **time_bounds
    )
    gap_start = col("below") + 1
    gap_end = col("rcid") - 1
    return ordered.filter(gap_start <= gap_end).select(
        gap_start.alias("first_rcid"),
        gap_end.alias("last_rcid"),
        (gap_end - gap_start + 1).alias("missed"),
        col("since.timestamp").alias("missed_from"),
        coalesce("timestamp", "until.timestamp").alias("missed_until"),
    )


def summarize_endpoints(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize request outcomes and response latency per endpoint URL and UTC day."""
    distinct_responses = responses.select("poll_id", "received_at", "status").distinct()
    has_response = col("received_at").isNotNull()
    is_success = col("status").between(200, 299)
    latency_ms = floor_divide(
        unix_micros("received_at") - unix_micros("sent_at"), MILLISECOND
    )
    return (
        requests.join(distinct_responses, "poll_id", "left")
        .groupBy("url", day_of(to_utc("sent_at")).alias("day"))
        .agg(
            count("*").alias("requests"),
            count_if(~has_response).alias("timeouts"),
            count_if(has_response & col("status").isNull()).alias("broken"),
            count_if(~is_success).alias("http_errors"),
            avg(latency_ms).alias("mean_wait_ms"),
            F.max(latency_ms).alias("max_wait_ms"),
        )
    )


def feed_missed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the `rcid` ranges that do not appear in any stored poll response."""
    return find_rcid_gaps(
        get_rcid_timestamps(read_table(spark, data_dir, "feed_responses"))
    )


def feed_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed endpoints by failures and latency, to help choose an endpoint and timeout."""
    requests = read_table(spark, data_dir, "feed_requests")
    return summarize_endpoints(requests, read_table(spark, data_dir, "feed_responses"))


def poll_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on every recorded producer run."""
    requests = read_table(spark, data_dir, "feed_requests")
    return summarize_runs(requests, read_table(spark, data_dir, "feed_responses"))
