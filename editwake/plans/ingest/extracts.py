"""Extract all changes, log events and flag counts from landed feed responses.

The producer, by contrast, publishes only the latest change in each response.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, max_by

from editwake.functions.json import parse_object
from editwake.functions.times import day_of, parse_iso_time
from editwake.operators.feed import (
    RECENT_CHANGES,
    FeedLayout,
    flatten,
    has_key,
    read_entries,
)
from editwake.operators.messages import value_fields, with_event_time
from editwake.schemas import LONG, STRING, struct
from editwake.sinks.catalog import CatalogTable
from editwake.sources.tables import read_table

_FEED_LOG_ENTRY_SCHEMA = struct(
    type=STRING,
    logid=LONG,
    logtype=STRING,
    logaction=STRING,
    logparams=STRING,
    title=STRING,
    user=STRING,
    pageid=LONG,
    timestamp=STRING,
)

# Maps each flag's JSON key to its count column. A flag is set whenever its key is present.
_FLAG_COLUMNS = {
    "bot": "bot_changes",
    "anon": "anon_changes",
    "minor": "minor_changes",
    "userhidden": "hidden_changes",
}

_FLAGGED_ENTRY_SCHEMA = struct(
    rcid=LONG, type=STRING, timestamp=STRING, **dict.fromkeys(_FLAG_COLUMNS, STRING)
)


def listed_changes(
    responses: DataFrame, layout: FeedLayout = RECENT_CHANGES, limit: int | None = None
) -> DataFrame:
    """Return valid entries at positions below `limit` as typed rows with poll ID and position."""
    valid_entries = flatten(responses, layout, limit).filter("usable")
    return with_event_time(valid_entries).select(
        "poll_id", "position", *value_fields(layout.message), "timestamp"
    )


def log_events(responses: DataFrame) -> DataFrame:
    """Return one row per log event (move, deletion, block, etc.), taken from its latest poll."""
    # Few responses contain log events. To avoid parsing the rest, prefilter on the `logid` key
    # or a Unicode escape that could encode part of it.
    body = col("body")
    candidates = responses.filter(body.contains('"logid"') | body.contains(r"\u006"))
    log_entries = read_entries(candidates, _FEED_LOG_ENTRY_SCHEMA).filter(
        (col("type") == "log") & col("logid").isNotNull()
    )
    log_params = parse_object(col("logparams"), struct(target_title=STRING))
    event = F.struct(
        col("logtype").alias("log_type"),
        col("logaction").alias("log_action"),
        "title",
        col("user").alias("username"),
        col("pageid").alias("pageId"),
        log_params["target_title"].alias("target_title"),
        parse_iso_time(col("timestamp")).alias("timestamp"),
    )
    recency_key = F.struct("received_at", "poll_id", -col("position"))
    return (
        log_entries.groupBy("logid")
        .agg(
            max_by(event, recency_key).alias("event"),
            count_distinct("poll_id").alias("polls"),
        )
        .select("logid", "event.*", "polls")
    )


def flag_counts(responses: DataFrame) -> DataFrame:
    """Count total and flagged changes per day and change type, deduplicated by `rcid`."""
    entries = (
        read_entries(responses, _FLAGGED_ENTRY_SCHEMA)
        .select(
            day_of(parse_iso_time(col("timestamp"))).alias("day"),
            col("type").alias("change_type"),
            "rcid",
            *(has_key(key).alias(key) for key in _FLAG_COLUMNS),
        )
        .dropna(subset=["day", "change_type", "rcid"])
    )
    changes = entries.groupBy("day", "change_type", "rcid").agg(
        *(bool_or(key).alias(key) for key in _FLAG_COLUMNS)
    )
    return changes.groupBy("day", "change_type").agg(
        count("*").alias("changes"),
        *(count_if(key).alias(column) for key, column in _FLAG_COLUMNS.items()),
    )


def feed_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changes in the landed responses, deduplicating responses that landed twice."""
    return listed_changes(read_table(spark, data_dir, "feed_responses")).distinct()


def feed_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log events from the landed responses to a new table."""
    events = log_events(read_table(spark, data_dir, "feed_responses"))
    target = CatalogTable.in_new_database(spark, "log_events")
    target.create(spark, events.schema)
    target.append(events)
    return target.read(spark)


def feed_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot, anonymous, minor and hidden-user changes per day in the landed responses."""
    return flag_counts(read_table(spark, data_dir, "feed_responses"))
