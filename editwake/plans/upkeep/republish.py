"""Republish changes that a topic never received or no longer retains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, json_object_keys

from editwake.functions.json import decode_utf8
from editwake.operators.changes import distinct_changes, is_blank
from editwake.operators.messages import decode, encode_changes, with_message_values
from editwake.plans.ingest.extracts import listed_changes
from editwake.schemas import (
    CHANGE_FIELDS,
    MESSAGE_SCHEMA,
    WIDE_SIZE_TYPES,
    struct,
    field_types,
)
from editwake.sources.tables import read_table
from editwake.sources.topics import FolderTopic, Topic
from editwake.workspace import new_folder

_WIDE_MESSAGE_SCHEMA = struct(**field_types(MESSAGE_SCHEMA) | WIDE_SIZE_TYPES)


def publish_history(stored: DataFrame, topic: Topic) -> None:
    """Publish one message per `uid`, skipping blank rows and using the feed's second precision."""
    changes = stored.filter(~is_blank()).select(*CHANGE_FIELDS, "uid").distinct()
    topic.publish(encode_changes(changes, keep_fraction=False))


def publish_missing_changes(
    responses: DataFrame, records: DataFrame, topic: Topic
) -> None:
    """Publish the complete changes that appear in `responses` but not in `records`.

    Fractional seconds are preserved so that the next run sees these changes as already published.
    """
    feed_changes = distinct_changes(listed_changes(responses))
    published = distinct_changes(decode(records))
    topic.publish(
        encode_changes(feed_changes.join(published, list(CHANGE_FIELDS), "left_anti"))
    )


def table_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored table to a new topic and return each message's values and JSON keys."""
    topic = FolderTopic(new_folder(spark, "topic"))
    publish_history(read_table(spark, data_dir, "stored_changes"), topic)
    json_keys = array_join(json_object_keys(decode_utf8(col("value"))), ",")
    return with_message_values(topic.read(spark), _WIDE_MESSAGE_SCHEMA).select(
        *MESSAGE_SCHEMA.names, json_keys.alias("json_keys")
    )


def republish_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish changes missing from the retained records to a new topic and return them decoded."""
    topic = FolderTopic(new_folder(spark, "topic"))
    responses = read_table(spark, data_dir, "feed_responses")
    publish_missing_changes(
        responses, read_table(spark, data_dir, "topic_records"), topic
    )
    return decode(topic.read(spark)).select(*CHANGE_FIELDS)
