"""Producer that polls the feed, lands the responses and publishes their changes to a topic."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from editwake.folders import Folder
from editwake.operators.feed import RECENT_CHANGES, FeedLayout, flatten
from editwake.operators.messages import encode, with_message_values
from editwake.schemas import FEED_RESPONSE_SCHEMA, MESSAGE_SCHEMA
from editwake.sinks.batch_tables import current_stream_id
from editwake.sources.http import (
    HTTP_RESPONSE_SCHEMA,
    Transport,
    fetch,
    build_poll_requests,
)
from editwake.sources.tables import read_files, read_table, stream_files
from editwake.sources.topics import FolderTopic, Topic
from editwake.streaming.runs import StreamRun
from editwake.workspace import new_folder

log = logging.getLogger(__name__)


class PublishStats(NamedTuple):
    """Counts of published messages and skipped invalid responses or entries."""

    published: int = 0
    skipped: int = 0


def poll(
    requests: DataFrame,
    landing_dir: str,
    transport: Transport,
    timeout: float = 10.0,
    concurrency: int | None = None,
) -> DataFrame:
    """Send the requests, write all responses and failures to `landing_dir`, and return them."""
    spark = requests.sparkSession
    folder = Folder(spark, landing_dir)
    name = f"poll-{uuid.uuid4().hex}"
    folder.add_once(name, fetch(requests, transport, timeout, concurrency))
    return read_files(spark, (folder / name).path, HTTP_RESPONSE_SCHEMA)


def run_feed_poller(
    spark: SparkSession,
    url: str,
    landing_dir: str,
    transport: Transport,
    run: StreamRun,
    changes_per_poll: int = 1,
    timeout: float = 10.0,
) -> None:
    """Poll the feed once per micro-batch of `run`. Poll IDs resume from the checkpoint."""

    def fetch_batch(requests: DataFrame, batch_id: int) -> None:
        folder = Folder(spark, landing_dir)
        name = f"poll-{current_stream_id(spark)}-{batch_id}"
        folder.add_once(name, fetch(requests, transport, timeout, at_once=1))

    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    polls = rate_stream.select(col("value").alias("poll_id"))
    run.each_batch(build_poll_requests(polls, url, changes_per_poll), fetch_batch)


def publish_responses(
    responses: DataFrame,
    topic: Topic,
    limit: int | None = 1,
    layout: FeedLayout = RECENT_CHANGES,
    send_id: str | None = None,
) -> PublishStats:
    """Publish the latest `limit` entries of each response, or all entries if `limit` is `None`.

    Entries missing a required key are skipped but still count toward `limit`. Malformed or empty
    responses are also skipped. Invalid input does not fail the job, but a publish error does.
    """
    is_valid = col("usable")
    observation = Observation()
    entries = flatten(responses.select("body"), layout, limit).observe(
        observation,
        count_if(is_valid).alias("published"),
        count_if(~is_valid).alias("skipped"),
    )
    topic.publish(encode(entries.filter(is_valid), layout.message), send_id)
    stats = PublishStats(**observation.get)
    log.info("published %d changes and skipped %d unusable ones", *stats)
    return stats


def produce(
    spark: SparkSession,
    landing_dir: str,
    topic: Topic,
    run: StreamRun,
    limit: int | None = 1,
    layout: FeedLayout = RECENT_CHANGES,
) -> PublishStats:
    """Publish the responses that have landed since the last run with the same checkpoint."""
    total = PublishStats()

    def publish_batch(responses: DataFrame, batch_id: int) -> None:
        nonlocal total
        send_id = f"{current_stream_id(spark)}-{batch_id}"
        stats = publish_responses(responses, topic, limit, layout, send_id)
        total = PublishStats(
            total.published + stats.published, total.skipped + stats.skipped
        )

    topic.create(spark)
    run.each_batch(
        stream_files(spark, landing_dir, FEED_RESPONSE_SCHEMA).select("body"),
        publish_batch,
    )
    return total


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest change from each landed response and return the topic's messages."""
    topic = FolderTopic(new_folder(spark, "topic"))
    publish_responses(read_table(spark, data_dir, "feed_responses"), topic)
    return with_message_values(topic.read(spark)).select("topic", *MESSAGE_SCHEMA.names)
