"""Resume consuming a topic from another consumer's committed offsets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, zeroifnull

from editwake.operators.messages import decode_changes_with_offsets
from editwake.schemas import (
    CONSUMER_COMMIT_SCHEMA,
    CHANGE_WITH_OFFSET_SCHEMA,
    TOPIC_PARTITION_COLUMNS,
)
from editwake.sinks.batch_tables import AppendTable
from editwake.sources.tables import read_table
from editwake.sources.topics import Offsets, Topic, retained_topic
from editwake.streaming.runs import StreamRun
from editwake.workspace import new_folder


def last_commits(commits: DataFrame) -> DataFrame:
    """Return each partition's `next_offset` from its latest epoch, even after an offset rewind."""
    latest_offset = max_by("next_offset", "epoch_id").alias("next_offset")
    return commits.groupBy(*TOPIC_PARTITION_COLUMNS).agg(latest_offset)


def is_unread() -> Column:
    """Return a predicate matching unconsumed records after a left join to `last_commits`."""
    return col("next_offset").isNull() | (col("offset") >= col("next_offset"))


def committed_offsets(commits: DataFrame) -> Offsets:
    """Collect `last_commits` to the driver. There is only one row per topic partition."""
    return {
        (topic, partition): offset
        for topic, partition, offset in last_commits(commits).collect()
    }


def resume_from_commits(
    topic: Topic,
    previous_commits: DataFrame,
    target: AppendTable,
    commits: AppendTable,
    run: StreamRun,
) -> None:
    """Append the records the previous consumer has not read, and continue its commit log.

    Offsets are computed from each batch's written rows, so commits never get ahead of `target`.
    """
    (first_epoch,) = previous_commits.agg(zeroifnull(F.max("epoch_id") + 1)).first()

    def write_batch(records: DataFrame, batch_id: int) -> None:
        target.append(decode_changes_with_offsets(records), batch_id)
        written_by_partition = target.read_batch(batch_id).groupBy(
            *TOPIC_PARTITION_COLUMNS
        )
        commits.append(
            written_by_partition.agg(
                (F.max("offset") + 1).alias("next_offset"),
                lit(first_epoch + batch_id).alias("epoch_id"),
                current_timestamp().alias("committed_at"),
            ),
            batch_id,
        )

    unread_records = topic.stream_from(
        previous_commits.sparkSession, committed_offsets(previous_commits)
    )
    run.each_batch(unread_records, write_batch)


def topic_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the retained topic from the committed offsets and return the decoded records."""
    target = AppendTable(spark, new_folder(spark, "changes"), CHANGE_WITH_OFFSET_SCHEMA)
    commits = AppendTable(spark, new_folder(spark, "commits"), CONSUMER_COMMIT_SCHEMA)
    previous_commits = read_table(spark, data_dir, "consumer_commits")
    resume_from_commits(
        retained_topic(data_dir),
        previous_commits,
        target,
        commits,
        StreamRun.once(spark),
    )
    return target.read()
