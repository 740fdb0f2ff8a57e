"""Commands that ingest changes from the feed into a table via a topic."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from editwake.cli import options
from editwake.plans.ingest import consumer, producer, tap
from editwake.plans.ingest.database import archive_in_database
from editwake.plans.upkeep.catch_up import catch_up
from editwake.schemas import FEED_REQUEST_SCHEMA
from editwake.sinks.jdbc import JdbcTable
from editwake.sources.http import http_transport
from editwake.sources.tables import read_files
from editwake.workspace import cleanup_saved_tables


def poll_command(spark: SparkSession, args: Namespace) -> None:
    """Poll a wiki for recent changes and write the responses to the landing directory."""
    transport = http_transport(args.user_agent)
    stream_run = options.run_of(args)
    producer.run_feed_poller(
        spark, args.url, args.landing, transport, stream_run, args.changes, args.timeout
    )


def fetch_command(spark: SparkSession, args: Namespace) -> None:
    """Send a table of requests in parallel and write the responses to the landing directory."""
    requests_df = read_files(spark, args.requests, FEED_REQUEST_SCHEMA)
    transport = http_transport(args.user_agent)
    responses_df = producer.poll(
        requests_df, args.landing, transport, args.timeout, args.at_once
    )
    responses_df.groupBy("error").count().show()


def catch_up_command(spark: SparkSession, args: Namespace) -> None:
    """Fetch missed changes to fill the gaps between landed responses."""
    transport = http_transport(args.user_agent)
    request_options = {
        "timeout": args.timeout,
        "retries": args.retries,
        "at_once": args.at_once,
    }
    responses_df, open_gaps_df = catch_up(
        spark, args.url, args.landing, transport, **request_options
    )
    print(
        f"sent {responses_df.count()} requests, left {open_gaps_df.count()} stretches unfinished"
    )
    cleanup_saved_tables(spark)


def produce_command(spark: SparkSession, args: Namespace) -> None:
    """Publish the changes from landed responses to a topic."""
    topic = options.open_topic_from_args(args)
    limit = None if args.all_changes else 1
    counts = producer.produce(spark, args.landing, topic, options.run_of(args), limit)
    print(f"published {counts.published}, skipped {counts.skipped}")


def consume_command(spark: SparkSession, args: Namespace) -> None:
    """Append a topic's changes, or its raw records, to a table."""
    topic = options.open_topic_from_args(args)
    table = options.build_table_from_args(args)
    stream_run = options.run_of(args)
    is_jdbc = isinstance(table, JdbcTable)
    if args.raw:
        (archive_in_database if is_jdbc else consumer.archive)(
            spark, topic, table, stream_run
        )
    elif is_jdbc:
        consumer.consume_once(spark, topic, table, stream_run)
    else:
        consumer.consume(spark, topic, table, stream_run)


def tap_command(spark: SparkSession, args: Namespace) -> None:
    """Print a topic's records as they arrive."""
    topic = options.open_topic_from_args(args)
    tap.tap(
        spark, topic, args.progress, args.preview, args.every, args.drain, args.seconds
    )


def _add_request_options(command: ArgumentParser) -> None:
    command.add_argument("--landing", required=True, help="folder for the answers")
    command.add_argument(
        "--timeout", type=float, default=10.0, help="seconds to wait for each"
    )
    command.add_argument("--user-agent", default="editwake")


def add_commands(subparsers) -> None:
    def register_command(name: str, action: Callable) -> ArgumentParser:
        return options.add_command(subparsers, name, action, action=action)

    command = register_command("poll", poll_command)
    command.add_argument("--url", required=True, help="the wiki's API address")
    command.add_argument(
        "--changes", type=int, default=1, help="changes to ask for each time"
    )
    _add_request_options(command)
    options.add_run_options(command, every="1 second")

    command = register_command("fetch", fetch_command)
    command.add_argument(
        "--requests", required=True, help="Parquet with poll_id, url and params"
    )
    command.add_argument(
        "--at-once", type=int, default=1, help="requests in flight (%(default)s)"
    )
    _add_request_options(command)

    command = register_command("catch_up", catch_up_command)
    command.add_argument(
        "--retries", type=int, default=1, help="further tries at a failed page"
    )
    command.add_argument("--url", required=True, help="the wiki's API address")
    command.add_argument(
        "--at-once", type=int, default=1, help="requests in flight (%(default)s)"
    )
    _add_request_options(command)

    command = register_command("produce", produce_command)
    command.add_argument("--landing", required=True, help="folder with the answers")
    command.add_argument(
        "--all-changes", action="store_true", help="not just each one's newest"
    )
    options.add_topic_options(command)
    options.add_run_options(command)

    command = register_command("consume", consume_command)
    command.add_argument(
        "--raw", action="store_true", help="store the records unparsed"
    )
    options.add_topic_options(command)
    options.add_table_options(command)
    options.add_run_options(command)

    command = register_command("tap", tap_command)
    command.add_argument(
        "--preview", type=int, help="show only this many records of each batch"
    )
    options.add_topic_options(command)
    options.add_run_options(command, every=tap.TAP_TRIGGER_INTERVAL)
