"""Shared CLI options and helpers that build objects from the parsed arguments."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from editwake.operators.frames import conform_to_schema
from editwake.schemas import STORED_CHANGE_SCHEMA, TOPIC_NAME
from editwake.sinks.catalog import CatalogTable
from editwake.sinks.jdbc import JdbcTable
from editwake.sources.topics import FolderTopic, KafkaTopic, Topic
from editwake.streaming.runs import StreamRun


def add_command(
    subparsers, name: str, doc_source: Callable, **defaults
) -> ArgumentParser:
    """Add a subcommand that uses the docstring of `doc_source` as its help text."""
    docstring = inspect.getdoc(doc_source)
    command = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    command.set_defaults(**defaults)
    return command


def _read_options(path: str | None) -> dict[str, str]:
    """Read connector options from a JSON file, to keep credentials out of the process list."""
    options = json.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    return {name: str(value) for name, value in options.items()}


def add_topic_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help="kafka://HOST:PORT/NAME, or a folder"
    )
    command.add_argument(
        "--kafka-options", help="JSON file of further connector options"
    )


def open_topic(uri: str, options_file: str | None = None) -> Topic:
    """Open a topic from a `kafka://HOST:PORT[,HOST:PORT...][/NAME]` URI or a directory path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name or TOPIC_NAME, options=_read_options(options_file))


def open_topic_from_args(args: Namespace) -> Topic:
    return open_topic(args.topic, args.kafka_options)


def add_run_options(command: ArgumentParser, every: str = StreamRun.every) -> None:
    command.add_argument(
        "--progress", required=True, help="folder from which a restart resumes"
    )
    command.add_argument(
        "--every", default=every, help="time between batches (%(default)s)"
    )
    command.add_argument(
        "--drain", action="store_true", help="work off what is there and exit"
    )
    command.add_argument("--seconds", type=float, help="exit after this long")


def run_of(args: Namespace) -> StreamRun:
    return StreamRun(args.progress, args.every, args.drain, args.seconds)


def add_table_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--table", required=True, help="DATABASE.TABLE, created if absent"
    )
    command.add_argument("--location", help="folder for a new catalog database")
    command.add_argument(
        "--jdbc-url", help="write to this database, not to Spark's catalog"
    )
    command.add_argument(
        "--jdbc-options", help="JSON file of credentials and connector options"
    )
    command.add_argument("--rows-per-write", type=int, default=JdbcTable.rows_per_write)
    command.add_argument("--connections", type=int, default=JdbcTable.connections)
    command.add_argument(
        "--column-types", type=json.loads, default={}, help="JSON object"
    )


def build_table_from_args(args: Namespace) -> CatalogTable | JdbcTable:
    if args.jdbc_url:
        write_settings = (args.rows_per_write, args.connections)
        options = _read_options(args.jdbc_options)
        return JdbcTable(
            args.jdbc_url, args.table, *write_settings, options, args.column_types
        )
    database, _, name = args.table.rpartition(".")
    return CatalogTable(database or "default", name, args.location)


def add_stored_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--stored", required=True, help="Parquet with the stored changes"
    )


def read_stored_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    return conform_to_schema(spark.read.parquet(args.stored), STORED_CHANGE_SCHEMA)
