"""The `follow` command, which continuously updates a table from a live topic."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from editwake.cli import options
from editwake.streaming import (
    bursts,
    cleaning,
    dashboards,
    new_pages,
    reverts,
    seeded,
    sessions,
)
from editwake.workspace import cleanup_saved_tables

# Each function takes the topic records, an output directory and a `StreamRun`. Seeded streams
# also take the stored table as their first argument.
STREAMS = {
    "clean": cleaning.fan_out,
    "dedupe": cleaning.deduplicate,
    "minutes": dashboards.track_minutes,
    "editors": dashboards.track_editors,
    "hot_pages": dashboards.track_hot_pages,
    "distinct_counts": dashboards.track_distinct_counts,
    "health": dashboards.track_health,
    "sessions": sessions.track_sessions,
    "reverts": reverts.track_reverts,
    "bursts": bursts.track_bursts,
    "new_pages": new_pages.watch_new_pages,
    "pages": seeded.track_pages,
    "days": seeded.refresh_days,
    "newcomers": seeded.track_newcomers,
}


def follow_command(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a table from a topic."""
    input_dfs = [options.open_topic_from_args(args).stream(spark)]
    if "stored" in args:
        input_dfs.insert(0, options.read_stored_changes(spark, args))
    stream_kwargs = {"horizon": args.horizon} if "horizon" in args else {}
    args.stream(*input_dfs, args.into, options.run_of(args), **stream_kwargs)
    cleanup_saved_tables(spark)


def add_commands(subparsers) -> None:
    follow_parser = options.add_command(
        subparsers, "follow", follow_command, action=follow_command
    )
    table_subparsers = follow_parser.add_subparsers(required=True, metavar="TABLE")
    for name, stream_fn in STREAMS.items():
        command = options.add_command(
            table_subparsers, name, stream_fn, stream=stream_fn
        )
        command.add_argument("--into", required=True, help="folder for the table")
        options.add_topic_options(command)
        options.add_run_options(command)
        parameters = inspect.signature(stream_fn).parameters
        if "stored" in parameters:
            options.add_stored_option(command)
        if "horizon" in parameters:
            command.add_argument(
                "--horizon", help="forget changes after this long, e.g. '7 days'"
            )
