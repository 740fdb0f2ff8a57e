"""Maintenance commands that repair a day-partitioned table from a topic, and vice versa."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from editwake.cli import options
from editwake.plans.ingest.loads import backfill
from editwake.plans.upkeep import compaction, erasure, refill, republish
from editwake.schemas import FEED_RESPONSE_SCHEMA
from editwake.sinks.day_table import EVENT_DAY_COLUMN, DayTable
from editwake.sources.tables import read_files


def backfill_command(spark: SparkSession, args: Namespace) -> None:
    """Decode all records retained in a topic and overwrite a day-partitioned table with them."""
    backfill(options.open_topic_from_args(args).read(spark), args.into)


def compact_command(spark: SparkSession, args: Namespace) -> None:
    """Copy stored changes to a new day-partitioned table, dropping duplicates and blank rows."""
    compaction.compact(options.read_stored_changes(spark, args), args.into)


def merge_command(spark: SparkSession, args: Namespace) -> None:
    """Insert missing changes from a topic into a day-partitioned table."""
    target = DayTable(spark, args.into, refill.CHANGE_WITH_ORIGIN_SCHEMA)
    refill.merge(options.open_topic_from_args(args).read(spark), target)


def reload_command(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of day partitions from a topic, backing up the old partitions."""
    target = DayTable(spark, args.into, refill.CHANGE_WITH_ORIGIN_SCHEMA)
    refill.reload(
        options.open_topic_from_args(args).read(spark),
        target,
        args.first_day,
        args.last_day,
    )


def republish_command(spark: SparkSession, args: Namespace) -> None:
    """Republish stored changes to a topic."""
    republish.publish_history(
        options.read_stored_changes(spark, args), options.open_topic_from_args(args)
    )


def erase_command(spark: SparkSession, args: Namespace) -> None:
    """Erase usernames marked as hidden in landed responses from a day-partitioned table."""
    schema = (
        spark.read.parquet(args.into, mergeSchema=True).drop(EVENT_DAY_COLUMN).schema
    )
    revisions_df = erasure.hidden_revisions(
        read_files(spark, args.landing, FEED_RESPONSE_SCHEMA)
    )
    rewritten_days = erasure.erase_usernames(
        DayTable(spark, args.into, schema), revisions_df, args.retired
    )
    print(f"rewrote {len(rewritten_days)} days; destroy {args.retired} to finish")


def _add_erase_options(command: ArgumentParser) -> None:
    command.add_argument("--landing", required=True, help="folder with the answers")
    command.add_argument(
        "--retired", required=True, help="folder that the old files move to"
    )


def _add_target_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--into", required=True, help="folder of the table split by day"
    )


def _add_day_options(command: ArgumentParser) -> None:
    for flag in ("--first-day", "--last-day"):
        command.add_argument(
            flag, required=True, type=date.fromisoformat, help="UTC date, included"
        )


def add_commands(subparsers) -> None:
    def register_command(
        name: str, action: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        command = options.add_command(subparsers, name, action, action=action)
        for add_options in option_groups:
            add_options(command)

    register_command(
        "backfill", backfill_command, options.add_topic_options, _add_target_option
    )
    register_command(
        "compact", compact_command, options.add_stored_option, _add_target_option
    )
    register_command(
        "merge", merge_command, options.add_topic_options, _add_target_option
    )
    register_command(
        "reload",
        reload_command,
        options.add_topic_options,
        _add_target_option,
        _add_day_options,
    )
    register_command(
        "republish",
        republish_command,
        options.add_stored_option,
        options.add_topic_options,
    )
    register_command("erase", erase_command, _add_target_option, _add_erase_options)
