"""Command-line interface. Spark settings, such as the master, come from `spark-submit`."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import editwake
from editwake.cli import ingest, jobs, streams, upkeep


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="editwake", description=editwake.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (ingest, streams, upkeep, jobs):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(editwake.__name__).setLevel(logging.INFO)
    args.action(SparkSession.builder.appName("editwake").getOrCreate(), args)
