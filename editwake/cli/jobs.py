"""Register a subcommand for each job that runs on a data directory."""

import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from editwake import models, plans, streaming
from editwake.cli.options import add_command
from editwake.workspace import cleanup_saved_tables

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def job_command(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a data directory, and write its result or show the first rows."""
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    result_df = args.job(spark, args.data, **job_kwargs)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)
    cleanup_saved_tables(spark)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after `spark` and `data_dir`."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def add_commands(subparsers) -> None:
    for name, job in discover_jobs().items():
        command = add_command(subparsers, name, job, action=job_command, job=job)
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        command.add_argument("--out", help="new folder for the result, as Parquet")
        for param in _get_job_parameters(job):
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=getattr(param.annotation, "fromisoformat", param.annotation),
                default=param.default,
                help="default: %(default)s",
            )
