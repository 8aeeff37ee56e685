"""Command-line interface: `python -m barcast <job> --argument value ...`.

Each public job function is a subcommand, and its parameters are the options. Pass a DataFrame as a
Parquet table path, a warehouse as its directory, and settings as a preset name or JSON.
Pass a database as its JDBC URL; additional JDBC options are read from the Spark session config.
"""

import argparse
import datetime
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barcast.forecasting.presets import PRESETS
from barcast.forecasting.settings import Settings
from barcast.plans import (
    backtests,
    evaluation,
    grids,
    ingest,
    market,
    nightly,
    prices,
    returns,
    samples,
    scoring,
    steps,
    training,
)
from barcast.session import build_session
from barcast.sources.database import Database, get_jdbc_options
from barcast.sources.tables import Table, Warehouse
from barcast.streaming import backfill, updates

JOB_MODULES = (
    ingest,
    prices,
    returns,
    samples,
    market,
    training,
    grids,
    scoring,
    nightly,
    evaluation,
    backtests,
    updates,
    backfill,
    steps,
)


def discover_jobs(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> None:
    """Run a job, then show the first rows of its result or save the full result as Parquet."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options["job"]]
    spark = build_session()
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif name in options:
            job_kwargs[name] = _convert_option(
                spark, parameter.annotation, options[name]
            )
    result = job(**job_kwargs)
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show()


def _build_parser(modules: Sequence[types.ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--save", help="a new folder for the result, as Parquet")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    nargs=(
                        "+"
                        if typing.get_origin(parameter.annotation) is Sequence
                        else None
                    ),
                )
    return parser


def _convert_option(spark: SparkSession, kind: type, text: str | list[str]) -> object:
    """Convert a command-line option string to a value of type `kind`."""
    type_args = typing.get_args(kind)
    if typing.get_origin(kind) is Sequence:
        return [_convert_option(spark, type_args[0], item) for item in text]
    if type_args:
        is_none = text == "none" and types.NoneType in type_args
        return None if is_none else _convert_option(spark, type_args[0], text)
    if kind is DataFrame:
        table = Table(spark, text)
        return table.read() if table.exists() else spark.read.parquet(text)
    if kind in (Warehouse, Table):
        return kind(spark, text)
    if kind is Database:
        return Database(text, get_jdbc_options(spark))
    if kind is Settings:
        return PRESETS.get(text) or Settings.from_json(text)
    if kind in (datetime.date, datetime.datetime):
        return kind.fromisoformat(text)
    if kind is bool:
        return {"true": True, "false": False}[text.lower()]
    return kind(text)
