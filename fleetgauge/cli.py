"""Run fleetgauge jobs and reports. Timestamps are Unix epoch milliseconds (UTC); durations are milliseconds."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.commands import JOBS, REPORTS
from fleetgauge.periods import Period
from fleetgauge.plans.sketches import read_device_sketches
from fleetgauge.plans.snapshot import TableStatus
from fleetgauge.queries.catalog import run_query
from fleetgauge.session import build_session
from fleetgauge.sinks.folders import Folder, publish_atomically
from fleetgauge.sinks.tables import resolve_batch_name
from fleetgauge.sources.feeds import follow_lines, follow_table
from fleetgauge.sources.store import read_analytics, read_device_checks, read_store
from fleetgauge.sources.text import read_lines
from fleetgauge.streaming.runner import LiveJob, Progress

# DataFrame arguments are passed as paths. The parameter name selects the reader.
READERS = {
    "datapoints": read_store,
    "analytics": read_analytics,
    "checks": read_device_checks,
    "sketches": read_device_sketches,
    "lines": read_lines,
    "export_lines": read_lines,
    "cells": lambda spark, path: spark.read.parquet(path),
    "feed": follow_table,
    "log_feed": follow_lines,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using its parameters as options and its docstring as help."""
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in {**JOBS, **REPORTS, "query": run_query}.items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
        )
        subparser.set_defaults(function=function, is_report=name not in JOBS)
        for parameter in _get_parameters(function):
            _add_option(subparser, parameter)
        if name not in JOBS:
            subparser.add_argument(
                "--output",
                help="a new folder for the rows as Parquet; without it, some are shown",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 2 for invalid arguments and 1 for a dropped snapshot."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.function(
            **{
                param.name: _resolve_argument(spark, param, args)
                for param in _get_parameters(args.function)
            }
        )
        _output_result(spark, result, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {type(error).__name__}: {error}\n")
    return int(result is TableStatus.DROPPED)


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, or the first member if it is a union."""
    annotation = parameter.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = _get_parameter_type(parameter)
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is Progress:
        subparser.add_argument(
            "--checkpoint", required=True, help="the folder from which the job resumes"
        )
        subparser.add_argument(
            "--every",
            help="such as '1 minute'; without it, the job catches up and ends",
        )
    elif param_type is Period:
        subparser.add_argument(
            flag, type=int, nargs=2, metavar=("FIRST", "LAST"), **kwargs
        )
    elif param_type is DataFrame:
        subparser.add_argument(flag, metavar="PATH", **kwargs)
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif get_origin(param_type) is Mapping:
        subparser.add_argument(flag, nargs="+", metavar="NAME=VALUE", **kwargs)
    elif get_origin(param_type) is Sequence:
        subparser.add_argument(flag, nargs="+", metavar="NAME", **kwargs)
    elif param_type is not SparkSession:
        subparser.add_argument(flag, type=param_type, **kwargs)


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    param_type = _get_parameter_type(parameter)
    if param_type is SparkSession:
        return spark
    if param_type is Progress:
        return Progress(args.checkpoint, args.every)
    arg_value = getattr(args, parameter.name)
    if arg_value is parameter.default:
        return arg_value
    if parameter.name == "feed":
        return follow_table(spark, arg_value, checkpoint=args.checkpoint)
    if param_type is DataFrame:
        return READERS[parameter.name](spark, arg_value)
    if param_type is Period:
        return Period(*arg_value)
    if get_origin(param_type) is Mapping:
        value_type = get_args(param_type)[1]
        return {
            name: value_type(value)
            for name, _, value in (pair.partition("=") for pair in arg_value)
        }
    return arg_value


def _output_result(
    spark: SparkSession, result: object, args: argparse.Namespace
) -> None:
    if args.is_report and args.output:
        publish_atomically(
            Folder(spark, args.output), result.write.parquet, resolve_batch_name()
        )
    elif args.is_report:
        result.show(truncate=60)
    elif isinstance(result, LiveJob):
        result.wait()
    elif isinstance(result, TableStatus):
        print(result)
    elif isinstance(result, list):
        print(*result, sep="\n")
