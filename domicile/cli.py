"""Command-line interface. A job's keyword arguments become options and its docstring the help text."""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from domicile import catalog
from domicile.functions.address_types import KindRules
from domicile.plans.sync.images import SOURCE_OBJECTS, SourceObject
from domicile.session import build_session
from domicile.sources.stored import read_table

# argparse settings per type annotation. Other arguments, such as transforms, are Python API only.
OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime.datetime: {"type": datetime.datetime.fromisoformat},
    datetime.datetime | None: {"type": datetime.datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    str | SourceObject: {"choices": SOURCE_OBJECTS},
    Sequence[str | SourceObject]: {"choices": SOURCE_OBJECTS, "nargs": "+"},
    Sequence[datetime.date]: {"type": datetime.date.fromisoformat, "nargs": "+"},
    KindRules: {"type": json.loads, "metavar": "JSON"},
    dict[str, float] | None: {"type": json.loads, "metavar": "JSON"},
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    packages: Sequence[ModuleType] = catalog.PACKAGES,
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("domicile").setLevel(logging.INFO)

    function = options["function"]
    spark = spark or build_session(function.__name__)
    result = function(spark, **_build_arguments(function, options))
    if result is not None and options["save"]:
        result.write.parquet(options["save"])
    elif result is not None and options["show"]:
        result.show(options["show"], truncate=60)


def build_parser(
    packages: Sequence[ModuleType] = catalog.PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="domicile")
    subparsers = parser.add_subparsers(required=True)
    groups = (
        ("job", "Run a job on the paths given.", catalog.discover_jobs(packages)),
        ("query", "Run a query on a data folder.", catalog.queries(packages)),
    )
    for group, help_text, functions in groups:
        group_subparsers = subparsers.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, function in functions.items():
            _add_command(group_subparsers, name, function)
    _add_command(subparsers, "read", read_table)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    _add_options(parser, function)
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="a new Parquet folder to write them all to"
    )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation in OPTION_TYPES:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            if parameter.default is parameter.empty:
                option_kwargs = {"required": True}
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option, **OPTION_TYPES[parameter.annotation], **option_kwargs
            )


def _build_arguments(function: Callable, options: dict) -> dict:
    arguments = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            arguments[name] = parameter.annotation(
                **_build_arguments(parameter.annotation, options)
            )
        elif name in options:
            arguments[name] = options[name]
    return arguments
