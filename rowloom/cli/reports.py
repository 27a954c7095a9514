"""Commands that run reports and recipes on a folder containing the standard tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from rowloom import plans, recipes
from rowloom.cli.options import Arguments, Commands
from rowloom.sources.tables import preview, replace_parquet

Report = Callable[[SparkSession, str], DataFrame]


def _discover_reports() -> Iterator[Report]:
    for package in (plans, recipes):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name)).values()
            yield from (
                obj
                for obj in members
                if _is_report(obj) and obj.__module__ == module.name
            )


def _is_report(member: object) -> bool:
    """Return whether ``member`` is a public ``(spark, data_dir) -> DataFrame`` function."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def list_reports(spark: SparkSession, args: Arguments) -> None:
    """Print the name and summary of every report and recipe."""
    for function in _discover_reports():
        name = f"{function.__module__.removeprefix('rowloom.')}:{function.__name__}"
        print(name, inspect.getdoc(function).splitlines()[0], sep="\t")


def report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or recipe, such as plans.movies:top_movies_per_genre, on a folder of tables."""
    result = pkgutil.resolve_name(f"rowloom.{args.name}")(spark, args.data_dir)
    print(preview(replace_parquet(result, args.output) if args.output else result))


def register(commands: Commands) -> None:
    commands.add(list_reports)
    add_option = commands.add(report, "name", "data_dir").add_argument
    add_option("--output", help="also write the whole result here")
