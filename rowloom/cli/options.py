"""Subcommand registration and shared command-line options."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable

from pyspark.sql import SparkSession

from rowloom.inference.pacing import Quota

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]


def _quota(rate: str) -> Quota | None:
    return Quota(float(rate)) if float(rate) else None


def add_rate_option(command: argparse.ArgumentParser) -> None:
    """Add the ``--rate`` option, which is parsed into ``args.quota``."""
    help_text = "requests per second for the whole cluster, 0 for no limit (default: 1)"
    command.add_argument(
        "--rate", dest="quota", metavar="N", type=_quota, default="1", help=help_text
    )


class Commands:
    """Registry of subcommands for an argument parser."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="job")

    def add(
        self, job: Job, *positionals: str, model: object = None
    ) -> argparse.ArgumentParser:
        """Register a subcommand using the job function's name and docstring.

        If a default ``model`` is given, the job also gets ``model`` and ``quota`` arguments.
        """
        name = job.__name__.replace("_", "-")
        command = self._parsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional)
        if model is not None:
            help_text = (
                "your own model as module:attribute, instead of the offline stand-in"
            )
            command.add_argument(
                "--model", type=pkgutil.resolve_name, default=model, help=help_text
            )
            add_rate_option(command)
        return command
