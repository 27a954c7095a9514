"""Run a rowloom job. Inputs and outputs are Parquet unless otherwise noted."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from rowloom.cli import etl, inference, reports, search, streams
from rowloom.cli.options import Commands
from rowloom.inference.embedding import resolve_model_dimension
from rowloom.inference.models import EmbeddingModel
from rowloom.session import get_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, for runs without spark-submit")
    commands = Commands(parser)
    for group in (etl, inference, search, streams, reports):
        group.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowloom").setLevel(logging.INFO)
    spark = get_session(master=args.master)
    model = getattr(args, "model", None)
    if isinstance(model, EmbeddingModel) and model.width is None:
        args.model = resolve_model_dimension(spark, model, args.quota)
    args.job(spark, args)
