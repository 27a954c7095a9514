"""Streaming commands that watch an input folder. Rerun a command to resume where it stopped."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowloom.cli.options import Arguments, Commands
from rowloom.inference.models import ECHO_MODEL, HASHING_MODEL
from rowloom.plans.inputs import QUESTION_VECTOR_DIM
from rowloom.plans.movies import RATINGS_SCHEMA
from rowloom.sources.versioned import VersionedTable
from rowloom.streaming.chat import CALLS_SCHEMA, start_chat_completion
from rowloom.streaming.pages import PAGES_SCHEMA, start_page_refresh
from rowloom.streaming.people import start_people_cleaning
from rowloom.streaming.questions import QUESTIONS_SCHEMA, start_question_export
from rowloom.streaming.ratings import start_genre_ratings
from rowloom.streaming.runner import read_line_stream, read_parquet_stream
from rowloom.streaming.vectors import start_vector_ingest


def _lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_line_stream(spark, args.inbox, args.files_per_batch)


def _rows(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    return read_parquet_stream(spark, args.inbox, schema, args.files_per_batch)


def _model_options(args: Arguments) -> dict[str, Any]:
    return {"model": args.model, "quota": args.quota, "every": args.every}


def watch_people(spark: SparkSession, args: Arguments) -> None:
    """Clean people CSVs with headers as they arrive."""
    start_people_cleaning(
        _lines(spark, args), args.output, args.every
    ).awaitTermination()


def watch_ratings(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of the average rating per genre combination."""
    movies = spark.read.parquet(args.movies)
    links = spark.read.parquet(args.links)
    ratings = _rows(spark, args, RATINGS_SCHEMA)
    table = VersionedTable(spark, args.output)
    start_genre_ratings(
        ratings, movies, links, table, every=args.every
    ).awaitTermination()


def watch_questions(spark: SparkSession, args: Arguments) -> None:
    """Export embeddings of new and updated questions to a JSON Lines folder."""
    questions = _rows(spark, args, QUESTIONS_SCHEMA)
    start_question_export(
        questions, args.output, **_model_options(args)
    ).awaitTermination()


def watch_vectors(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of the latest vector per id as JSON Lines files arrive."""
    table = VersionedTable(spark, args.output)
    start_vector_ingest(
        _lines(spark, args), table, args.width, args.every
    ).awaitTermination()


def watch_pages(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of embedded passages as pages are refetched."""
    pages = _rows(spark, args, PAGES_SCHEMA)
    table = VersionedTable(spark, args.output)
    start_page_refresh(pages, table, **_model_options(args)).awaitTermination()


def watch_chat(spark: SparkSession, args: Arguments) -> None:
    """Process each chat call once and append its response to a table."""
    calls = _rows(spark, args, CALLS_SCHEMA)
    table = VersionedTable(spark, args.output)
    start_chat_completion(calls, table, **_model_options(args)).awaitTermination()


def register(commands: Commands) -> None:
    vectors_command = commands.add(watch_vectors, "inbox", "output")
    vectors_command.add_argument("--width", type=int, default=QUESTION_VECTOR_DIM)
    for command in (
        vectors_command,
        commands.add(watch_people, "inbox", "output"),
        commands.add(watch_ratings, "inbox", "movies", "links", "output"),
        commands.add(watch_questions, "inbox", "output", model=HASHING_MODEL),
        commands.add(watch_pages, "inbox", "output", model=HASHING_MODEL),
        commands.add(watch_chat, "inbox", "output", model=ECHO_MODEL),
    ):
        command.add_argument(
            "--every", help="keep running, with a batch every '1 minute', say"
        )
        command.add_argument("--files-per-batch", type=int)
