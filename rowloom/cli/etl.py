"""Commands that load CSV files into tables."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rowloom.cli.options import Arguments, Commands
from rowloom.plans.deliveries import parse_rating_lines, load_tag_lines, upsert_ratings
from rowloom.plans.movie_folder import load_movie_folder
from rowloom.plans.movies import RELEASED_AFTER, run_genre_ratings_etl
from rowloom.plans.people import run_people_etl
from rowloom.sources.lines import read_lines, without_headers
from rowloom.sources.versioned import VersionedTable


def clean_people(spark: SparkSession, args: Arguments) -> None:
    """Clean a people CSV with a header row."""
    run_people_etl(spark, args.input, args.output, multiline=args.multiline)


def genre_ratings(spark: SparkSession, args: Arguments) -> None:
    """Compute the average rating per genre combination from three CSV inputs with headers."""
    inputs = args.movies, args.ratings, args.links
    run_genre_ratings_etl(spark, *inputs, args.output, after_year=args.after_year)


def load_movies(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of movie, link and rating CSVs into typed tables, routing files by header."""
    load_movie_folder(read_lines(spark, args.folder), args.output)


def load_tags(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of tag CSVs with headers into a typed table and quarantine invalid lines."""
    lines = without_headers(read_lines(spark, args.folder))
    accepted, rejected = load_tag_lines(lines, args.output)
    print(f"{accepted.count()} lines accepted, {rejected.count()} rejected")


def merge_ratings(spark: SparkSession, args: Arguments) -> None:
    """Upsert a folder of rating CSVs with headers into a table of each user's current ratings."""
    ratings = parse_rating_lines(
        without_headers(read_lines(spark, args.folder)), args.quarantine
    )
    upsert_ratings(ratings, VersionedTable(spark, args.table))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a versioned table's deltas and small folders, then print folders safe to delete."""
    table = VersionedTable(spark, args.table)
    table.compact()
    for folder in table.unused_folders():
        print(folder)


def register(commands: Commands) -> None:
    add_option = commands.add(clean_people, "input", "output").add_argument
    help_text = (
        "whether quoted fields hold line breaks (default: scan the files to find out)"
    )
    add_option("--multiline", action=argparse.BooleanOptionalAction, help=help_text)

    add_option = commands.add(
        genre_ratings, "movies", "ratings", "links", "output"
    ).add_argument
    add_option("--after-year", type=int, default=RELEASED_AFTER)

    commands.add(load_movies, "folder", "output")
    commands.add(load_tags, "folder", "output")
    commands.add(merge_ratings, "folder", "table", "quarantine")
    commands.add(compact, "table")
