"""Load a folder of movie, link and rating files, detecting each file's schema from its header."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.csv_records import parse_csv_fields
from rowloom.functions.reuse import evaluate_once
from rowloom.functions.text import matches
from rowloom.operators.joins import join_materialized_dimension
from rowloom.session import run_concurrently
from rowloom.sources.lines import QUARANTINE_COLUMNS, without_headers
from rowloom.sources.scratch import materialize, scratch_path, scratch_scope
from rowloom.sources.tables import load_table, replace_parquet

log = logging.getLogger(__name__)

# Header name to column name mapping for each file kind. Kinds are matched in this order.
COLUMNS_BY_FILE_KIND = {
    "films": {"movieId": "movie_id", "title": "title", "genres": "genres"},
    "links": {"movieId": "movie_id", "imdbId": "imdb_id", "tmdbId": "tmdb_id"},
    "ratings": {"userId": "user_id", "movieId": "movie_id", "rating": "rating"},
}
# Up to 18 digits always fit in a 64-bit integer.
_ID_PATTERN = "[0-9]{1,18}"
_NUMERIC_COLUMN_SPECS = {
    "movie_id": (_ID_PATTERN, "bigint"),
    "user_id": (_ID_PATTERN, "bigint"),
    "rating": (r"[0-9]++(?:\.[0-9]++)?", "double"),
}
_LINE_KEY = ("file_name", "line_no")


class MovieFolderTables(NamedTuple):
    """The output tables of one load, each stored in a subfolder named after its field."""

    films: DataFrame
    links: DataFrame
    ratings: DataFrame
    quarantine: DataFrame
    refused_files: DataFrame


def load_movie_folder(lines: DataFrame, output_dir: str) -> MovieFolderTables:
    """Parse ``(file_name, line_no, line)`` rows into typed tables, overwriting any previous load.

    Columns are resolved by name, so column order and extra columns are ignored. A file with an
    unrecognized header is rejected entirely; an invalid line is quarantined with a reason.
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        files = materialize(_classify_files(lines), "headers")
        recognized_files = files.filter("kind IS NOT NULL").drop("header")
        classified_lines = join_materialized_dimension(
            without_headers(lines), recognized_files, "file_name"
        )
        parsed_rows = materialize(_parse_typed_fields(classified_lines), "typed")
        valid_rows = parsed_rows.filter("reason IS NULL")
        tables = [
            valid_rows.filter(F.col("kind") == kind).select(
                *columns.values(), *_LINE_KEY
            )
            for kind, columns in COLUMNS_BY_FILE_KIND.items()
        ]
        tables += [
            parsed_rows.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
            files.filter("kind IS NULL").select("file_name", "header"),
        ]
        paths = (f"{output_dir}/{name}" for name in MovieFolderTables._fields)
        writes = (
            partial(replace_parquet, table, path) for table, path in zip(tables, paths)
        )
        loaded = MovieFolderTables(*run_concurrently(spark, *writes))
    reject_counts = run_concurrently(
        spark, loaded.refused_files.count, loaded.quarantine.count
    )
    level = logging.WARNING if any(reject_counts) else logging.INFO
    log.log(
        level,
        "Refused %d files and quarantined %d lines in %s",
        *reject_counts,
        output_dir,
    )
    return loaded


def _classify_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, column ``names`` and ``kind`` (null if unrecognized)."""

    def occurs_once(name: str) -> Column:
        return F.size("names") - F.size(F.array_remove("names", name)) == 1

    header = F.when(F.col("line_no") == 1, F.col("line")).alias("header")
    headers = lines.select("file_name", header).distinct()
    headers = headers.groupBy("file_name").agg(F.max("header").alias("header"))
    kind_matches = (
        F.when(F.least(*map(occurs_once, names)), kind)
        for kind, names in COLUMNS_BY_FILE_KIND.items()
    )
    parsed_headers = headers.withColumn(
        "names", evaluate_once(parse_csv_fields(F.col("header")))
    )
    return parsed_headers.withColumn("kind", F.coalesce(*kind_matches))


def _parse_typed_fields(lines: DataFrame) -> DataFrame:
    """Parse fields by header ``names``. Only invalid rows get a ``reason`` and keep ``line``."""

    def parse_field(header_name: str, column: str) -> Column:
        position = (F.array_position("names", header_name) - 1).cast("int")
        text = F.nullif(F.get("fields", position), F.lit(""))
        if column not in _NUMERIC_COLUMN_SPECS:
            return text
        pattern, data_type = _NUMERIC_COLUMN_SPECS[column]
        return F.when(matches(text, pattern), text.try_cast(data_type))

    typed_columns = {
        column: parse_field(name, column)
        for mapping in COLUMNS_BY_FILE_KIND.values()
        for name, column in mapping.items()
    }
    is_rating = F.col("kind") == "ratings"
    reason = (
        F.when(F.isnull("fields"), "bad_quoting")
        .when(F.size("fields") != F.size("names"), "wrong_field_count")
        .when(F.isnull("movie_id"), "bad_movie_id")
        .when(is_rating & F.isnull("user_id"), "bad_user_id")
        .when(is_rating & F.isnull("rating"), "bad_rating")
    )
    tokenized = lines.withColumn(
        "fields", evaluate_once(parse_csv_fields(F.col("line")))
    )
    validated = (
        tokenized.withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("fields", "names")
    )
    return validated.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def summarize_loaded_movies(loaded: MovieFolderTables, movies: DataFrame) -> DataFrame:
    """Return the latest title, genres and links, plus new-rating statistics, per movie in a load.

    A movie with no row in ``loaded.films`` falls back to its title and genres in ``movies``.
    """

    def get_latest_per_movie(df: DataFrame, alias: str) -> DataFrame:
        row = F.struct(*_LINE_KEY, *df.drop("movie_id", *_LINE_KEY).columns)
        return df.groupBy("movie_id").agg(F.max(row).alias(alias))

    rating_stats = loaded.ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )
    latest = get_latest_per_movie(loaded.films, "film").join(
        get_latest_per_movie(loaded.links, "link"), "movie_id", "full"
    )
    enriched = latest.join(rating_stats, "movie_id", "full").join(
        movies, "movie_id", "left"
    )
    metadata_columns = (
        F.when(F.isnull("film"), F.col(name)).otherwise(F.col("film")[name]).alias(name)
        for name in ("title", "genres")
    )
    count_columns = (
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_ratings", "n_users")
    )
    return enriched.select(
        "movie_id",
        *metadata_columns,
        "link.imdb_id",
        "link.tmdb_id",
        *count_columns,
        "avg_rating",
    )


def movie_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw movie, link and rating files by header and summarize the load per movie."""
    lines = load_table(spark, data_dir, "csv_lines").drop("feed")
    loaded = load_movie_folder(lines, scratch_path(spark, "movie-folder"))
    return summarize_loaded_movies(loaded, load_table(spark, data_dir, "movies"))
