"""Loaders for the standard input tables, each a ``<table>.parquet`` dataset in one directory.

=============== ==============================================================================
people          first_name, last_name, age, gender, all as strings
csv_lines       file_name, line_no, feed, line: raw, unparsed CSV lines
movies          movie_id, title, genres
ratings         user_id, movie_id, rating, rated_at
movie_links     movie_id, imdb_id, tmdb_id
questions       id, title, body, score, view_count
vector_lines    file_name, line_no, line: raw JSON lines of question vectors
passages        record_id, id, written_at, site, text, vector: write history of a vector table
search_queries  query_id, text, question_vector, passage_vector
web_pages       fetch_id, url, fetched_at, html
documents       doc_id, source, text
embeddings      vec_id, embedding
chat_calls      call_id, sent_at, engine, messages, response
conversations   conv_id, turn, role, text
array_pairs     pair_id, a, b
events          event_id, ts
=============== ==============================================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.operators.pinned import MaterializedTable
from rowloom.similarity.exact import prepare_corpus, prepare_queries
from rowloom.sources.lines import without_headers
from rowloom.sources.tables import load_table
from rowloom.sources.vector_lines import check_vector_lines

# Embedding dimensions of the two external models that produced the stored vectors.
QUESTION_VECTOR_DIM = 768
PASSAGE_VECTOR_DIM = 64


def load_feed_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Load the raw CSV lines of one feed, excluding headers."""
    lines = load_table(spark, data_dir, "csv_lines").filter(F.col("feed") == feed)
    return without_headers(lines.drop("feed"))


def load_catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Load the movies, ratings and links tables."""
    return tuple(
        load_table(spark, data_dir, name)
        for name in ("movies", "ratings", "movie_links")
    )


def load_question_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw vector lines and validate them with ``check_vector_lines``."""
    lines = load_table(spark, data_dir, "vector_lines", spread=True)
    return check_vector_lines(lines, QUESTION_VECTOR_DIM)


def load_question_queries(spark: SparkSession, data_dir: str) -> MaterializedTable:
    """Load the search queries that have a valid question vector."""
    queries = load_table(spark, data_dir, "search_queries")
    return prepare_queries(queries, "question_vector", QUESTION_VECTOR_DIM)


def load_passage_queries(spark: SparkSession, data_dir: str) -> MaterializedTable:
    """Load the search queries that have a valid passage vector."""
    queries = load_table(spark, data_dir, "search_queries")
    return prepare_queries(queries, "passage_vector", PASSAGE_VECTOR_DIM)


def build_passage_corpus(passages: DataFrame) -> DataFrame:
    """Build a search corpus of all records with a valid vector, including superseded versions."""
    return prepare_corpus(passages, "record_id", "vector", PASSAGE_VECTOR_DIM)


def restore_record_id(df: DataFrame) -> DataFrame:
    """Rename ``id`` back to ``record_id`` in rows derived from ``build_passage_corpus``."""
    return df.withColumnRenamed("id", "record_id")
