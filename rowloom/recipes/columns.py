"""Recipes for string, timestamp, numeric and array column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions import arrays
from rowloom.functions.numeric import ceil_div, is_finite
from rowloom.functions.text import join_text, parse_int, recode, split_item
from rowloom.functions.times import add_seconds, format_micros
from rowloom.functions.titles import first_parenthesis_year
from rowloom.inference.chat import parse_responses
from rowloom.plans.inputs import build_passage_corpus
from rowloom.plans.people import GENDER_LABELS, UNKNOWN_GENDER
from rowloom.plans.questions import question_url
from rowloom.sources.series import linspace
from rowloom.sources.tables import load_table
from rowloom.sources.vector_lines import record_columns


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw age with its parsed value, which is null if it is not a 32-bit integer."""
    people = load_table(spark, data_dir, "people")
    return people.select("age", parse_int(F.col("age")).alias("years"))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each gender code to its label."""
    label = recode(F.col("gender"), GENDER_LABELS, UNKNOWN_GENDER).alias("label")
    return load_table(spark, data_dir, "people").select("gender", label)


def concat_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate first and last names, returning null if either is missing."""
    full_name = join_text(F.col("first_name"), " ", F.col("last_name")).alias(
        "full_name"
    )
    return load_table(spark, data_dir, "people").select(full_name)


def split_get_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's second genre, or null if it has only one."""
    second_genre = split_item(F.col("genres"), r"\|", 1).alias("second_genre")
    return load_table(spark, data_dir, "movies").select("movie_id", second_genre)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from the first pair of parentheses in each title."""
    year = first_parenthesis_year(F.col("title")).alias("release_year")
    return load_table(spark, data_dir, "movies").select("movie_id", "title", year)


def format_id_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each question row."""
    return load_table(spark, data_dir, "questions").select("id", question_url())


def timestamp_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one minute to each event timestamp."""
    shifted = add_seconds(F.col("ts"), 60).alias("shifted")
    return load_table(spark, data_dir, "events").select("event_id", shifted)


def timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event timestamp with microsecond precision."""
    formatted = format_micros(F.col("ts")).alias("ts_text")
    return load_table(spark, data_dir, "events").select("event_id", formatted)


def linspace_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one point per finite rating, evenly spaced from the minimum to the maximum."""
    ratings = load_table(spark, data_dir, "ratings").filter(is_finite(F.col("rating")))
    low, high, n_points = ratings.agg(
        F.min("rating"), F.max("rating"), F.count("*")
    ).first()
    return linspace(spark, low or 0, high or 0, n_points)


def math_sin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sine of each element of ``b``, interpreted as radians."""
    return _select_per_pair(
        spark, data_dir, F.transform("b", lambda value: F.sin(value)).alias("sines")
    )


def ceil_divide(spark: SparkSession, data_dir: str, batch_size: int = 16) -> DataFrame:
    """Compute the number of batches needed for each source's documents."""
    by_source = load_table(spark, data_dir, "documents").groupBy("source")
    return by_source.agg(ceil_div(F.count("*"), batch_size).alias("n_batches"))


def _select_per_pair(spark: SparkSession, data_dir: str, expr: Column) -> DataFrame:
    return load_table(spark, data_dir, "array_pairs").select("pair_id", expr)


def array_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of each pair of equal-length arrays."""
    return _select_per_pair(
        spark, data_dir, arrays.add(F.col("a"), F.col("b")).alias("sums")
    )


def array_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise product of each pair of equal-length arrays."""
    return _select_per_pair(
        spark, data_dir, arrays.multiply(F.col("a"), F.col("b")).alias("products")
    )


def dot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of each pair of equal-length arrays."""
    return _select_per_pair(
        spark, data_dir, arrays.dot(F.col("a"), F.col("b")).alias("product")
    )


def array_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation within each valid passage vector."""
    corpus = build_passage_corpus(load_table(spark, data_dir, "passages"))
    return corpus.withColumn("both", arrays.mean_and_std(F.col("vector"))).select(
        "id", "both.*"
    )


def vector_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension of each record's vector."""
    passages = load_table(spark, data_dir, "passages")
    return passages.select("record_id", F.array_size("vector").alias("width"))


def vector_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid passage vector as a record in the JSONL interchange format."""
    corpus = build_passage_corpus(load_table(spark, data_dir, "passages", spread=True))
    return corpus.select("id", F.to_json(F.struct(*record_columns("id"))).alias("line"))


def json_extract_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first choice's text, if present, from each logged response."""
    return parse_responses(load_table(spark, data_dir, "chat_calls")).select(
        "call_id", "reply"
    )
