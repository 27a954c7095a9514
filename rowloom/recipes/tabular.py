"""Recipes for selecting, joining, aggregating, sorting and writing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.numeric import nan_to_null, population_std
from rowloom.functions.text import parse_int
from rowloom.functions.times import time_literal
from rowloom.operators import batching
from rowloom.operators.joins import join_dimension
from rowloom.operators.ordering import select_row_range, number_rows
from rowloom.operators.sampling import sample_one_row
from rowloom.plans.inputs import load_catalogue
from rowloom.plans.movies import enrich_ratings, mean_rating, aggregate_rating_totals
from rowloom.plans.numeric import EVENT_CUTOFF
from rowloom.plans.people import GENDER_LABELS, clean_people
from rowloom.plans.questions import (
    CHUNK_SIZE,
    deduplicate_questions,
    filter_positive_score,
    popularity_order,
    question_text,
)
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import (
    describe_columns,
    literal_table,
    load_table,
    log_preview,
    replace_parquet,
)


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "questions")


def _load_most_viewed_questions(
    spark: SparkSession, data_dir: str, start: int, stop: int
) -> DataFrame:
    questions = distinct_rows(spark, data_dir)
    return select_row_range(questions, popularity_order(), start, stop).drop("views")


def local_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by gender and join an inline lookup table; unknown codes get a null label."""
    labels = literal_table(
        spark, {"gender": list(GENDER_LABELS), "label": list(GENDER_LABELS.values())}
    )
    counts = (
        load_table(spark, data_dir, "people")
        .groupBy("gender")
        .agg(F.count("*").alias("n"))
    )
    return counts.join(labels, "gender", "left")


def sql_template_scan(
    spark: SparkSession, data_dir: str, threshold: int = 0
) -> DataFrame:
    """Select distinct questions scoring above ``threshold`` using parameterized SQL."""
    query = "SELECT DISTINCT id, title, body FROM (SELECT * FROM {source} WHERE score > :above)"
    return spark.sql(
        query, args={"above": threshold}, source=_load_questions(spark, data_dir)
    )


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw people table to Parquet, then fully overwrite it with the cleaned data."""
    people = load_table(spark, data_dir, "people")
    path = scratch_path(spark, "people")
    replace_parquet(people, path)
    return replace_parquet(clean_people(people), path)


def preview_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a preview of the cleaned people table and return its schema with non-null counts."""
    cleaned = clean_people(load_table(spark, data_dir, "people"))
    log_preview("Cleaned people", cleaned, 5)
    return describe_columns(cleaned)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each question's id, title and body; column pruning avoids reading the rest."""
    return _load_questions(spark, data_dir).select("id", "title", "body")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column with each question's model input text."""
    return _load_questions(spark, data_dir).select("*", question_text())


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the name columns from the people table."""
    return load_table(spark, data_dir, "people").drop("first_name", "last_name")


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return question rows with a positive score, excluding null scores."""
    return filter_positive_score(_load_questions(spark, data_dir))


def filter_after_time(
    spark: SparkSession, data_dir: str, cutoff: str = EVENT_CUTOFF
) -> DataFrame:
    """Return events strictly after ``cutoff``. The predicate is pushed down to the Parquet scan."""
    events = load_table(spark, data_dir, "events")
    return events.filter(F.col("ts") > time_literal(cutoff)).select("event_id", "ts")


def join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to movies, avoiding skew from hot keys."""
    movies, ratings, _ = load_catalogue(spark, data_dir)
    return join_dimension(ratings, movies, "movie_id")


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its movie and to each of that movie's link rows."""
    return enrich_ratings(*load_catalogue(spark, data_dir))


def join_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join documents to their embeddings by id, since row order is not guaranteed."""
    vectors = load_table(spark, data_dir, "embeddings").withColumnRenamed(
        "vec_id", "doc_id"
    )
    texts = load_table(spark, data_dir, "documents")
    return texts.join(vectors, "doc_id").select("doc_id", "text", "embedding")


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per movie."""
    return aggregate_rating_totals(load_table(spark, data_dir, "ratings")).select(
        "movie_id", mean_rating()
    )


def sum_count_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of the questions' view counts."""
    total = F.sum("view_count")
    n = F.count("view_count")
    average = F.try_divide(total, n).alias("average")
    return _load_questions(spark, data_dir).agg(
        total.alias("total"), n.alias("n"), average
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age, ignoring null and unparseable values."""
    people = load_table(spark, data_dir, "people")
    return people.agg(F.avg(parse_int(F.col("age"))).alias("mean_age"))


def global_stddev_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of all ratings, ignoring null and NaN."""
    ratings = load_table(spark, data_dir, "ratings")
    return ratings.agg(population_std(nan_to_null(F.col("rating"))).alias("std_rating"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate questions with a positive score. Identical text under different ids is kept."""
    return deduplicate_questions(_load_questions(spark, data_dir))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the deduplicated questions by view count, descending."""
    return distinct_rows(spark, data_dir).orderBy(*popularity_order())


def limit_rows(spark: SparkSession, data_dir: str, n_rows: int = 1000) -> DataFrame:
    """Return the ``n_rows`` most viewed questions. A per-partition top-k avoids a full sort."""
    return sort_desc(spark, data_dir).limit(n_rows)


def limit_offset_page(
    spark: SparkSession, data_dir: str, limit: int = 500, offset: int = 250
) -> DataFrame:
    """Return a page of questions ordered by popularity. Early pages avoid a full sort."""
    return _load_most_viewed_questions(spark, data_dir, offset, offset + limit)


def chunked_scan(
    spark: SparkSession,
    data_dir: str,
    start_chunk: int = 0,
    max_rows: int | None = None,
) -> DataFrame:
    """Split questions into numbered chunks by popularity, sorting once rather than per chunk."""
    questions = distinct_rows(spark, data_dir)
    numbering = number_rows(questions, popularity_order(), ["id", "title", "body"])
    return batching.select_chunks(
        numbering, CHUNK_SIZE, start_chunk=start_chunk, max_rows=max_rows
    )


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 5
) -> DataFrame:
    """Assign each document a batch number within its source."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "source")
    return batching.assign_batches(
        documents, "doc_id", batch_size, group=["source"]
    ).drop(batching.SLICE)


def top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` question ids by maximum score, breaking ties by lowest id."""
    max_scores = (
        _load_questions(spark, data_dir)
        .groupBy("id")
        .agg(F.max("score").alias("score"))
    )
    return max_scores.orderBy(F.desc("score"), "id").limit(k)


def sample_query_row(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one of the 100 most viewed questions, deterministically for a given ``seed``."""
    return sample_one_row(
        _load_most_viewed_questions(spark, data_dir, 0, 100), "ordinal", seed
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union documents and questions into one table of texts to embed, keeping duplicates."""
    documents = load_table(spark, data_dir, "documents").withColumnRenamed(
        "doc_id", "id"
    )
    questions = _load_questions(spark, data_dir).select("id", question_text())
    return documents.select(F.lit("document").alias("kind"), "id", "text").unionByName(
        questions.withColumn("kind", F.lit("question"))
    )
