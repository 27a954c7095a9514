"""Pagination, chunking and search for a warehouse table of forum questions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.numeric import floor_div
from rowloom.functions.text import fill_template, join_text
from rowloom.inference.embedding import (
    TEXTS_PER_REQUEST,
    embed_texts,
    materialize_successful,
)
from rowloom.inference.models import HASHING_MODEL, PRECISE_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.operators.batching import select_chunks
from rowloom.operators.documents import chunk_documents
from rowloom.operators.ordering import select_row_range, number_rows
from rowloom.operators.pinned import MaterializedTable
from rowloom.operators.sampling import sample_one_row
from rowloom.plans.inputs import load_question_vector_lines
from rowloom.plans.search_texts import embed_searches
from rowloom.similarity.exact import exact_search
from rowloom.similarity.matrices import vector_bytes
from rowloom.similarity.scoring import Ranking
from rowloom.sources.lines import is_ok
from rowloom.sources.scratch import materialize, scratch_path
from rowloom.sources.tables import load_table, replace_parquet, repartition_small_input

log = logging.getLogger(__name__)

CHUNK_SIZE = 500
QUESTION_URL = "https://qa.example/questions/{}"

# The unpartitioned window only processes a single page of rows.
_PAGE_QUERY = """
    WITH page AS (
        SELECT id, title, body, max(view_count) AS views
        FROM {questions}
        WHERE score > :score_above
        GROUP BY id, title, body
        ORDER BY views DESC NULLS LAST, id, title NULLS LAST, body NULLS LAST
        LIMIT :limit OFFSET :offset
    )
    SELECT CAST(:offset AS BIGINT) AS page_offset,
           row_number() OVER (
               ORDER BY views DESC NULLS LAST, id, title NULLS LAST, body NULLS LAST
           ) - 1 AS row_no,
           id, title, body
    FROM page
"""


def filter_positive_score(questions: DataFrame) -> DataFrame:
    """Return questions with a score above 0."""
    return questions.filter(F.col("score") > 0)


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Deduplicate positively scored rows on ``(id, title, body)``, taking the maximum ``views``."""
    return (
        filter_positive_score(questions)
        .groupBy("id", "title", "body")
        .agg(F.max("view_count").alias("views"))
    )


def popularity_order() -> list[Column]:
    """Return sort keys that put the most viewed questions first.

    The ordering is total, so pages and chunks never overlap or skip rows.
    """
    return [F.desc_nulls_last("views"), *map(F.asc_nulls_last, ("id", "title", "body"))]


def question_text() -> Column:
    """Concatenate the title and body as the model input, or return null if either is null."""
    return join_text(F.col("title"), "\n", F.col("body")).alias("text")


def question_url() -> Column:
    """Build the question URL from the ``id`` column."""
    return fill_template(QUESTION_URL, F.col("id")).alias("url")


def get_question_page(
    questions: DataFrame, limit: int, offset: int, score_above: int = 0
) -> DataFrame:
    """Return one page of distinct questions, most viewed first.

    A single task merges the top ``offset + limit`` rows, so use this only for small offsets. To
    paginate the whole table, number it once with ``number_rows`` and read row ranges.
    """
    params = {"score_above": score_above, "limit": limit, "offset": offset}
    return questions.sparkSession.sql(_PAGE_QUERY, args=params, questions=questions)


def plan_chunks(
    questions: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    request_size: int = TEXTS_PER_REQUEST,
) -> DataFrame:
    """Number questions by popularity and assign each to an export chunk and a model request."""
    columns = ["id", "views", F.length(question_text()).alias("n_chars")]
    numbering = number_rows(
        deduplicate_questions(questions), popularity_order(), columns
    )
    request_no = floor_div(F.col("ordinal") % chunk_size, request_size).cast("int")
    return select_chunks(numbering, chunk_size).select(
        "ordinal", "id", "views", "chunk_id", request_no.alias("request_no"), "n_chars"
    )


def check_coverage(
    questions: DataFrame, validated_lines: DataFrame, missing_path: str
) -> DataFrame:
    """Reconcile question ids with exported vectors as 'embedded', 'missing' or 'unwanted'.

    Missing ids are also written to ``missing_path`` so they can be embedded next.
    """
    expected = filter_positive_score(questions).select(
        F.col("id").cast("string"), "view_count", F.lit(True).alias("wanted")
    )
    exported = validated_lines.filter(is_ok()).select(
        "id", F.lit(False).alias("wanted")
    )
    n_lines = F.count_if(~F.col("wanted"))
    status = F.when(~F.bool_or("wanted"), "unwanted").when(n_lines == 0, "missing")
    by_id = expected.unionByName(exported, allowMissingColumns=True).groupBy("id")
    coverage = by_id.agg(
        status.otherwise("embedded").alias("status"),
        n_lines.alias("n_lines"),
        F.max("view_count").alias("views"),
    )
    result = materialize(coverage, "coverage")
    replace_parquet(
        result.filter(F.col("status") == "missing").select("id", "views"), missing_path
    )
    return result


def embed_questions(
    questions: DataFrame, model: EmbeddingModel, quota: Quota | None = None
) -> DataFrame:
    """Embed positively scored questions and return materialized ``(id, vector)`` rows.

    If an id has several texts, the lexicographically greatest is used. Ids from failed requests
    are quarantined with their errors.
    """
    texts = (
        filter_positive_score(questions)
        .groupBy("id")
        .agg(F.max(question_text()).alias("text"))
    )
    embedded = embed_texts(repartition_small_input(texts), model=model, quota=quota)
    return materialize_successful(embedded, ["id"], "failed-questions")


def search_questions(
    questions: DataFrame,
    searches: DataFrame,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    n_matches: int = 10,
) -> DataFrame:
    """Return the exact top ``n_matches`` questions and their URLs for each search query."""
    queries = embed_searches(searches, model, quota)
    hits = exact_search(
        embed_questions(questions, model, quota), queries, Ranking(n_matches)
    )
    return hits.select("*", question_url())


def spot_check_titles(
    questions: DataFrame,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    seed: int = 0,
    pool_size: int = 100,
    n_matches: int = 20,
) -> DataFrame:
    """Return the nearest neighbours of a sampled title, for manually evaluating a model.

    The title is sampled from the ``pool_size`` most viewed. Ties are broken by popularity, which is
    encoded in each title's key to avoid a global sort. Titles from failed requests are quarantined
    with their errors.
    """
    views_is_null = F.isnull("views").alias("unviewed")
    inverted_views = F.coalesce(F.bitwise_not("views"), F.lit(0)).alias("rarity")
    sort_key = F.struct(views_is_null, inverted_views, "id", "title").alias("id")
    titles = repartition_small_input(deduplicate_questions(questions).select(sort_key))
    embedded = embed_texts(titles, "id.title", model=model, quota=quota)
    corpus = materialize_successful(embedded, ["id"], "failed-titles")

    sampled = sample_one_row(
        select_row_range(corpus, ["id"], 0, pool_size), "ordinal", seed
    )
    query = sampled.select(F.col("id.id").alias("query_id"), "vector")
    probe = MaterializedTable(query, vector_bytes(model.width or 0), max_rows=1)
    (width,) = probe.frame.agg(F.max(F.size("vector"))).first()
    log.info("Comparing titles by vectors of width %s", width)
    hits = exact_search(corpus, probe, Ranking(n_matches))
    return hits.select(
        "rank", F.col("query_id").alias("probe_id"), "id.id", "id.title", "score"
    )


def question_page_query(
    spark: SparkSession, data_dir: str, limit: int = 500
) -> DataFrame:
    """Return the first two pages of positively scored questions."""
    questions = load_table(spark, data_dir, "questions")
    return get_question_page(questions, limit, 0).unionByName(
        get_question_page(questions, limit, limit)
    )


def question_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export plan for 500 questions per file and five per request."""
    return plan_chunks(load_table(spark, data_dir, "questions"))


def question_body_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each question's distinct bodies into chunks of at most 500 characters."""
    bodies = load_table(spark, data_dir, "questions").select(
        "id", F.col("body").alias("text")
    )
    return chunk_documents(bodies.distinct(), size=500)


def question_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expected questions with exported vectors and write the ids missing an embedding."""
    questions = load_table(spark, data_dir, "questions")
    lines = load_question_vector_lines(spark, data_dir)
    return check_coverage(questions, lines, scratch_path(spark, "to-embed"))


def question_text_search(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = PRECISE_MODEL
) -> DataFrame:
    """Return the exact top 10 questions for each search query."""
    searches = load_table(spark, data_dir, "search_queries")
    return search_questions(
        load_table(spark, data_dir, "questions"), searches, model=model
    )


def question_title_spot_check(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = PRECISE_MODEL
) -> DataFrame:
    """Return the 20 titles most similar to that of a randomly sampled popular question."""
    return spot_check_titles(load_table(spark, data_dir, "questions"), model=model)
