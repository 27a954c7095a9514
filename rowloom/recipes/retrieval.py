"""Recipes for each step of the retrieval pipeline, from HTML parsing to chat completion."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.inference import embedding
from rowloom.inference.chat import assemble_conversations
from rowloom.inference.models import HASHING_MODEL
from rowloom.operators.documents import (
    PASSAGES_PER_REQUEST,
    chunk_documents,
    pages_to_documents,
    pages_with_title,
)
from rowloom.operators.elements import LINK_TEXT, find_elements
from rowloom.operators.pinned import MaterializedTable
from rowloom.operators.sampling import sample_one_row
from rowloom.plans.chat import run_chat_batch
from rowloom.plans.inputs import (
    PASSAGE_VECTOR_DIM,
    restore_record_id,
    build_passage_corpus,
    load_passage_queries,
)
from rowloom.plans.vectors import export_vectors
from rowloom.similarity.exact import exact_search, fetch_payload, range_search
from rowloom.similarity.matrices import vector_bytes
from rowloom.similarity.scoring import Ranking
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import load_table
from rowloom.sources.vector_lines import read_vector_folder
from rowloom.sources.vector_store import VectorStore


def html_to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, language and visible text from each raw page."""
    return pages_to_documents(load_table(spark, data_dir, "pages", spread=True))


def filter_title_contains(
    spark: SparkSession, data_dir: str, phrase: str = "the"
) -> DataFrame:
    """Return the raw pages whose title contains ``phrase``."""
    return pages_with_title(load_table(spark, data_dir, "pages"), phrase)


def html_find_elements(
    spark: SparkSession, data_dir: str, link_text: str = "the"
) -> DataFrame:
    """Extract the target of the first link matching ``link_text`` on each raw page."""
    return find_elements(
        load_table(spark, data_dir, "pages", spread=True), {LINK_TEXT: link_text}
    )


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into non-overlapping chunks of at most 500 characters."""
    documents = load_table(spark, data_dir, "documents", spread=True)
    return chunk_documents(documents.select("doc_id", "text"))


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed question titles and return the vector and status for each row."""
    titles = load_table(spark, data_dir, "questions", spread=True).select("id", "title")
    return embedding.embed_texts(titles, "title").select(
        "id", "title", "status", "vector"
    )


def filter_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully embedded titles. Each row carries its id, preventing misalignment."""
    return embedding.successful(embed_texts(spark, data_dir)).select("id", "title")


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the last message of each chat call as a ``(query_id, vector)`` search query."""
    last_message = F.try_element_at("messages", F.lit(-1)).content.alias("text")
    calls = load_table(spark, data_dir, "chat_calls")
    queries = calls.select(F.col("call_id").alias("query_id"), last_message).distinct()
    embedded = embedding.embed_texts(queries)
    return embedding.materialize_successful(embedded, ["query_id"], "failed-queries")


def vector_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and embed all documents into a named vector table."""
    chunks = embedding.embed_texts(
        chunk_text(spark, data_dir), requests=PASSAGES_PER_REQUEST
    )
    chunk_id = F.concat_ws(":", "doc_id", "chunk_no").alias("id")
    records = chunks.select(chunk_id, "text", "vector", F.col("error").alias("reason"))
    store = VectorStore(spark, scratch_path(spark, "vector-store"))
    table = store.create("documents", records, HASHING_MODEL.width)
    table.report_rejected()
    return table.read()


def vector_jsonl_sink(
    spark: SparkSession, data_dir: str, width: int | None = None
) -> DataFrame:
    """Write finite embeddings (of dimension ``width``, if given) as JSONL and read them back."""
    vectors = load_table(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "vector"
    )
    output_dir = scratch_path(spark, "embedding-lines")
    export_vectors(vectors, "vec_id", width, output_dir)
    return read_vector_folder(spark, output_dir)


def probe_similarity_scores(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute the dot product of every passage with one randomly sampled passage."""
    corpus = build_passage_corpus(load_table(spark, data_dir, "passages"))
    sampled_query = sample_one_row(corpus, "id", seed).withColumnRenamed(
        "id", "query_id"
    )
    probe = MaterializedTable(
        sampled_query, vector_bytes(PASSAGE_VECTOR_DIM), max_rows=1
    )
    return range_search(corpus, probe, -math.inf).toDF("probe_id", "record_id", "score")


def rank_matches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` passages per query by dot product, with zero-based ranks."""
    corpus = build_passage_corpus(load_table(spark, data_dir, "passages"))
    return restore_record_id(
        exact_search(corpus, load_passage_queries(spark, data_dir), Ranking(k))
    )


def neighbor_payload_join(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` passages per query, then fetch the text for those hits only."""
    passages = load_table(spark, data_dir, "passages")
    queries = load_passage_queries(spark, data_dir)
    hits = restore_record_id(
        exact_search(build_passage_corpus(passages), queries, Ranking(k))
    )
    texts = passages.select("record_id", "text")
    return fetch_payload(hits, texts, "record_id", max_hits=queries.n_rows * k)


def chat_complete(
    spark: SparkSession, data_dir: str, engine: str = "default"
) -> DataFrame:
    """Request a chat completion for each stored conversation."""
    conversations = assemble_conversations(load_table(spark, data_dir, "conversations"))
    calls = conversations.toDF("call_id", "messages").withColumn(
        "engine", F.lit(engine)
    )
    replies = run_chat_batch(calls, scratch_path(spark, "chat-responses"))
    return replies.select(F.col("call_id").alias("conv_id"), "status", "reply")
