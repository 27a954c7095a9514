"""Embed a stream of documents and export the vectors as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowloom.inference.embedding import embed_texts, successful
from rowloom.inference.models import HASHING_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.sources.scratch import materialize
from rowloom.sources.tables import replace_parquet
from rowloom.sources.vector_lines import write_vector_folder
from rowloom.streaming.runner import for_each_batch

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_FAILURES = "_failed/documents"


def start_document_export(
    documents: DataFrame,
    folder: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append one line per embedded document. Assumes the source contains no duplicates.

    Each batch overwrites its own subfolder, so replays are idempotent. Documents whose requests
    fail are saved for ``read_failed_documents`` and counted in the batch's ``embedding.n_failed``
    progress metric.
    """

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df, "embedded")
        partition = f"batch={batch_id:010d}"
        write_vector_folder(
            successful(materialized_df), f"{folder}/{partition}", "doc_id"
        )
        failed_df = materialized_df.filter("error IS NOT NULL").drop("vector")
        replace_parquet(failed_df, f"{folder}/{_FAILURES}/{partition}")

    embedded_df = embed_texts(
        documents.select("doc_id", "text"), model=model, quota=quota
    )
    failed_text = F.when(F.isnotnull("error"), F.col("text")).alias("text")
    results = embedded_df.select("doc_id", failed_text, "error", "vector")
    observed_df = results.observe("embedding", F.count("error").alias("n_failed"))
    return for_each_batch(observed_df, f"{folder}/_checkpoint", export_batch, every)


def read_failed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents whose embedding requests failed, each with its ``error``."""
    reader = spark.read.schema(f"{DOCUMENTS_SCHEMA}, error string")
    return reader.parquet(f"{folder}/{_FAILURES}", recursiveFileLookup=True)
