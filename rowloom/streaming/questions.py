"""Embed a stream of questions and export the vectors as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowloom.inference.embedding import embed_texts, successful
from rowloom.inference.models import HASHING_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.operators.joins import filter_new_records
from rowloom.plans.questions import filter_positive_score, question_text
from rowloom.sources.scratch import materialize
from rowloom.sources.tables import repartition_small_input
from rowloom.sources.vector_lines import write_vector_folder
from rowloom.sources.versioned import VersionedTable
from rowloom.streaming.runner import BatchMarker, start_idempotent_updates

QUESTIONS_SCHEMA = (
    "id bigint, title string, body string, score bigint, view_count bigint"
)


def open_export_ledger(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table of exported question digests. Questions that fail to embed are quarantined."""
    return VersionedTable(spark, f"{folder}/_ledger")


def start_question_export(
    questions: DataFrame,
    folder: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Export each distinct ``(id, title, body)`` with a positive score exactly once.

    Duplicates can arrive arbitrarily late, so no watermark could bound the streaming state.
    Deduplication uses a table of digests instead. A question whose request fails is not marked as
    exported and is retried if it arrives again.
    """
    ledger = open_export_ledger(questions.sparkSession, folder)

    def export_batch(batch_df: DataFrame, batch_marker: BatchMarker) -> None:
        deduped_df = materialize(batch_df.distinct(), "batch")
        new_df = (
            filter_new_records(deduped_df, ledger.read(), "digest", "id")
            if ledger.exists()
            else deduped_df
        )
        embedded_df = embed_texts(
            repartition_small_input(new_df, deduped_df), model=model, quota=quota
        )
        results = materialize(
            embedded_df.select("digest", "id", "vector", "error"), "embedded"
        )
        write_vector_folder(
            successful(results),
            f"{folder}/batch={batch_marker['last_batch']:010d}",
            "id",
        )
        ledger.append(results.drop("vector"), reject=F.col("error"), **batch_marker)

    digest = F.unhex(F.sha2(F.to_json(F.struct("id", "title", "body")), 256)).alias(
        "digest"
    )
    texts = (
        filter_positive_score(questions)
        .select(digest, "id", question_text())
        .dropna(subset="text")
    )
    return start_idempotent_updates(texts, ledger, export_batch, every)
