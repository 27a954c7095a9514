"""Embed user search text as query vectors for indexed or exact search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.inference.embedding import embed_texts, materialize_embeddings
from rowloom.inference.models import HASHING_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.operators.pinned import MaterializedTable
from rowloom.similarity.exact import prepare_queries
from rowloom.sources.tables import load_table


def embed_searches(
    searches: DataFrame, model: EmbeddingModel, quota: Quota | None = None
) -> MaterializedTable:
    """Embed and materialize ``(query_id, text)`` rows, quarantining those without a vector."""
    embedded = embed_texts(
        searches.select("query_id", "text"), model=model, quota=quota
    )
    return prepare_queries(
        materialize_embeddings(embedded, ["query_id"]), "vector", model.width
    )


def embed_search_queries(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HASHING_MODEL
) -> DataFrame:
    """Embed each query with the corpus's model and flag those with a vector as ``searchable``."""
    searches = load_table(spark, data_dir, "search_queries").select("query_id", "text")
    vector = F.col("vector")
    return embed_texts(searches, model=model).select(
        "query_id", vector.isNotNull().alias("searchable"), vector.alias("embedding")
    )
