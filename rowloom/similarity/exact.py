"""Exact vector search in a single scan of the corpus.

The corpus has columns ``(id, vector)`` and queries have ``(query_id, vector)``. Both must contain
only valid vectors of the same dimension, which ``prepare_corpus`` and ``prepare_queries`` ensure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowloom.functions.vectors import is_valid_vector, rejection_reason
from rowloom.operators.ordering import top_per_group
from rowloom.operators.pinned import MaterializedTable
from rowloom.session import run_concurrently
from rowloom.similarity.blocks import Kernel, block_join
from rowloom.similarity.matrices import row_slices, to_matrix, vector_bytes
from rowloom.similarity.scoring import (
    DOT,
    SQUARED_L2,
    Ranking,
    best_matches,
    rank_hits,
    round_scores,
)
from rowloom.sources.quarantine import quarantine_rows

# Upper bound on the size of a hit: two IDs, a rank and a score.
HIT_BYTES = 128


def prepare_corpus(
    df: DataFrame, id_col: str, vector_col: str, width: int
) -> DataFrame:
    """Return ``(id, vector)`` for rows whose vector has ``width`` finite components."""
    valid_df = df.filter(is_valid_vector(F.col(vector_col), width))
    return valid_df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))


def prepare_queries(df: DataFrame, vector_col: str, width: int) -> MaterializedTable:
    """Materialize valid queries for reuse across searches and quarantine invalid ones."""
    queries = prepare_corpus(df, "query_id", vector_col, width).toDF(
        "query_id", "vector"
    )
    materialized_queries, _ = run_concurrently(
        df.sparkSession,
        lambda: MaterializedTable(queries, vector_bytes(width)),
        lambda: quarantine_rows(
            get_invalid_queries(df, vector_col, width), "unsearchable-queries"
        ),
    )
    return materialized_queries


def get_invalid_queries(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Return ``query_id``, ``reason`` and any model ``error`` for rows ``prepare_queries`` rejects."""
    reason = rejection_reason(F.col(vector_col), width)
    error_cols = {"error"} & set(df.columns)
    return df.filter(reason.isNotNull()).select(
        "query_id", reason.alias("reason"), *error_cols
    )


def get_column_type(schema: StructType, name: str) -> str:
    """Return a column's type for use in a schema string. IDs may be of any orderable type."""
    return schema[name].dataType.simpleString()


def hit_schema(corpus_schema: StructType, query_schema: StructType) -> str:
    """Return the schema string for batches produced by ``build_hit_batch``."""
    return f"query_id {get_column_type(query_schema, 'query_id')}, id {get_column_type(corpus_schema, 'id')}, score double"


def build_hit_batch(
    corpus_block: pa.RecordBatch,
    query_block: pa.RecordBatch,
    query_idx: np.ndarray,
    corpus_idx: np.ndarray,
    scores: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``(query_id, id, score)`` batch from paired row indices into the two blocks."""
    columns = [
        query_block["query_id"].take(query_idx),
        corpus_block["id"].take(corpus_idx),
        scores,
    ]
    return pa.record_batch(columns, ["query_id", "id", "score"])


def make_top_k_kernel(ranking: Ranking) -> Kernel:
    """Create a kernel that yields each query's top-k hits within a corpus block."""

    def find_top_k(
        corpus_block: pa.RecordBatch, query_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        corpus_block = corpus_block.sort_by("id")
        matches = best_matches(
            to_matrix(query_block["vector"]), to_matrix(corpus_block["vector"]), ranking
        )
        yield build_hit_batch(corpus_block, query_block, *matches)

    return find_top_k


def exact_search(
    corpus: DataFrame, queries: MaterializedTable, ranking: Ranking
) -> DataFrame:
    """Return each query's top-k hits as ``(query_id, rank, id, score)``.

    Only the top-k hits from each block are shuffled.
    """
    schema = hit_schema(corpus.schema, queries.schema)
    kernel = make_top_k_kernel(ranking)
    return rank_hits(
        block_join(corpus.select("id", "vector"), queries, kernel, schema), ranking
    )


def search_by_both_metrics(
    corpus: DataFrame, queries: MaterializedTable, k: int
) -> DataFrame:
    """Return exact top-k hits per ``metric`` (dot product and squared L2) in one corpus scan."""

    def find_top_k(
        corpus_block: pa.RecordBatch, query_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        corpus_block = corpus_block.sort_by("id")
        query_vectors = to_matrix(query_block["vector"])
        corpus_vectors = to_matrix(corpus_block["vector"])
        for metric in (DOT, SQUARED_L2):
            hits = build_hit_batch(
                corpus_block,
                query_block,
                *best_matches(query_vectors, corpus_vectors, Ranking(k, metric)),
            )
            yield hits.append_column("metric", pa.repeat(metric, len(hits)))

    schema = f"{hit_schema(corpus.schema, queries.schema)}, metric string"
    block_hits = block_join(corpus.select("id", "vector"), queries, find_top_k, schema)
    sort_key = F.when(F.col("metric") == DOT, -F.col("score")).otherwise(F.col("score"))
    return top_per_group(block_hits, ["query_id", "metric"], [sort_key, "id"], k)


def range_search(
    corpus: DataFrame, queries: MaterializedTable, threshold: float, decimals: int = 6
) -> DataFrame:
    """Return every ``(query_id, id, score)`` whose rounded dot product exceeds ``threshold``."""

    def find_matches(
        corpus_block: pa.RecordBatch, query_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        corpus_vectors = to_matrix(corpus_block["vector"])
        query_vectors = to_matrix(query_block["vector"])
        for rows in row_slices(len(query_vectors), len(corpus_vectors)):
            scores = query_vectors[rows] @ corpus_vectors.T
            query_idx, corpus_idx = np.nonzero(scores > threshold - 10.0**-decimals)
            rounded = round_scores(scores[query_idx, corpus_idx], decimals)
            mask = rounded > threshold
            yield build_hit_batch(
                corpus_block,
                query_block,
                query_idx[mask] + rows.start,
                corpus_idx[mask],
                rounded[mask],
            )

    schema = hit_schema(corpus.schema, queries.schema)
    return block_join(corpus.select("id", "vector"), queries, find_matches, schema)


def compute_score_statistics(
    corpus: DataFrame, queries: MaterializedTable
) -> DataFrame:
    """Compute the count, mean, population stddev, min and max of each query's dot products."""
    # Shift by an actual score to avoid catastrophic cancellation in the variance for large means.
    reference = np.array([row.vector for row in corpus.select("vector").take(1)])

    def compute_moments(
        corpus_block: pa.RecordBatch, query_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        offsets = to_matrix(corpus_block["vector"]) - reference
        query_vectors = to_matrix(query_block["vector"])
        for rows in row_slices(len(query_vectors), len(offsets)):
            scores = query_vectors[rows] @ offsets.T
            columns = {
                "query_id": query_block["query_id"][rows],
                "base": query_vectors[rows] @ reference[0],
                "n": np.full(len(scores), len(offsets)),
                "total": scores.sum(axis=1),
                "squares": np.einsum("ij,ij->i", scores, scores),
                "low": scores.min(axis=1),
                "high": scores.max(axis=1),
            }
            yield pa.record_batch(columns)

    schema = (
        f"query_id {get_column_type(queries.schema, 'query_id')}, base double, n bigint, "
        "total double, squares double, low double, high double"
    )
    base_score, n = F.min("base"), F.sum("n")
    mean_offset = F.sum("total") / n
    variance = F.greatest(F.sum("squares") / n - mean_offset * mean_offset, F.lit(0.0))
    partial_moments = block_join(
        corpus.select("id", "vector"), queries, compute_moments, schema
    )
    return partial_moments.groupBy("query_id").agg(
        n.alias("n_scores"),
        (base_score + mean_offset).alias("mean_score"),
        F.sqrt(variance).alias("std_score"),
        (base_score + F.min("low")).alias("min_score"),
        (base_score + F.max("high")).alias("max_score"),
    )


def fetch_payload(
    hits: DataFrame,
    records: DataFrame,
    *join_keys: str,
    max_hits: int,
    row_bytes: int = HIT_BYTES,
) -> DataFrame:
    """Join ``records`` to hits after ranking, to avoid shuffling payloads of discarded candidates.

    ``max_hits`` (query count times hits per query) determines up front whether the hits are
    broadcast or written to storage, so the search needs no trial run to measure its output.
    """
    materialized_hits = MaterializedTable(hits, row_bytes, max_hits)
    joined = materialized_hits.prune(records, join_keys[0]).join(
        materialized_hits.join_side, list(join_keys)
    )
    return joined.select(*hits.columns, *records.drop(*join_keys).columns)
