"""Exact top-k search that prunes pairs using the means and standard deviations of vector segments.

For two vectors split into the same segments, the squared distance is at least the sum over segments
of length times ((difference of means)^2 + (difference of deviations)^2); see Hwang, Han and Ahn, "A
fast nearest neighbor search algorithm by nonlinear embedding", CVPR 2012. The statistics preserve a
vector's norm, so the same sum gives an upper bound on the inner product. Finer segments give
tighter bounds, and a pair is scored exactly only if no bound excludes it from the current top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowloom.operators.ordering import top_per_group
from rowloom.operators.pinned import MaterializedTable
from rowloom.similarity.blocks import block_join, max_tile_rows
from rowloom.similarity.matrices import vector_bytes
from rowloom.sources.scratch import materialize

METRICS = ("inner_product", "squared_distance")

# Factor by which the segment count grows from one level to the next.
_REFINEMENT_FACTOR = 4
_QUERY_ROWS = 256
_MAX_CANDIDATE_ROWS = 1024
# If more than this fraction of a block's pairs remain, a matrix product is cheaper than indexing.
_DENSITY_THRESHOLD = 1 / 32
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    metric: str = "inner_product",
    exclude_self: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, <id_col>, score)`` for each query's top ``k`` rows, ranked from 1.

    Both inputs must have integer ids. The best score is the highest inner product or the lowest
    squared distance, and ties go to the smaller id. Integer vectors get exact integer scores,
    clamped to the 64-bit range. The queries are broadcast if their measured size allows, and are
    otherwise joined to the corpus in tiles; only each block's top ``k`` results are shuffled.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate corpus rows are separate candidates;
    queries are deduplicated by id, keeping the maximum vector. The result is empty if either input
    is empty. Other columns are ignored.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive, and the metric one of {METRICS}")
    dtypes = [df.schema[vector_col].dataType.elementType for df in (queries, corpus)]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in dtypes)
        else "double"
    )
    valid_queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col, numeric_type)
        for df in (queries, corpus)
    )
    valid_queries = materialize(
        valid_queries.groupBy("id").agg(F.max("vector").alias("vector")), "queries"
    )
    width = valid_queries.agg(F.max(F.size("vector"))).first()[0] or 0
    by_distance = metric == "squared_distance"

    hits = block_join(
        candidates,
        MaterializedTable(valid_queries, vector_bytes(width)),
        lambda corpus_batch, query_batch: _search_block(
            corpus_batch, query_batch, k, by_distance, exclude_self
        ),
        f"query_id bigint, id bigint, score {numeric_type}",
        left_rows=max(1, max_tile_rows(width) // 4),
    )
    order = [F.asc("score") if by_distance else F.desc("score"), "id"]
    return top_per_group(hits, ["query_id"], order, k).select(
        "query_id",
        (F.col("rank") + 1).alias("rank"),
        F.col("id").alias(id_col),
        "score",
    )


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast(f"array<{numeric_type}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return vectors.filter(F.col("id").isNotNull() & is_finite)


def segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by sqrt(segment length)."""
    edges = np.arange(n_segments + 1) * vectors.shape[1] // n_segments
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    residuals = vectors - np.repeat(means, lengths, axis=1)
    sum_squares = np.add.reduceat(residuals * residuals, edges[:-1], axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares)])


class _MultiResolutionVectors:
    """A block of vectors at every resolution, from a single segment to individual components."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids = batch["id"].to_numpy()
        components = batch["vector"].flatten().to_numpy()
        self.exact = np.zeros((len(batch), width), components.dtype)
        self.exact[np.arange(width) < _vector_dimensions(batch)[:, None]] = components
        float_vectors = self.exact.astype(np.float64, copy=False)
        self.squared_lengths = np.einsum("ij,ij->i", float_vectors, float_vectors)
        segment_counts = (
            _REFINEMENT_FACTOR**level for level in range(width.bit_length())
        )
        self.levels = [
            segment_statistics(float_vectors, n)
            for n in segment_counts
            if _REFINEMENT_FACTOR * n <= width
        ]
        self.levels.append(float_vectors)


def _vector_dimensions(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].value_lengths().to_numpy()


def _search_block(
    corpus_batch: pa.RecordBatch,
    query_batch: pa.RecordBatch,
    k: int,
    by_distance: bool,
    exclude_self: bool,
) -> Iterator[pa.RecordBatch]:
    width = int(
        max(
            1,
            _vector_dimensions(corpus_batch).max(),
            _vector_dimensions(query_batch).max(),
        )
    )
    corpus_batch = corpus_batch.sort_by("id")
    chunk_size = max(1, max_tile_rows(width) // 4)
    for corpus_start in range(0, len(corpus_batch), chunk_size):
        corpus = _MultiResolutionVectors(
            corpus_batch.slice(corpus_start, chunk_size), width
        )
        for query_start in range(0, len(query_batch), _QUERY_ROWS):
            queries = _MultiResolutionVectors(
                query_batch.slice(query_start, _QUERY_ROWS), width
            )
            query_rows, corpus_rows, scores = _find_top_k_pairs(
                queries, corpus, k, by_distance, exclude_self
            )
            hits = {
                "query_id": queries.ids[query_rows],
                "id": corpus.ids[corpus_rows],
                "score": scores,
            }
            yield pa.record_batch(hits)


def _find_top_k_pairs(
    queries: _MultiResolutionVectors,
    corpus: _MultiResolutionVectors,
    k: int,
    by_distance: bool,
    exclude_self: bool,
) -> tuple[np.ndarray, ...]:
    """Scan the corpus in growing chunks, pruning each against the k-th best score so far."""
    top_k = np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0, corpus.exact.dtype)
    # A pair is a candidate if its inner product reaches the query threshold plus the row offset.
    thresholds = np.full(len(queries.ids), -np.inf)
    offsets = (0.5 * by_distance - _ROUNDING_TOLERANCE) * corpus.squared_lengths
    tolerance = _ROUNDING_TOLERANCE * queries.squared_lengths
    start = 0
    while start < len(corpus.ids):
        chunk = slice(start, start + min(max(start, k + 1), _MAX_CANDIDATE_ROWS))
        levels = zip(queries.levels, (level[chunk] for level in corpus.levels))
        query_rows, corpus_rows = find_candidate_pairs(
            levels, np.add.outer(thresholds - tolerance, offsets[chunk])
        )
        corpus_rows += start
        if exclude_self:
            is_not_self = queries.ids[query_rows] != corpus.ids[corpus_rows]
            query_rows, corpus_rows = query_rows[is_not_self], corpus_rows[is_not_self]
        scores = _exact_scores(queries, query_rows, corpus, corpus_rows, by_distance)
        query_rows, corpus_rows, scores = map(
            np.concatenate, zip(top_k, (query_rows, corpus_rows, scores))
        )
        order = np.lexsort(
            (corpus_rows, scores if by_distance else -scores, query_rows)
        )
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        top_k = tuple(
            values[order[ranks < k]] for values in (query_rows, corpus_rows, scores)
        )
        kth_indices = order[ranks == k - 1]
        kth_query_rows = query_rows[kth_indices]
        kth_scores = scores[kth_indices]
        thresholds[kth_query_rows] = (
            (queries.squared_lengths[kth_query_rows] - kth_scores) / 2
            if by_distance
            else kth_scores
        )
        if scores.dtype.kind == "i":
            # Later rows have larger ids and lose ties, and integer scores differ by at least one.
            thresholds[kth_query_rows] += 0.25
        start = chunk.stop
    return top_k


def find_candidate_pairs(
    levels: Iterator[tuple[np.ndarray, np.ndarray]], thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and corpus indices whose inner product reaches ``thresholds`` at every level."""
    for queries, corpus in levels:
        is_candidate = queries @ corpus.T >= thresholds
        if np.count_nonzero(is_candidate) <= _DENSITY_THRESHOLD * is_candidate.size:
            break
    query_rows, corpus_rows = np.divmod(
        np.flatnonzero(is_candidate), is_candidate.shape[1]
    )
    for queries, corpus in levels:
        keep_mask = (
            np.einsum("ij,ij->i", queries[query_rows], corpus[corpus_rows])
            >= thresholds[query_rows, corpus_rows]
        )
        query_rows = query_rows[keep_mask]
        corpus_rows = corpus_rows[keep_mask]
    return query_rows, corpus_rows


def _exact_scores(
    queries: _MultiResolutionVectors,
    query_rows: np.ndarray,
    corpus: _MultiResolutionVectors,
    corpus_rows: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    scores = np.empty(len(corpus_rows), corpus.exact.dtype)
    for start in range(0, len(corpus_rows), _MAX_CANDIDATE_ROWS):
        chunk = slice(start, start + _MAX_CANDIDATE_ROWS)
        a = queries.exact[query_rows[chunk]]
        b = corpus.exact[corpus_rows[chunk]]
        squared_norm_sums = (
            queries.squared_lengths[query_rows[chunk]]
            + corpus.squared_lengths[corpus_rows[chunk]]
        )
        may_overflow = (
            scores.dtype.kind == "i" and squared_norm_sums.max() >= _LONG.max / 4
        )
        if may_overflow:
            a, b = a.astype(object), b.astype(object)
        chunk_scores = ((a - b) ** 2 if by_distance else a * b).sum(axis=1)
        scores[chunk] = (
            np.clip(chunk_scores, -_LONG.max, _LONG.max)
            if may_overflow
            else chunk_scores
        )
    return scores
