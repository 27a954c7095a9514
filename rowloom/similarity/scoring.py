"""Vector similarity metrics and per-task top-k selection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.operators.ordering import top_per_group
from rowloom.similarity.matrices import (
    row_slices,
    float32_error_bound,
    squared_lengths,
    to_matrix,
)

DOT = "dot"
SQUARED_L2 = "squared_l2"


@dataclass(frozen=True)
class Ranking:
    """Selects the ``k`` highest dot products or lowest squared distances, without normalization.

    Scores are rounded before they are compared, and ties go to the lower id. That makes a result
    independent of partitioning and of the order of floating-point operations.
    """

    k: int
    metric: str = DOT
    decimals: int = 6

    def __post_init__(self) -> None:
        if self.k < 1 or self.metric not in (DOT, SQUARED_L2):
            raise ValueError(
                f"Expected k >= 1 and a metric of {DOT!r} or {SQUARED_L2!r}: {self}"
            )


def rank_hits(hits: DataFrame, ranking: Ranking) -> DataFrame:
    """Keep the top k ``(query_id, id, score)`` hits per query and add a zero-based ``rank``."""
    score_order = F.desc("score") if ranking.metric == DOT else F.asc("score")
    ranked = top_per_group(hits, ["query_id"], [score_order, "id"], ranking.k)
    return ranked.select("query_id", "rank", *hits.drop("query_id").columns)


def round_scores(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Round half away from zero, as in SQL, and normalize negative zero."""
    scale = 10.0**decimals
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0


def rounded_dot(a: Column, b: Column, decimals: int) -> Column:
    """Return the rounded dot product of two valid vectors, bit-identical to exact search scores."""

    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        products = np.einsum("ij,ij->i", to_matrix(left), to_matrix(right))
        return pa.array(round_scores(products, decimals))

    return F.arrow_udf(score, "double")(a, b)


class _Float32Prefilter:
    """Approximate scoring in float32, which is twice as fast. Higher is better for both metrics.

    A candidate that scores below another by more than the query's ``slack`` is guaranteed to be
    worse, even after both exact scores are rounded.
    """

    def __init__(self, queries: np.ndarray, candidates: np.ndarray, ranking: Ranking):
        left = [queries]
        right = [candidates]
        rounding_step = 10.0**-ranking.decimals
        if ranking.metric == SQUARED_L2:
            # The nearest candidate maximizes dot(q, c) - |c|^2 / 2, which is a dot product of
            # augmented vectors and changes by half as much as the squared distance.
            left.append(np.full((len(queries), 1), 0.5))
            right.append(-squared_lengths(candidates, np.float64)[:, None])
            rounding_step /= 2
        # Scaling to norms of at most 1 prevents overflow and bounds the error per component.
        query_norms = _concatenated_norms(left)
        query_norms[query_norms == 0] = 1.0
        max_norm = _concatenated_norms(right).max() or 1.0
        self.queries = _concat_scaled_float32(left, query_norms[:, None])
        self.candidates = _concat_scaled_float32(right, max_norm)
        error_bound = float32_error_bound(self.queries.shape[1])
        self.slack = error_bound + np.minimum(
            rounding_step / (query_norms * max_norm), 2.0
        )


def _concatenated_norms(blocks: list[np.ndarray]) -> np.ndarray:
    """Return the row-wise L2 norms of the horizontally concatenated blocks."""
    return np.sqrt(sum(squared_lengths(block, np.float64) for block in blocks))


def _concat_scaled_float32(
    blocks: list[np.ndarray], divisor: np.ndarray | float
) -> np.ndarray:
    """Concatenate blocks horizontally and divide by ``divisor``, avoiding a float64 copy."""
    ends = np.cumsum([block.shape[1] for block in blocks])
    scaled = np.empty((len(blocks[0]), ends[-1]), np.float32)
    for block, columns in zip(blocks, np.hsplit(scaled, ends[:-1])):
        np.divide(block, divisor, out=columns, dtype=np.float64)
    return scaled


def _group_maxima(scores: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each row's maximum score within each disjoint group of columns."""
    n_grouped_columns = scores.shape[1] // n_groups * n_groups
    if n_grouped_columns <= n_groups:
        return scores
    maxima = (
        scores[:, :n_grouped_columns].reshape(len(scores), -1, n_groups).max(axis=1)
    )
    return np.hstack([maxima, scores[:, n_grouped_columns:]])


class TopKCollector:
    """Collects each query's exact top k candidates over several partial comparisons.

    Approximate scores prune nearly all candidates, and only the rest are rescored in float64.
    The candidates must be sorted by id, because ties are broken by lowest row index. They may be
    given as float32, in which case they are upcast in small chunks.
    """

    def __init__(self, queries: np.ndarray, candidates: np.ndarray, ranking: Ranking):
        self._queries = queries
        self._candidates = candidates
        self._ranking = ranking
        self._k = min(ranking.k, len(candidates))
        self._screen = _Float32Prefilter(queries, candidates, ranking)
        # Approximate scores of k high-scoring candidates per query, with the minimum in column 0.
        self._leaders = np.full((len(queries), self._k), -np.inf, np.float32)
        self._found = [
            (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.float32))
        ]

    def compare(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        """Score queries against candidates. ``candidate_rows`` must be sorted; no pair may repeat."""
        candidates = self._screen.candidates
        if len(candidate_rows) < len(candidates):
            candidates = candidates[candidate_rows]
        for chunk in row_slices(len(query_rows), max(candidates.shape)):
            rows = query_rows[chunk]
            scores = self._screen.queries[rows] @ candidates.T
            top_scores = np.hstack(
                [self._leaders[rows], _group_maxima(scores, max(32, 2 * self._k))]
            )
            top_scores.partition(-self._k, axis=1)
            self._leaders[rows] = top_scores[:, -self._k :]
            keep_mask = scores >= self._floor(rows)[:, None]
            if np.count_nonzero(keep_mask) > 3 * self._k * len(rows):
                self._break_ties(keep_mask, rows, candidate_rows)
            row, column = np.divmod(np.flatnonzero(keep_mask), len(candidate_rows))
            self._found.append((rows[row], candidate_rows[column], scores[row, column]))

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query rows, candidate rows and rounded scores of up to ``k`` matches per query."""
        query_rows, candidate_rows, approx_scores = map(
            np.concatenate, zip(*self._found)
        )
        keep_mask = approx_scores >= self._floor(query_rows)
        query_rows = query_rows[keep_mask]
        candidate_rows = candidate_rows[keep_mask]
        scores = self._true_scores(query_rows, candidate_rows)
        order = np.lexsort((candidate_rows, self._worst_last(scores), query_rows))
        rank = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        top_indices = order[rank < self._k]
        return query_rows[top_indices], candidate_rows[top_indices], scores[top_indices]

    def _floor(self, query_rows: np.ndarray) -> np.ndarray:
        """Return the approximate score below which a candidate cannot be in the query's top k."""
        return (self._leaders[query_rows, 0] - self._screen.slack[query_rows]).astype(
            np.float32
        )

    def _worst_last(self, scores: np.ndarray) -> np.ndarray:
        return -scores if self._ranking.metric == DOT else scores

    def _break_ties(
        self, keep_mask: np.ndarray, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> None:
        """Prune ``keep_mask`` in place to the top k for queries with many near-ties, e.g. duplicates."""
        tied_rows = np.flatnonzero(np.count_nonzero(keep_mask, axis=1) > 2 * self._k)
        queries = self._queries[query_rows[tied_rows]]
        candidates = self._candidates[candidate_rows]
        if self._ranking.metric == DOT:
            scores = queries @ candidates.T
        else:
            scores = np.array(
                [squared_lengths(query - candidates) for query in queries]
            )
        scores = round_scores(scores, self._ranking.decimals)
        order = np.argsort(self._worst_last(scores), axis=1, kind="stable")
        keep_mask[tied_rows[:, None], order[:, self._k :]] = False

    def _true_scores(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> np.ndarray:
        """Score each pair directly, avoiding cancellation and giving duplicates bit-identical scores."""
        scores = np.empty(len(query_rows))
        for chunk in row_slices(len(query_rows), self._queries.shape[1]):
            a = self._queries[query_rows[chunk]]
            b = self._candidates[candidate_rows[chunk]]
            if self._ranking.metric == SQUARED_L2:
                a = b = a - b
            scores[chunk] = np.einsum("ij,ij->i", a, b)
        return round_scores(scores, self._ranking.decimals)


def best_matches(
    queries: np.ndarray, candidates: np.ndarray, ranking: Ranking
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare every query with every candidate and return ``TopKCollector.result``."""
    collector = TopKCollector(queries, candidates, ranking)
    collector.compare(np.arange(len(queries)), np.arange(len(candidates)))
    return collector.result()
