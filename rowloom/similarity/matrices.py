"""Arrow/NumPy conversions and matrix helpers for a single task's block of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Maximum number of score matrix entries in memory at once; 2 MB fits in the CPU cache.
MAX_CELLS = 1 << 18


def vector_bytes(width: int) -> int:
    """Return an upper bound on the size in bytes of a row with an id and one vector."""
    return 8 * width + 64


def to_matrix(vectors: pa.Array, dtype: type | None = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix. ``dtype=None`` skips the cast."""
    return np.asarray(vectors.flatten().to_numpy().reshape(len(vectors), -1), dtype)


def to_ordered_matrix(
    vectors: pa.Array | pa.ChunkedArray, order: np.ndarray
) -> np.ndarray:
    """Convert a column to a matrix in the given row order, keeping its dtype and copying once."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    blocks = [
        chunk.flatten().to_numpy().reshape(len(chunk), -1)
        for chunk in chunks
        if len(chunk)
    ]
    matrix = np.empty((len(vectors), blocks[0].shape[1]), blocks[0].dtype)
    target_rows = np.split(
        np.argsort(order), np.cumsum([len(block) for block in blocks])
    )
    for rows, block in zip(target_rows, blocks):
        matrix[rows] = block
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split the rows of a score matrix into slices to bound memory use."""
    step = max(16, MAX_CELLS // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
    return {int(values[group[0]]): group for group in groups if len(group)}


def squared_lengths(vectors: np.ndarray, dtype: type | None = None) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=dtype)


class NearestCenters:
    """Reusable nearest-center lookup that precomputes center terms and scores points in chunks."""

    def __init__(self, centers: np.ndarray):
        # |x - c|^2 = |x|^2 - 2 dot(x, c) + |c|^2, where the first term is the same for every center.
        # Subtracting the median keeps the terms small, even when a center is an outlier.
        self._origin = np.median(centers, axis=0)
        shifted = centers - self._origin
        self._right = np.vstack([shifted.T, squared_lengths(shifted)])
        self._right[:-1] *= -2

    def rows(self, points: np.ndarray) -> np.ndarray:
        """Return the row index of each point's nearest center, breaking ties by lowest index."""
        score_chunks = (left @ self._right for _, left in self._extended(points))
        return np.concatenate([scores.argmin(axis=1) for scores in score_chunks])

    def rows_screened(self, points: np.ndarray) -> np.ndarray:
        """Like ``rows``, but faster for many centers: only near-ties are rescored in float64."""
        nearest = np.empty(len(points), np.intp)
        margins = np.empty(len(points))
        for rows, left in self._extended(points):
            left = (left / np.sqrt(squared_lengths(left))[:, None]).astype(np.float32)
            scores = left @ self._rough
            nearest[rows] = scores.argmin(axis=1)
            best_indices = np.arange(len(scores)), nearest[rows]
            best_scores, scores[best_indices] = scores[best_indices], np.inf
            margins[rows] = scores.min(axis=1) - best_scores
        if len(
            near_ties := np.flatnonzero(
                margins <= float32_error_bound(len(self._right))
            )
        ):
            nearest[near_ties] = self.rows(points[near_ties])
        return nearest

    @cached_property
    def _rough(self) -> np.ndarray:
        max_norm = np.sqrt(squared_lengths(self._right.T).max()) or 1.0
        return np.divide(
            self._right, max_norm, out=np.empty_like(self._right, np.float32)
        )

    def _extended(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield chunks of augmented points whose product with the centers is lowest at the nearest."""
        for rows in row_slices(len(points), max(self._right.shape)):
            chunk = points[rows]
            yield rows, np.column_stack(
                [chunk - self._origin, np.ones(len(chunk), chunk.dtype)]
            )


def nearest_rows(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Call ``NearestCenters.rows`` for centers that are used only once."""
    return NearestCenters(centers).rows(points)


def nearest_rows_screened(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Call ``NearestCenters.rows_screened`` for centers that are used only once."""
    return NearestCenters(centers).rows_screened(points)


def float32_error_bound(width: int) -> float:
    """Bound the float32 error in the difference of two dot products of vectors with norm <= 1."""
    return (width + 4) * float(np.finfo(np.float32).eps)
