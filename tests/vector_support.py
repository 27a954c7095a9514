"""Test data helpers and brute-force reference checks for the vector operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rowloom.operators.pinned import MaterializedTable
from rowloom.similarity.exact import prepare_queries
from rowloom.similarity.matrices import to_list_array

Vectors = Mapping[Any, np.ndarray]


def load_valid_vectors(
    data_dir: str, table: str, key_col: str, vector_col: str, width: int
) -> Vectors:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key_col, vector_col]
    ).to_pylist()
    vectors = {
        row[key_col]: np.array(row[vector_col] or [], dtype=float) for row in rows
    }
    return {
        k: v for k, v in vectors.items() if len(v) == width and np.isfinite(v).all()
    }


def passage_vectors(data_dir: str) -> Vectors:
    return load_valid_vectors(data_dir, "passages", "record_id", "vector", 64)


def load_query_vectors(data_dir: str) -> Vectors:
    return load_valid_vectors(
        data_dir, "search_queries", "query_id", "passage_vector", 64
    )


def make_clustered_vectors(
    n: int, width: int, seed: int = 0, n_clusters: int = 20
) -> np.ndarray:
    """Generate unit vectors clustered around random directions, exactly representable as float32."""
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(99).normal(size=(n_clusters, width))
    points = centers[rng.integers(n_clusters, size=n)] + 0.4 * rng.normal(
        size=(n, width)
    )
    return (
        (points / np.linalg.norm(points, axis=1)[:, None])
        .astype(np.float32)
        .astype(float)
    )


def make_corpus(spark: SparkSession, matrix: Iterable, first_id: int = 0) -> DataFrame:
    vectors = np.array(matrix, dtype=np.float32)
    ids = np.arange(first_id, first_id + len(vectors))
    return spark.createDataFrame(
        pa.table({"id": ids, "vector": to_list_array(vectors)})
    )


def make_queries(spark: SparkSession, matrix: np.ndarray) -> MaterializedTable:
    return prepare_queries(
        make_corpus(spark, matrix).toDF("query_id", "vector"), "vector", len(matrix[0])
    )


def compute_miss_rate(
    hits: Iterable[tuple],
    queries: Vectors,
    corpus: Vectors,
    k: int,
    *,
    others_only: bool = False,
) -> float:
    """Validate ``(query, rank, id, score)`` hits; return the fraction below the true k-th best score."""
    hits_by_query = defaultdict(list)
    for query_id, rank, key, score, *_ in sorted(hits, key=lambda hit: hit[:2]):
        assert rank == len(hits_by_query[query_id])
        assert score == pytest.approx(queries[query_id] @ corpus[key], abs=5.1e-7)
        assert not (others_only and key == query_id)
        hits_by_query[query_id].append((-score, key))
    k = min(k, len(corpus) - others_only)
    assert set(hits_by_query) == (set(queries) if k > 0 else set())
    keys = list(corpus)
    matrix = np.array(list(corpus.values()))
    miss_flags = []
    for query_id, query_hits in hits_by_query.items():
        assert query_hits == sorted(set(query_hits)) and len(query_hits) == k
        scores = matrix @ queries[query_id]
        if others_only:
            scores[keys.index(query_id)] = -np.inf
        miss_flags += [
            -neg_score < np.sort(scores)[-k] - 1e-6 for neg_score, _ in query_hits
        ]
    return float(np.mean(miss_flags or [0]))


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - center).sum(axis=1) for center in centers]
    )


def assert_converged(points: np.ndarray, leaves: list[tuple]) -> None:
    """Validate ``(leaf, center, n, error)`` rows; assert another Lloyd step reduces error by at most 1%."""
    ids, centers, sizes, errors = map(np.array, zip(*sorted(leaves)))
    distances = squared_distances(points, centers)
    nearest = distances.argmin(axis=1)
    assert ids.tolist() == list(range(len(ids)))
    assert sizes.tolist() == np.bincount(nearest).tolist() and sizes.min() > 0
    assert errors == pytest.approx(np.bincount(nearest, distances.min(axis=1)))
    members = [points[nearest == leaf] for leaf in ids]
    assert (
        sum(np.square(m - m.mean(axis=0)).sum() for m in members) >= 0.99 * errors.sum()
    )
