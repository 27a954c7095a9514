"""Tests for leaf cluster training and batch approximate nearest neighbor search."""

import logging
import re

import numpy as np
import pyarrow as pa
import pytest

from rowloom.operators.pinned import MaterializedTable
from rowloom.similarity.clustering import init_centers, refine_until_converged
from rowloom.similarity.leaves import assign_leaves
from rowloom.similarity.matrices import (
    nearest_rows_screened,
    to_list_array,
    vector_bytes,
)
from rowloom.similarity.neighbors import (
    ProbeSettings,
    approximate_search,
    approximate_knn_self_join,
)
from rowloom.similarity.scoring import Ranking
from tests.support import collect_sorted_rows
from tests.vector_support import (
    assert_converged,
    make_clustered_vectors,
    make_corpus,
    compute_miss_rate,
    squared_distances,
)


def train_clusters(spark, points, k):
    corpus_df = make_corpus(spark, points)
    dim = points.shape[1]
    initial_centers = init_centers(corpus_df, len(points), k, dim)
    return collect_sorted_rows(
        refine_until_converged(corpus_df, initial_centers, dim).frame
    )


def test_centers_converge(spark, either_strategy):
    points = make_clustered_vectors(900, 8)
    leaves = train_clusters(spark, points, 6)
    assert len(leaves) == 6
    assert_converged(points, leaves)


def test_converges_when_center_count_exceeds_single_task_limit(spark):
    points = make_clustered_vectors(5000, 8)
    leaves = train_clusters(spark, points, 600)
    assert len(leaves) == 600
    assert_converged(points, leaves)


@pytest.mark.parametrize("k", [3, 7, 300])
def test_rare_vectors_among_duplicates_get_separate_centers(spark, k):
    points = np.vstack([np.zeros((3000, 4)), -np.zeros((3000, 4)), np.eye(4)[:2]])
    assert sorted(leaf[2:] for leaf in train_clusters(spark, points, k)) == [
        (1, 0),
        (1, 0),
        (6000, 0),
    ]


def test_reinitializes_empty_clusters(spark):
    points = make_clustered_vectors(400, 8)
    center_vectors = np.vstack([points[0], points[0], np.full(8, 50.0)])
    centers = pa.table(
        {"id": np.arange(3, dtype=np.int32), "vector": to_list_array(center_vectors)}
    )
    initial_centers = MaterializedTable(spark.createDataFrame(centers), vector_bytes(8))
    leaves = collect_sorted_rows(
        refine_until_converged(make_corpus(spark, points), initial_centers, 8).frame
    )
    assert len(leaves) == 3
    assert_converged(points, leaves)


@pytest.mark.parametrize("scale, offset", [(1, 0), (1, 1e4), (1e30, 0), (1e-30, 0)])
def test_screening_finds_exact_nearest_center(scale, offset):
    near_duplicates = np.vstack(
        [
            make_clustered_vectors(40, 8),
            make_clustered_vectors(40, 8)
            + 1e-9 * make_clustered_vectors(40, 8, seed=3),
        ]
    )
    points = scale * make_clustered_vectors(500, 8, seed=1) + offset
    centers = scale * near_duplicates + offset
    for center_subset in (centers, centers[:40], centers[:1]):
        expected = squared_distances(points, center_subset).argmin(axis=1)
        assert (
            nearest_rows_screened(points, center_subset).tolist() == expected.tolist()
        )


def test_routing_matches_for_broadcast_and_stored_centers_and_limits_exact_passes(
    spark, caplog
):
    points = make_clustered_vectors(4000, 8)
    corpus_df = make_corpus(spark, points)
    initial_centers = init_centers(corpus_df, len(points), 900, 8)
    broadcast_rows, stored_rows, exact_rows = (
        collect_sorted_rows(
            assign_leaves(corpus_df, centers, shard_probes=n).select("id", "leaf_id")
        )
        for centers, n in (
            (initial_centers, 2),
            (MaterializedTable.stored(initial_centers.frame), 2),
            (initial_centers, None),
        )
    )
    assert broadcast_rows == stored_rows and 0.9 * len(points) < len(
        set(stored_rows) & set(exact_rows)
    )
    with caplog.at_level(logging.INFO, "rowloom"):
        assert_converged(
            points,
            collect_sorted_rows(
                refine_until_converged(
                    corpus_df, initial_centers, 8, shard_probes=2
                ).frame
            ),
        )
    assert "Routed pass 0" in caplog.text and caplog.text.count("Exact pass") <= 2


def neighbor_miss_rate(spark, points, k, **effort):
    corpus_df = make_corpus(spark, points)
    hits_df = approximate_knn_self_join(
        corpus_df, Ranking(k), width=points.shape[1], effort=ProbeSettings(**effort)
    )
    vectors = dict(enumerate(points))
    return compute_miss_rate(
        collect_sorted_rows(hits_df), vectors, vectors, k, others_only=True
    )


def test_knn_probes_few_leaves_with_duplicate_and_zero_vectors(spark, caplog):
    duplicates = np.tile(make_clustered_vectors(1, 16), (2000, 1))
    points = np.vstack(
        [make_clustered_vectors(4800, 16), duplicates, np.zeros((2000, 16))]
    )
    with caplog.at_level(logging.INFO, "rowloom"):
        assert neighbor_miss_rate(spark, points, 5, leaf_size=16, n_probes=12) <= 0.15
    n_probes, n_leaves = map(
        int, re.search(r"Probing (\d+) of (\d+)", caplog.text).groups()
    )
    assert n_leaves > 256 and n_probes < n_leaves / 10


def test_knn_recall_with_and_without_broadcast(spark, either_strategy):
    assert (
        neighbor_miss_rate(
            spark, make_clustered_vectors(600, 8), 3, leaf_size=16, n_probes=4
        )
        <= 0.15
    )


def test_knn_recall_with_few_shard_probes(spark):
    probe_options = {"leaf_size": 4, "n_probes": 12, "shard_probes": 2}
    assert (
        neighbor_miss_rate(spark, make_clustered_vectors(4800, 8), 3, **probe_options)
        <= 0.2
    )


def test_neighbor_expansion_improves_recall_with_few_probes(spark):
    points = make_clustered_vectors(2400, 8)
    probe_options = {"leaf_size": 16, "n_probes": 1, "shard_probes": 1}
    miss_rates = [
        neighbor_miss_rate(spark, points, 3, hops=hops, **probe_options)
        for hops in (0, 1, 2)
    ]
    assert miss_rates[2] <= miss_rates[1] < miss_rates[0] * 0.75


def make_unclustered_vectors(n, width, seed=0):
    """Generate unclustered Gaussian vectors whose nearest neighbors span many leaves."""
    return (
        np.random.default_rng(seed)
        .normal(size=(n, width))
        .astype(np.float32)
        .astype(float)
    )


def test_increases_leaf_and_shard_probes_to_meet_min_recall(spark):
    points = make_unclustered_vectors(2400, 16)
    probe_options = {"leaf_size": 4, "n_probes": 16, "shard_probes": 1}
    assert neighbor_miss_rate(spark, points, 3, **probe_options) > 0.1
    assert neighbor_miss_rate(spark, points, 3, min_recall=0.9, **probe_options) <= 0.1


def test_adaptive_probing_can_reach_full_recall(spark, either_strategy):
    probe_options = {"leaf_size": 32, "n_probes": 4, "min_recall": 1}
    assert (
        neighbor_miss_rate(spark, make_unclustered_vectors(300, 32), 3, **probe_options)
        == 0
    )


def test_default_settings_maintain_recall_when_initial_probes_are_insufficient(spark):
    points = make_unclustered_vectors(70_000, 64)
    query_vectors = make_unclustered_vectors(100, 64, seed=1)
    corpus_df = make_corpus(spark, points)
    queries_df = make_corpus(spark, query_vectors).toDF("query_id", "vector")
    hits = collect_sorted_rows(
        approximate_search(corpus_df, queries_df, Ranking(10), width=64)
    )
    assert (
        compute_miss_rate(
            hits, dict(enumerate(query_vectors)), dict(enumerate(points)), 10
        )
        <= 0.1
    )


@pytest.mark.parametrize("n", [1, 2, 5])
def test_returns_all_other_vectors_when_corpus_is_smaller_than_k(spark, n):
    assert neighbor_miss_rate(spark, make_clustered_vectors(n, 4), 10) == 0


def test_finds_neighbors_for_separate_query_table(spark):
    points = make_clustered_vectors(1200, 8)
    query_vectors = make_clustered_vectors(300, 8, seed=1)
    corpus_df = make_corpus(spark, points)
    queries_df = make_corpus(spark, query_vectors).toDF("query_id", "vector")
    probe_settings = ProbeSettings(n_probes=8, leaf_size=16)
    hits = collect_sorted_rows(
        approximate_search(
            corpus_df, queries_df, Ranking(3), width=8, effort=probe_settings
        )
    )
    assert (
        compute_miss_rate(
            hits, dict(enumerate(query_vectors)), dict(enumerate(points)), 3
        )
        <= 0.1
    )
