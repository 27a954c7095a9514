"""Tests comparing ANN, clustering and quantization jobs with brute force on the same tables."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowloom.plans import indexes
from rowloom.plans.questions_sql import NUMBERED_QUESTIONS
from rowloom.plans.shared_sql import embedded
from tests.support import collect_sorted_rows, run_sql
from tests.vector_support import (
    assert_converged,
    passage_vectors,
    load_query_vectors,
    compute_miss_rate,
    squared_distances,
)


def passages_by_record(data_dir):
    passages = pq.read_table(f"{data_dir}/passages.parquet").to_pylist()
    return {row["record_id"]: row for row in passages}


def converged_kmeans_error(points, k):
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:k]
    for _ in range(60):
        distances = squared_distances(points, centroids)
        centroids = np.array(
            [points[distances.argmin(axis=1) == c].mean(axis=0) for c in range(k)]
        )
    return distances.min(axis=1).sum()


def test_ann_search_reaches_90_percent_recall_and_returns_text(spark, data_dir):
    hits = collect_sorted_rows(indexes.ann_search(spark, data_dir))
    assert (
        compute_miss_rate(
            hits, load_query_vectors(data_dir), passage_vectors(data_dir), 10
        )
        <= 0.1
    )
    passages = passages_by_record(data_dir)
    assert all(text == passages[record_id]["text"] for _, _, record_id, _, text in hits)


def test_updated_index_returns_only_latest_records(spark, data_dir):
    vectors = passage_vectors(data_dir)
    passages = passages_by_record(data_dir)
    ids_oldest_first = sorted(
        vectors, key=lambda record_id: (passages[record_id]["written_at"], record_id)
    )
    latest_record_ids = {
        passages[record_id]["id"]: record_id for record_id in ids_oldest_first
    }
    latest_vectors = {
        record_id: vectors[record_id] for record_id in latest_record_ids.values()
    }
    result = indexes.ann_index_update(spark, data_dir)
    hits = collect_sorted_rows(
        result.select("query_id", "rank", "record_id", "score", "id")
    )
    assert (
        compute_miss_rate(hits, load_query_vectors(data_dir), latest_vectors, 10) <= 0.1
    )
    assert all(
        latest_record_ids[passage_id] == record_id
        for _, _, record_id, _, passage_id in hits
    )


def test_exported_questions_are_searchable_through_index(spark, data_dir):
    def compute_embeddings(source_sql):
        rows = run_sql(embedded(source_sql), data_dir).to_pylist()
        return {row["id"]: np.array(row["vector"]) for row in rows if row["vector"]}

    corpus = compute_embeddings(
        f"SELECT id, max(text) AS text FROM ({NUMBERED_QUESTIONS}) GROUP BY id"
    )
    queries = compute_embeddings("SELECT query_id AS id, text FROM search_queries")
    hits = collect_sorted_rows(indexes.question_export_index_search(spark, data_dir))
    assert compute_miss_rate(hits, queries, corpus, 10) <= 0.2
    assert all(
        url == f"https://qa.example/questions/{key}" for _, _, key, _, url in hits
    )


def test_recall_report_shows_full_recall_when_all_leaves_are_probed(spark, data_dir):
    corpus = np.array(list(passage_vectors(data_dir).values()))
    queries = load_query_vectors(data_dir)
    report = collect_sorted_rows(indexes.ann_recall_report(spark, data_dir))
    query_ids = sorted(queries) if len(corpus) else []
    assert [row[:2] for row in report] == [
        (q, p) for q in query_ids for p in (5, 20, 80, 100)
    ]
    for query_id in query_ids:
        _, _, cutoffs, recalls, scanned_counts = zip(
            *(row for row in report if row[0] == query_id)
        )
        assert cutoffs == pytest.approx(
            [np.sort(corpus @ queries[query_id])[-10]] * 4, abs=5.1e-7
        )
        assert list(scanned_counts) == sorted(scanned_counts)
        assert all(10 * recall <= n for recall, n in zip(recalls, scanned_counts))
        assert (recalls[-1], scanned_counts[-1]) == (1, len(corpus))
    assert sum(row[3] for row in report if row[1] == 80) >= 0.9 * len(query_ids)


def test_leaf_centroids_converge(spark, filled_dir):
    points = np.array(list(passage_vectors(filled_dir).values()))
    leaves = collect_sorted_rows(indexes.ann_leaf_centroids(spark, filled_dir))
    assert len(leaves) == math.ceil(len(points) / 500)
    assert_converged(points, leaves)


def test_index_clustering_error_is_close_to_converged_kmeans(spark, filled_dir):
    vectors = passage_vectors(filled_dir)
    record_ids, leaves, sizes, distances = zip(
        *collect_sorted_rows(indexes.ann_index_build(spark, filled_dir))
    )
    k = math.ceil(len(vectors) / 500)
    assert list(record_ids) == sorted(vectors) and set(leaves) == set(range(k))
    assert list(sizes) == [leaves.count(leaf) for leaf in leaves]
    assignments = {
        (tuple(vectors[record_id]), leaf) for record_id, leaf in zip(record_ids, leaves)
    }
    assert len(assignments) == len(set(map(tuple, vectors.values())))
    assert sum(distances) <= 1.1 * converged_kmeans_error(
        np.array(list(vectors.values())), k
    )


def test_quantization_selects_nearest_codewords_with_low_reconstruction_error(
    spark, filled_dir
):
    vectors = passage_vectors(filled_dir)
    rows = collect_sorted_rows(indexes.ann_vector_quantize(spark, filled_dir))
    record_ids, codes, decoded, errors = map(np.array, zip(*rows))
    assert record_ids.tolist() == sorted(vectors) and codes.shape[1] == 16
    originals = np.array([vectors[record_id] for record_id in record_ids])
    assert errors == pytest.approx(np.square(originals - decoded).sum(axis=1))
    assert errors.sum() <= 0.15 * np.square(originals).sum()
    for subspace_codes, subvectors, codewords in zip(
        codes.T, np.hsplit(originals, 16), np.hsplit(decoded, 16)
    ):
        codebook = np.unique(np.column_stack([subspace_codes, codewords]), axis=0)
        assert (
            len(codebook) == len(set(subspace_codes))
            and 0 <= subspace_codes.min() <= subspace_codes.max() < 256
        )
        min_distances = squared_distances(subvectors, codebook[:, 1:]).min(axis=1)
        assert np.square(subvectors - codewords).sum(axis=1) == pytest.approx(
            min_distances
        )
