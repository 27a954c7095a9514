"""Tests for clustering, indexes and SVMs on vectors with outliers, duplicates or large offsets."""

import math

import numpy as np
import pytest

from rowloom.similarity.index import IndexStore, train_centers, train_layout
from rowloom.similarity.svm import train_exemplar_svms
from tests.support import collect_sorted_rows
from tests.vector_support import (
    assert_converged,
    make_clustered_vectors,
    make_corpus,
    make_queries,
)

CLOUD = make_clustered_vectors(700, 8)
QUERIES = make_clustered_vectors(10, 8, seed=1)
CORPORA = {
    "giant outliers": np.vstack(
        [CLOUD, np.float32(1e30 * make_clustered_vectors(2, 8, seed=2))]
    ),
    "large outliers": np.vstack(
        [CLOUD, np.float32(1e5 * make_clustered_vectors(3, 8, seed=2))]
    ),
    "three distinct": np.repeat(CLOUD[:3], [500, 200, 1], axis=0),
    "far from the origin": np.float32(CLOUD + 100).astype(float),
}


@pytest.fixture(params=CORPORA)
def points(request):
    return CORPORA[request.param]


def test_centers_converge(spark, points):
    leaves = train_centers(make_corpus(spark, points), len(points), 8, 100, settle=True)
    assert leaves.n_rows == min(
        math.ceil(len(points) / 100), len(np.unique(points, axis=0))
    )
    assert_converged(points, collect_sorted_rows(leaves.frame))


def test_index_recall_is_at_least_90_percent(spark, points, tmp_path):
    corpus_df = make_corpus(spark, points)
    layout = train_layout(corpus_df, 8, leaf_size=50)
    index = IndexStore(spark, str(tmp_path)).build("main", corpus_df, layout)
    hits = collect_sorted_rows(
        index.search(make_queries(spark, QUERIES)).select("query_id", "id")
    )
    scores = QUERIES @ points.T
    tenth_best_scores = np.sort(scores, axis=1)[:, -10]
    assert len(set(hits)) == 10 * len(QUERIES)
    assert (
        np.mean(
            [
                scores[query_id, vec_id] >= tenth_best_scores[query_id] - 1e-6
                for query_id, vec_id in hits
            ]
        )
        >= 0.9
    )


def test_exemplar_svm_separates_query_from_corpus(spark, points):
    models_df = train_exemplar_svms(
        make_corpus(spark, points), make_queries(spark, QUERIES), 8
    )
    for query_id, weights, bias in models_df.select(
        "query_id", "weights", "bias"
    ).collect():
        assert QUERIES[query_id] @ weights + bias > 0
        assert np.mean(points @ weights + bias < 0) >= 0.8
