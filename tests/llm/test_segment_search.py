"""Compare exact top-k search using segment statistics with a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from rowloom.llm.segment_search import (
    METRICS,
    search_top_k,
    segment_statistics,
    find_candidate_pairs,
)
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_sorted_rows


def vectors_table(spark, rows, element_type="bigint"):
    return table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def brute_force(vectors, query_ids, k, metric):
    for query_id in query_ids:
        is_distance_metric = metric == "squared_distance"
        scores = (
            (vectors - vectors[query_id]) ** 2
            if is_distance_metric
            else vectors * vectors[query_id]
        ).sum(1)
        ranked_ids = np.argsort(
            scores if is_distance_metric else -scores, kind="stable"
        )
        for rank, vec_id in enumerate(ranked_ids[ranked_ids != query_id][:k], 1):
            yield query_id, rank, vec_id, scores[vec_id]


@given(arrays(float, (2, 13), elements=st.integers(-99, 99)), st.integers(1, 13))
def test_segment_statistics_preserve_norms_and_lower_bound_distances(pair, n_segments):
    stats = segment_statistics(pair, n_segments)
    assert np.square(stats).sum(axis=1) == pytest.approx(np.square(pair).sum(axis=1))
    assert (
        np.square(stats[0] - stats[1]).sum()
        <= np.square(pair[0] - pair[1]).sum() + 1e-6
    )


def test_bounds_prune_most_pairs_of_smooth_vectors():
    random_walks = np.random.default_rng(0).normal(size=(500, 64)).cumsum(axis=1)
    dot_products = random_walks[:20] @ random_walks.T
    thresholds = np.broadcast_to(
        np.sort(dot_products, axis=1)[:, [-5]] - 1e-6, dot_products.shape
    )
    levels = [segment_statistics(random_walks, n_segments) for n_segments in (1, 4, 16)]
    candidate_pairs = set(
        zip(
            *find_candidate_pairs(((level[:20], level) for level in levels), thresholds)
        )
    )
    assert set(zip(*np.nonzero(dot_products >= thresholds))) <= candidate_pairs
    assert len(candidate_pairs) < 0.02 * dot_products.size


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_top_k_matches_brute_force_with_ties_and_duplicates(
    spark, either_strategy, metric, kind
):
    steps = np.random.default_rng(0).normal(size=(1200, 19))
    vectors = np.vstack(
        [steps[:600], steps[600:].cumsum(axis=1), np.tile(steps[0], (600, 1))]
    )
    vectors[40] = 0
    vectors = np.floor(vectors).astype(int) if kind == "bigint" else vectors
    corpus_df = vectors_table(spark, reversed(list(enumerate(vectors.tolist()))), kind)
    hits_df = search_top_k(
        corpus_df.filter("vec_id % 5 = 0"),
        corpus_df,
        7,
        metric=metric,
        exclude_self=True,
    )
    assert collect_sorted_rows(hits_df) == list(
        brute_force(vectors, range(0, 1800, 5), 7, metric)
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_at_int64_max(spark):
    query_df = vectors_table(spark, [(0, [2**31, 1])])
    corpus_df = vectors_table(
        spark, [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**40, 0])]
    )
    assert collect_sorted_rows(search_top_k(query_df, corpus_df, 2)) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**62 + 1),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_rows = [
        (None, [9.0]),
        (1, None),
        (2, [None, 9.0]),
        (3, [np.nan]),
        (4, [-np.inf]),
    ]
    rows = [
        *invalid_rows,
        (5, []),
        (6, [2.0]),
        *[(7, [1.0, 1.0])] * 2,
        (8, [0.5] * 50_000),
    ]
    vectors_df = add_conflicting_columns(
        vectors_table(spark, rows, "double"), "score", "query_id"
    )
    hits_df = search_top_k(
        vectors_df.filter("vec_id IS NULL OR vec_id IN (1, 2, 3, 4, 6)"), vectors_df, 20
    )
    assert collect_sorted_rows(hits_df) == [
        (6, 1, 6, 4),
        (6, 2, 7, 2),
        (6, 3, 7, 2),
        (6, 4, 8, 1),
        (6, 5, 5, 0),
    ]
    duplicate_query_hits_df = search_top_k(
        vectors_df.filter("vec_id = 7"), vectors_df, 2, exclude_self=True
    )
    assert collect_sorted_rows(duplicate_query_hits_df) == [(7, 1, 6, 2), (7, 2, 8, 1)]
    assert search_top_k(vectors_df.limit(0), vectors_df, 3).collect() == []
    assert search_top_k(vectors_df, vectors_df.limit(0), 3).collect() == []
