"""Tests for exact search with broadcast and tiled queries."""

import logging

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from rowloom.operators.pinned import MaterializedTable
from rowloom.session import BROADCAST_BUDGET_KEY
from rowloom.similarity.exact import (
    prepare_queries,
    exact_search,
    fetch_payload,
    range_search,
    compute_score_statistics,
)
from rowloom.similarity.scoring import (
    DOT,
    SQUARED_L2,
    TopKCollector,
    Ranking,
    best_matches,
    round_scores,
)
from rowloom.similarity.svm import SvmTrainingConfig, svm_search, train_exemplar_svms
from tests.support import configured, physical_plan, collect_sorted_rows
from tests.vector_support import (
    make_clustered_vectors,
    make_corpus,
    make_queries,
    squared_distances,
)

CORPUS = np.vstack(
    [
        make_clustered_vectors(200, 8),
        np.tile(make_clustered_vectors(1, 8, seed=5), (100, 1)),
    ]
)
QUERIES = np.vstack([make_clustered_vectors(120, 8, seed=1), CORPUS[-1], np.zeros(8)])


def brute_force(queries, corpus, ranking):
    scores = (
        queries @ corpus.T
        if ranking.metric == DOT
        else squared_distances(queries, corpus)
    )
    scores = round_scores(scores, 6)
    order = np.argsort(
        -scores if ranking.metric == DOT else scores, axis=1, kind="stable"
    )
    return [
        (query, rank, key, scores[query, key])
        for query, keys in enumerate(order[:, : ranking.k])
        for rank, key in enumerate(keys)
    ]


def test_large_norm_vector_ranks_first_by_dot_product_and_last_by_distance(spark):
    corpus = make_corpus(spark, [(1, 0), (3, 0), (0, 1), (1, 0)], first_id=1)
    queries = make_queries(spark, [(1, 0)])
    by_dot, by_distance = (
        [
            hit[2:]
            for hit in collect_sorted_rows(
                exact_search(corpus, queries, Ranking(9, metric))
            )
        ]
        for metric in (DOT, SQUARED_L2)
    )
    assert by_dot == [(2, 3), (1, 1), (4, 1), (3, 0)]
    assert by_distance == [(1, 0), (4, 0), (3, 2), (2, 4)]


@pytest.mark.parametrize("metric", [DOT, SQUARED_L2])
def test_exact_search_matches_brute_force(spark, either_strategy, metric):
    hits = exact_search(
        make_corpus(spark, CORPUS), make_queries(spark, QUERIES), Ranking(7, metric)
    )
    assert collect_sorted_rows(hits) == brute_force(QUERIES, CORPUS, Ranking(7, metric))


def test_range_search_returns_all_pairs_above_threshold(spark, either_strategy):
    all_hits = brute_force(QUERIES, CORPUS, Ranking(len(CORPUS)))
    expected = sorted(
        (query, key, score) for query, _, key, score in all_hits if score > 0.7
    )
    pairs = range_search(make_corpus(spark, CORPUS), make_queries(spark, QUERIES), 0.7)
    assert collect_sorted_rows(pairs) == expected


def test_score_statistics_are_numerically_stable_with_large_mean(
    spark, either_strategy
):
    corpus = np.column_stack([CORPUS, np.full(len(CORPUS), 1e4)])
    queries = np.column_stack([QUERIES, np.full(len(QUERIES), 1e4)])
    scores = queries @ corpus.T
    statistics = compute_score_statistics(
        make_corpus(spark, corpus), make_queries(spark, queries)
    )
    actual = np.array(collect_sorted_rows(statistics))
    expected = [
        scores.mean(axis=1),
        scores.std(axis=1),
        scores.min(axis=1),
        scores.max(axis=1),
    ]
    assert set(actual[:, 1]) == {len(corpus)}
    assert actual[:, 2:] == pytest.approx(np.column_stack(expected), rel=1e-7)


def test_fetch_payload_joins_payload_to_each_hit(spark, either_strategy):
    corpus = make_corpus(spark, CORPUS)
    hits = exact_search(corpus, make_queries(spark, QUERIES[:3]), Ranking(2))
    payloads = corpus.select("id", (F.col("id") * 2).alias("twice"))
    joined_df = fetch_payload(hits, payloads, "id", max_hits=6)
    assert collect_sorted_rows(joined_df) == [
        (*hit, 2 * hit[2]) for hit in collect_sorted_rows(hits)
    ]


def test_svm_separates_query_from_many_near_duplicates(spark, either_strategy):
    query = CORPUS[-1] + 0.03 * make_clustered_vectors(1, 8, seed=8)[0]
    hit = svm_search(
        make_corpus(spark, CORPUS), make_queries(spark, [query]), 1, 8
    ).first()
    assert query @ hit.weights + hit.bias > 0
    assert np.mean(CORPUS @ hit.weights + hit.bias < 0) >= 0.8


def test_svm_balances_class_weights_with_mixed_vector_norms(spark, quarantined):
    directions = np.random.default_rng(0).normal(size=(1012, 64))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    norms = np.repeat([1, 100, 1, 0], [550, 450, 11, 1])[:, None]
    records, queries = np.split(np.float32(directions * norms).astype(float), [1000])
    corpus_df = make_corpus(spark, records)
    queries_df = make_queries(spark, queries)
    sample_weights = np.minimum(1, 4**2 * 2 / (1 + norms[:1000, 0] ** 2))
    for model in train_exemplar_svms(corpus_df, queries_df, 64).collect():
        negative_class_slack = np.average(
            np.maximum(1 + records @ model.weights + model.bias, 0),
            weights=sample_weights,
        )
        assert 1 - queries[
            model.query_id
        ] @ model.weights - model.bias == pytest.approx(negative_class_slack, abs=0.01)

    inseparable_queries = set()
    for hit in svm_search(corpus_df, queries_df, 1, 64).collect():
        query = queries[hit.query_id]
        margins = records @ hit.weights + hit.bias
        assert query @ hit.weights + hit.bias > max(0, margins.mean())
        if np.mean(margins < 0) < 0.8:
            assert (
                np.mean((records - query) @ (query - records.mean(axis=0)) >= 0) > 0.2
            )
            inseparable_queries.add((hit.query_id,))
    assert (
        set(collect_sorted_rows(quarantined("inseparable-queries").select("query_id")))
        == inseparable_queries
    )


def test_unconverged_svm_falls_back_to_strongly_regularized_model(spark):
    records, query = CORPUS[:200], 2 * QUERIES[0]
    config = SvmTrainingConfig(max_passes=0)
    hit = svm_search(
        make_corpus(spark, records), make_queries(spark, [query]), 1, 8, config
    ).first()
    ratios = hit.weights / (query - records.mean(axis=0))
    assert (
        ratios == pytest.approx([ratios[0]] * 8)
        and 0 < query @ hit.weights + hit.bias <= 1
    )
    assert all(-1 <= margin < 0 for margin in records @ hit.weights + hit.bias)


def test_search_with_few_queries_shuffles_only_hits(spark):
    hits = exact_search(
        make_corpus(spark, CORPUS), make_queries(spark, QUERIES), Ranking(3)
    )
    plan = physical_plan(hits)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "MapInArrow"
    )


def test_table_is_held_in_memory_only_within_broadcast_budget(spark):
    with configured(spark, {BROADCAST_BUDGET_KEY: 800}):
        within_budget, over_budget = (
            MaterializedTable(spark.range(n), row_bytes=8) for n in (100, 101)
        )
    assert (within_budget.is_small, within_budget.n_rows) == (True, 100)
    assert (over_budget.is_small, over_budget.n_rows) == (False, 101)


def test_rows_larger_than_estimated_are_not_held_in_memory(spark):
    with configured(spark, {BROADCAST_BUDGET_KEY: 800}):
        table = MaterializedTable(
            spark.range(3).withColumn("text", F.lit("x" * 400)), row_bytes=8
        )
    assert (table.is_small, table.n_rows) == (False, 3)


def test_all_invalid_queries_are_logged_and_quarantined(spark, caplog, quarantined):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0]),
        (3, [1.0, float("nan")]),
        *((n, None) for n in range(4, 50)),
    ]
    with caplog.at_level(logging.WARNING):
        queries = prepare_queries(
            spark.createDataFrame(rows, "query_id int, v array<float>"), "v", 2
        )
    assert queries.n_rows == 1 and "48 unsearchable queries" in caplog.text
    reasons = ["wrong_width", "bad_component", *["no_vector"] * 46]
    assert collect_sorted_rows(quarantined("unsearchable-queries")) == list(
        enumerate(reasons, 2)
    )


@settings(deadline=None)
@given(
    corpus=arrays(
        float, (23, 2), elements=st.sampled_from([-1, 0, 0.5, 0.5000001, 0.500002, 1])
    ),
    ranking=st.builds(
        Ranking, st.integers(1, 25), st.sampled_from([DOT, SQUARED_L2]), st.just(6)
    ),
    n_parts=st.integers(1, 5),
)
def test_top_k_is_independent_of_candidate_partitioning(corpus, ranking, n_parts):
    queries = np.array([[1.0, 0.0], [0.0, 0.0], [-1.0, 2.0]])
    collector = TopKCollector(queries, corpus, ranking)
    for partition in reversed(range(n_parts)):
        collector.compare(
            np.arange(len(queries)), np.arange(partition, len(corpus), n_parts)
        )
    ranked = brute_force(queries, corpus, ranking)
    expected = [(query, key, score) for query, _, key, score in ranked]
    assert list(zip(*collector.result())) == expected


@pytest.mark.parametrize("metric", [DOT, SQUARED_L2])
@pytest.mark.parametrize(
    "scale, offset", [(1, 0), (1e-4, 1), (1, 1e4), (1e30, 0), (1e-30, 0)]
)
def test_float32_prefilter_drops_no_matches(metric, scale, offset):
    queries, corpus = (
        scale * make_clustered_vectors(n, 8, seed=n) + offset for n in (30, 900)
    )
    query_indices, corpus_indices, _ = best_matches(queries, corpus, Ranking(5, metric))
    expected = brute_force(queries, corpus, Ranking(5, metric))
    assert list(zip(query_indices, corpus_indices)) == [
        (query, key) for query, _, key, _ in expected
    ]
