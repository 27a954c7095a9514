"""Tests for the lifecycle of a persisted vector index."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowloom.plans.indexes import (
    search_vector_folder,
    measure_recall,
    read_leaf_centroids,
    write_leaf_centroids,
)
from rowloom.similarity.index import (
    IndexStore,
    SearchSettings,
    train_centers,
    train_layout,
)
from tests.support import configured, collect_sorted_rows
from tests.vector_support import (
    make_clustered_vectors,
    make_corpus,
    make_queries,
    compute_miss_rate,
)

CORPUS = make_clustered_vectors(800, 8)
QUERIES = make_clustered_vectors(12, 8, seed=1)


@pytest.fixture
def store(spark, tmp_path):
    return IndexStore(spark, str(tmp_path / "indexes"))


def build(store, corpus_df, name="main", **options):
    return store.build(
        name, corpus_df, train_layout(corpus_df, 8, leaf_size=50), **options
    )


def index_miss_rate(spark, index, settings=None, k=10):
    hits = collect_sorted_rows(index.search(make_queries(spark, QUERIES), settings))
    return compute_miss_rate(hits, dict(enumerate(QUERIES)), dict(enumerate(CORPUS)), k)


def test_reopened_index_has_high_recall_across_search_settings(
    spark, store, tmp_path, either_strategy
):
    build(store, make_corpus(spark, CORPUS), settings=SearchSettings(n_neighbors=5))
    index = IndexStore(spark, str(tmp_path / "indexes")).open("main")
    properties = {
        key: index.properties[key] for key in ("name", "width", "metric", "count")
    }
    assert properties == {"name": "main", "width": 8, "metric": "dot", "count": 800}
    assert index_miss_rate(spark, index, k=5) == 0
    assert (
        index_miss_rate(spark, index, SearchSettings(probe_percent=20, shortlist=None))
        <= 0.1
    )
    assert (
        index_miss_rate(spark, index, SearchSettings(probe_percent=100, shortlist=None))
        == 0
    )


def test_too_few_hits_trigger_extra_probes_except_in_recall_report(spark, store):
    vectors = np.vstack(
        [
            make_clustered_vectors(997, 8),
            np.float32(100 * QUERIES[0] + make_clustered_vectors(3, 8)),
        ]
    )
    corpus_df = make_corpus(spark, vectors)
    queries_df = make_queries(spark, QUERIES[:1])
    centroids = train_centers(make_corpus(spark, vectors[-4:-2]), 2, 8, 1, settle=False)
    index = store.build(
        "main", corpus_df, train_layout(corpus_df, 8, centers=centroids)
    )
    low_probe_settings = SearchSettings(probe_percent=5)
    assert sorted(size for _, size in index.leaf_sizes().collect()) == [3, 997]
    hits = collect_sorted_rows(index.search(queries_df, low_probe_settings))
    assert compute_miss_rate(hits, {0: QUERIES[0]}, dict(enumerate(vectors)), 10) == 0
    report_df = measure_recall(index, queries_df, [low_probe_settings])
    assert collect_sorted_rows(report_df.select("recall", "n_scanned")) == [(0.3, 3)]


def test_centroids_and_codebooks_are_trained_on_all_vectors(spark):
    vectors = make_clustered_vectors(9000, 8)
    layout = train_layout(make_corpus(spark, vectors), 8, leaf_size=3000)
    _, centroids, sizes = zip(
        *layout.centers.frame.select("id", "vector", "n_vectors").collect()
    )
    assert sum(sizes) == 9000 and np.array(sizes) @ centroids == pytest.approx(
        vectors.sum(axis=0)
    )
    initial_codebooks = train_layout(
        make_corpus(spark, vectors), 8, leaf_size=3000, passes=0
    ).codebooks
    codes = initial_codebooks.encode(np.float32(vectors))
    assert layout.codebooks.decode(codes).sum(axis=0) == pytest.approx(
        vectors.sum(axis=0), abs=1e-3
    )


def test_reopened_sharded_index_preserves_routing_and_recall(spark, store):
    vectors = make_clustered_vectors(4000, 8)
    corpus_df = make_corpus(spark, vectors)
    store.build(
        "main", corpus_df, train_layout(corpus_df, 8, leaf_size=5, shard_probes=2)
    )
    index = store.open("main")
    assert (index.properties["n_leaves"], index.layout.shard_probes) == (800, 2)
    hits = collect_sorted_rows(
        index.search(make_queries(spark, QUERIES), SearchSettings(probe_percent=5))
    )
    assert (
        compute_miss_rate(hits, dict(enumerate(QUERIES)), dict(enumerate(vectors)), 10)
        <= 0.1
    )


def test_build_can_reuse_stored_centroids(spark, store, tmp_path):
    corpus_df = make_corpus(spark, CORPUS)
    path = str(tmp_path / "centers")
    sizes = collect_sorted_rows(
        write_leaf_centroids(corpus_df, 8, path, 100).select("leaf_id", "n_vectors")
    )
    layout = train_layout(corpus_df, 8, centers=read_leaf_centroids(spark, path, 8))
    index = store.build("main", corpus_df, layout)
    assert (
        len(sizes) == 8
        and collect_sorted_rows(index.leaf_sizes()) == sizes
        and index_miss_rate(spark, index) == 0
    )


def test_leaf_of_duplicate_vectors_is_written_by_multiple_tasks(spark, store):
    corpus_df = make_corpus(
        spark,
        np.vstack([make_clustered_vectors(4000, 8), np.tile(QUERIES[0], (2000, 1))]),
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        index = build(store, corpus_df)
    duplicate_counts_df = (
        index.read()
        .filter("id >= 4000")
        .groupBy("leaf_id", "_metadata.file_name")
        .count()
    )
    leaf_ids, _, sizes = zip(*duplicate_counts_df.collect())
    assert len(set(leaf_ids)) == 1 and sum(sizes) == 2000 and len(sizes) > 2


def test_invalid_vectors_are_quarantined(spark, store):
    invalid_df = spark.createDataFrame(
        [(-1, None), (-2, [1.0])], "id bigint, vector array<float>"
    )
    index = build(store, make_corpus(spark, CORPUS).union(invalid_df))
    assert index.count == 800
    rejected_df = index.rejected().select("id", "reason")
    assert collect_sorted_rows(rejected_df) == [(-2, "wrong_width"), (-1, "no_vector")]
    index.upsert(make_corpus(spark, [[float("nan")] * 8]), "id", ["id"])
    assert index.count == 800
    assert collect_sorted_rows(index.rejected().select("id", "reason"))[2:] == [
        (0, "bad_component")
    ]


def test_drop_does_not_affect_other_indexes(spark, store, tmp_path):
    for name in ("live", "trial"):
        build(store, make_corpus(spark, CORPUS), name)
    assert store.drop("trial") == []
    assert store.names() == ["live"] and index_miss_rate(spark, store.open("live")) == 0
    assert not list((tmp_path / "indexes" / "trial").rglob("*.parquet"))
    for name in ("trial", "unknown"):
        with pytest.raises(LookupError):
            store.open(name)


def test_failed_build_does_not_create_index(spark, store):
    corpus_df = make_corpus(spark, CORPUS)
    error_col = F.when(F.col("id") == 700, F.raise_error("lost")).cast("int")
    failing_df = corpus_df.withColumn("note", error_col)
    with pytest.raises(Exception, match="lost"):
        store.build("main", failing_df, train_layout(corpus_df, 8))
    assert store.names() == []


def test_upsert_is_idempotent_and_preserves_centroids(spark, store):
    def make_records(vectors, first_id):
        return make_corpus(spark, vectors, first_id).withColumn(
            "key", F.col("id") % 1000
        )

    index = build(store, make_records(CORPUS, 1000))
    centroids = collect_sorted_rows(index.layout.centers.frame)
    stale_df = make_records(QUERIES, 0)
    changes_df = make_records(QUERIES, 1794)
    index.upsert(stale_df.union(changes_df), "key", ["id"])
    first_upsert_rows = collect_sorted_rows(index.read().drop("codes"))
    index.upsert(stale_df.union(changes_df), "key", ["id"])

    reopened = store.open("main")
    assert [row[0] for row in first_upsert_rows] == list(range(1000, 1806))
    assert (
        collect_sorted_rows(reopened.read().drop("codes")) == first_upsert_rows
        and reopened.count == 806
    )
    assert collect_sorted_rows(reopened.layout.centers.frame) == centroids


def test_vector_folder_search_results_persist_after_index_is_dropped(
    spark, store, tmp_path
):
    def to_json_lines(vectors):
        records = (
            {"id": str(n), "embedding": list(map(str, v))}
            for n, v in enumerate(vectors)
        )
        return "".join(f"{json.dumps(record)}\n" for record in records)

    folder = tmp_path / "vectors"
    folder.mkdir()
    # Simulate a truncated final line.
    (folder / "0.json").write_text(to_json_lines(QUERIES) + '{"id": "7", "embed')
    (folder / "1.json").write_text(to_json_lines(CORPUS))
    queries_df = make_queries(spark, QUERIES)
    output = str(tmp_path / "answers")
    hits = collect_sorted_rows(
        search_vector_folder(str(folder), queries_df, store, "once", output, width=8)
    )

    corpus = {str(n): vector for n, vector in enumerate(CORPUS)}
    assert compute_miss_rate(hits, dict(enumerate(QUERIES)), corpus, 10) == 0
    assert (
        hits[0][4] == f"https://qa.example/questions/{hits[0][2]}"
        and store.names() == []
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert collect_sorted_rows(quarantine_df.select("line_no", "reason")) == [
        (13, "bad_json")
    ]


@pytest.mark.parametrize(
    "options", [{"probe_percent": 0}, {"probe_percent": 101}, {"shortlist": 3}]
)
def test_invalid_search_settings_are_rejected(options):
    with pytest.raises(ValueError):
        SearchSettings(**options)
