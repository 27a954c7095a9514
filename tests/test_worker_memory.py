"""Tests that Python worker memory usage does not grow with the number of rows in a task.

All texts and vectors are synthetic test data.
"""

import itertools
import tracemalloc
import weakref
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowloom.inference.models import EmbeddingModel, HashingEmbedder
from rowloom.inference.pacing import Quota
from rowloom.operators.documents import chunk_documents, embed_passages
from rowloom.operators.pinned import MaterializedTable
from rowloom.plans.documents import embed_documents
from rowloom.session import BATCH_BYTES_KEY, limit_batch_bytes
from rowloom.similarity.blocks import add_up
from rowloom.similarity.clustering import fit_local_kmeans
from rowloom.similarity.exact import exact_search
from rowloom.similarity.leaves import make_leaf_scan_kernel
from rowloom.similarity.matrices import (
    to_list_array,
    to_matrix,
    to_ordered_matrix,
    vector_bytes,
)
from rowloom.similarity.quantization import Codebooks
from rowloom.similarity.scoring import DOT, SQUARED_L2, Ranking, best_matches
from rowloom.sources.vector_lines import read_vector_folder
from rowloom.streaming.documents import DOCUMENTS_SCHEMA, start_document_export
from rowloom.streaming.runner import read_parquet_stream
from tests.support import physical_plan, collect_sorted_rows

MB = 1 << 20


@pytest.fixture
def fresh(spark):
    """Return a new Spark session in which no operator has run yet."""
    return spark.newSession()


def largest_batch_bytes(df):
    """Return the size in bytes of the largest Arrow batch sent to a Python worker."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return max(
        row.size for row in df.mapInArrow(get_batch_sizes, "size bigint").collect()
    )


def test_limit_batch_bytes_preserves_configured_value(fresh):
    fresh.conf.set(BATCH_BYTES_KEY, 32 * MB)
    limit_batch_bytes(fresh)
    assert fresh.conf.get(BATCH_BYTES_KEY) == str(32 * MB)


def retention_tracking_model():
    """Build a model that embeds each text as [earlier vectors still in memory, request size]."""

    def connect():
        live_vectors = weakref.WeakValueDictionary()
        vector_ids = itertools.count()

        def embed(texts):
            vectors = [
                np.array([len(live_vectors), len(texts)], np.float32) for _ in texts
            ]
            for vector in vectors:
                live_vectors[next(vector_ids)] = vector
            return vectors

        return embed

    return EmbeddingModel(connect, 2)


def test_embed_passages_emits_vectors_incrementally(fresh):
    html = F.concat(F.lit("<p>"), F.repeat(F.lit("word "), 150), F.col("id"))
    pages = fresh.range(8000, numPartitions=1).withColumn("html", html)
    vectors = embed_passages(pages, model=retention_tracking_model()).select("vector")
    retained_counts, request_sizes = np.array(
        [vector for (vector,) in collect_sorted_rows(vectors)]
    ).T
    assert (
        len(retained_counts) == 16_000
        and retained_counts.max() < 2000
        and request_sizes.max() == 16
    )
    assert largest_batch_bytes(pages) < 5 * MB
    assert physical_plan(vectors).count("ArrowEvalPython") == 1


def measure_peak_memory(func):
    """Return the result of ``func()`` and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sum_by_key_uses_about_one_row_of_memory_per_key():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(2000, 768))
    keys = [rng.integers(10 * n, 10 * n + 30, len(values)) for n in range(6)]
    batches = [
        pa.record_batch({"id": ids, "sums": to_list_array(values)}) for ids in keys
    ]
    (summed,), peak = measure_peak_memory(lambda: list(add_up(batches)))
    expected = np.zeros((80, 768))
    for ids in keys:
        np.add.at(expected, ids, values)
    assert np.array_equal(to_matrix(summed.sort_by("id")["sums"]), expected)
    assert peak < 8 * MB


@pytest.mark.parametrize("metric", [DOT, SQUARED_L2])
def test_float32_decoding_halves_memory_and_preserves_scores(metric):
    rng = np.random.default_rng(0)
    codebooks = Codebooks(
        tuple(rng.normal(size=(8, 256, 4)).astype(np.float32).astype(float))
    )
    codes = rng.integers(256, size=(40, 8), dtype=np.uint8).repeat(30, axis=0)
    queries = rng.normal(size=(9, 32))
    ranking = Ranking(5, metric, 12)
    decoded32 = codebooks.decode(codes, np.float32)
    decoded64 = codebooks.decode(codes)
    assert 2 * decoded32.nbytes == decoded64.nbytes
    assert np.array_equal(
        *(best_matches(queries, rows, ranking) for rows in (decoded32, decoded64))
    )


def test_chunk_documents_limits_batch_bytes_for_long_documents(fresh):
    text = F.concat(F.repeat(F.lit("word "), 1950), F.col("id"))
    documents = fresh.range(2000, numPartitions=1).withColumn("text", text)
    assert chunk_documents(documents).count() == 2000 * 20
    assert largest_batch_bytes(documents) < 5 * MB


def test_local_kmeans_uses_one_working_copy_of_points():
    points = np.random.default_rng(0).normal(size=(8000, 768)).astype(np.float32)
    weights = np.arange(1.0, len(points) + 1)
    centers, peak = measure_peak_memory(
        lambda: fit_local_kmeans(points, weights, 16, steps=2)
    )
    assert peak < 1.5 * points.nbytes
    assert np.array_equal(
        centers, fit_local_kmeans(points.astype(float), weights, 16, steps=2)
    )


def test_to_ordered_matrix_reorders_chunked_array_and_preserves_dtype():
    rows = np.arange(20, dtype=np.float32).reshape(5, 4)
    order = np.array([3, 0, 4, 2, 1])
    column = to_list_array(rows)
    matrix = to_ordered_matrix(
        pa.chunked_array([column[:2], column[2:2], column[2:]]), order
    )
    assert matrix.dtype == np.float32 and np.array_equal(matrix, rows[order])


@pytest.mark.parametrize(("n_tokens", "digits"), [(1500, 8), (100, 1000)])
def test_hashing_embedder_memory_is_bounded_with_many_distinct_tokens(n_tokens, digits):
    texts = [
        " ".join(f"{n}-{m:0{digits}}" for m in range(n_tokens)) for n in range(100)
    ]
    embed = HashingEmbedder(16)
    vectors, peak = measure_peak_memory(lambda: embed(texts + texts[:1]))
    assert peak < 5 * MB
    assert np.array_equal(vectors[0], vectors[-1])


def test_rate_limited_embedding_emits_vectors_incrementally(fresh, tmp_path):
    documents = fresh.range(6000).withColumn("text", F.col("id").cast("string"))
    quota = Quota(per_second=100_000, in_flight=1, max_tasks=1)
    stored = embed_documents(
        documents, f"{tmp_path}/out", model=retention_tracking_model(), quota=quota
    )
    retained_counts, request_sizes = np.array(
        [vector for (vector,) in collect_sorted_rows(stored.select("vector"))]
    ).T
    assert (
        len(retained_counts) == 6000
        and retained_counts.max() < 2000
        and set(request_sizes) == {5}
    )


def test_leaf_scan_memory_does_not_grow_with_probe_count():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-99, 99, size=(40_000, 32)).astype(np.float32)
    ids = np.arange(len(vectors), dtype=np.int32)
    members = pa.record_batch(
        {"id": ids, "vector": to_list_array(vectors), "leaf_id": ids % 7}
    )[:210]
    probed_leaves = np.argsort(rng.random((len(ids), 8)))[:, :3].astype(np.int32)
    columns = {
        "query_id": ids,
        "vector": to_list_array(vectors),
        "leaves": to_list_array(probed_leaves),
    }
    probes = pa.record_batch(columns)
    scan = make_leaf_scan_kernel(Ranking(3))
    _, subset_peak = measure_peak_memory(
        lambda: sum(map(len, scan(members, probes[:10_000])))
    )
    _, full_peak = measure_peak_memory(lambda: sum(map(len, scan(members, probes))))
    assert full_peak < 1.5 * subset_peak

    is_candidate = (probed_leaves[:, :, None] == ids[:210] % 7).any(axis=1)
    scores = np.where(is_candidate, vectors @ vectors[:210].T, -np.inf)
    top_k_ids = np.argsort(-scores, kind="stable")[:, :3]
    hits = pa.Table.from_batches(scan(members, probes))
    assert np.array_equal(hits["query_id"], ids.repeat(3))
    assert np.array_equal(hits["id"], top_k_ids.ravel())
    assert np.array_equal(
        hits["score"], np.take_along_axis(scores, top_k_ids, 1).ravel()
    )


def test_exact_search_limits_batch_bytes_for_high_dimensional_vectors(fresh):
    vector = F.array_repeat(F.col("id").cast("double"), 768)
    corpus = fresh.range(3000, numPartitions=1).withColumn("vector", vector)
    queries = MaterializedTable(
        corpus.filter("id = 2000").toDF("query_id", "vector"), vector_bytes(768)
    )
    hits = (
        exact_search(corpus, queries, Ranking(3, SQUARED_L2)).orderBy("rank").collect()
    )
    assert [(hit.id, hit.score) for hit in hits] == [
        (2000, 0),
        (1999, 768),
        (2001, 768),
    ]
    assert largest_batch_bytes(corpus) < 5 * MB


def test_l2_search_avoids_full_copy_of_vectors():
    vectors = np.random.default_rng(0).normal(size=(4000, 768))
    for queries, candidates in ((vectors[:20], vectors), (vectors, vectors[:20])):
        search = partial(best_matches, queries, candidates, Ranking(1, SQUARED_L2))
        (_, nearest, distances), peak = measure_peak_memory(search)
        assert peak < vectors.nbytes
        assert np.array_equal(nearest[:20], range(20)) and not distances[:20].any()


@pytest.mark.parametrize(("n_words", "most_held"), [(1, 600), (10_000, 100)])
def test_streaming_export_embeds_large_input_incrementally(
    fresh, tmp_path, n_words, most_held
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/vectors"
    text = F.repeat(F.lit("word "), n_words).alias("text")
    fresh.range(1500, numPartitions=1).toDF("doc_id").select("*", text).write.parquet(
        input_dir
    )
    documents = read_parquet_stream(fresh, input_dir, DOCUMENTS_SCHEMA)
    start_document_export(
        documents, output_dir, model=retention_tracking_model()
    ).awaitTermination()
    exported = read_vector_folder(fresh, output_dir).collect()
    assert sorted(int(row.id) for row in exported) == list(range(1500))
    assert max(row.embedding[0] for row in exported) < most_held
