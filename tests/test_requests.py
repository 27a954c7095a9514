"""Tests for batching, rate limiting and failure isolation of model requests."""

import logging
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowloom.inference.embedding import embed_texts
from rowloom.inference.models import ChatModel, EmbeddingModel, hashing_model
from rowloom.inference.pacing import RateLimiter, Quota
from rowloom.inference.requests import FixedRequests
from rowloom.plans.chat import (
    aggregate_daily_usage,
    extract_logged_replies,
    run_chat_batch,
)
from rowloom.plans.documents import EmbeddingRun, embed_rate_limited
from rowloom.plans.documents_sql import DOCUMENT_VECTOR_TABLE_BUILD
from tests.support import (
    assert_matches_sql,
    configured,
    physical_plan,
    collect_sorted_rows,
)


def numbered_texts(spark, n, n_partitions=3):
    return spark.range(n, numPartitions=n_partitions).withColumn(
        "text", F.col("id").cast("string")
    )


def largest_burst(start_times, per_second):
    """Return the maximum number of requests in excess of the rate limit in any time window."""
    excess = (
        np.arange(len(start_times))
        - (np.sort(start_times) - min(start_times)) * per_second
    )
    return (excess - np.minimum.accumulate(excess)).max() + 1


def test_key_based_requests_are_not_split_across_arrow_batches(spark):
    model = EmbeddingModel(
        lambda: lambda texts: [[int(texts[0]), len(texts)]] * len(texts), 2
    )
    texts = numbered_texts(spark, 123).withColumn("request", F.expr("id div 5"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        embedded = embed_texts(
            texts, model=model, requests=FixedRequests("request", "id")
        )
        actual = collect_sorted_rows(embedded.select("id", "vector"))
    assert actual == [(n, [n // 5 * 5, 5 if n < 120 else 3]) for n in range(123)]


@pytest.mark.parametrize(
    "faulty, message",
    [
        (lambda texts: 1 / 0, "ZeroDivisionError"),
        (lambda texts: [[1.0]], "1 results for 5 inputs"),
        (lambda texts: None, "TypeError"),
        (lambda texts: [[1.0, 2.0]] * 5, "model of width 1"),
        (lambda texts: [[float("nan")]] * 5, "not finite"),
    ],
)
def test_invalid_response_fails_only_its_own_request(spark, faulty, message):
    def embed(texts):
        return faulty(texts) if "7" in texts else [[float(text)] for text in texts]

    embedded = embed_texts(
        numbered_texts(spark, 12, 1), model=EmbeddingModel(lambda: embed, 1)
    )
    results = collect_sorted_rows(embedded.select("id", "status", "vector", "error"))
    for row_id, status, vector, error in results:
        if 5 <= row_id < 10:
            assert (status, vector) == ("failed", None) and message in error
        else:
            assert (status, vector, error) == ("ok", [row_id], None)


def test_rate_limiter_does_not_burst_after_stall():
    now, start_times = [0.0], []
    limiter = RateLimiter(
        1.0, clock=lambda: now[-1], sleep=lambda seconds: now.append(now[-1] + seconds)
    )
    for delay in (0, 0, 0.5, 0, 10, 0, 0, 0):
        now.append(now[-1] + delay)
        limiter.wait()
        start_times.append(now[-1])
    assert start_times == [1, 2, 3, 4, 14, 14, 15, 16]


def test_slow_requests_run_concurrently_within_quota(spark):
    def embed(texts):
        time.sleep(0.5)
        return [[1.0]] * len(texts)

    quota = Quota(per_second=40, max_tasks=2)
    model = EmbeddingModel(lambda: embed, 1)
    embedded = embed_texts(
        numbered_texts(spark, 60), model=model, requests=1, quota=quota
    )
    start_times = np.array([row.started_us for row in embedded.collect()]) / 1e6
    assert largest_burst(start_times, 40) <= 4
    assert np.ptp(start_times) < 60 * 0.5 / 2 / 3


@pytest.mark.parametrize("requests", [5, FixedRequests("request", "id")])
def test_long_job_runs_in_materialized_waves(spark, caplog, requests):
    model = EmbeddingModel(lambda: lambda texts: [[int(text)] for text in texts], 1)
    texts = numbered_texts(spark, 150).withColumn("request", F.expr("id div 5"))
    quota = Quota(per_second=100, max_tasks=2, wave_seconds=0.11)
    with caplog.at_level(logging.INFO, "rowloom"):
        embedded = embed_texts(texts, model=model, requests=requests, quota=quota)

    assert "wave 3 of 3" in caplog.text and "MapInArrow" not in physical_plan(embedded)
    assert collect_sorted_rows(embedded.select("id", "vector")) == [
        (n, [n]) for n in range(150)
    ]
    request_starts = collect_sorted_rows(
        embedded.select("request_id", "started_us").distinct()
    )
    assert len(dict(request_starts)) == len(request_starts) and (
        requests == 5 or len(request_starts) == 30
    )
    assert (
        largest_burst(np.array([start for _, start in request_starts]) / 1e6, 100) <= 4
    )


def test_rate_limited_embedding_respects_quota_and_matches_sql(spark, filled_dir):
    embedded = embed_rate_limited(spark, filled_dir)
    vectors_sql = (
        f"SELECT doc_id, vector AS embedding FROM ({DOCUMENT_VECTOR_TABLE_BUILD})"
    )
    assert_matches_sql(embedded.select("doc_id", "embedding"), vectors_sql, filled_dir)
    sent_df = embedded.dropna(subset=["request_id", "started_us"])
    non_null_text_sql = "SELECT doc_id FROM documents WHERE text NOTNULL"
    assert_matches_sql(sent_df.select("doc_id"), non_null_text_sql, filled_dir)
    request_sizes = Counter(
        collect_sorted_rows(sent_df.select("request_id", "started_us"))
    )
    assert max(request_sizes.values()) == 5 and len(dict(request_sizes.keys())) == len(
        request_sizes
    )
    assert (
        largest_burst(np.array([start for _, start in request_sizes]) / 1e6, 1000) <= 50
    )


def test_retry_quarantines_only_rows_that_fail_individually(spark, tmp_path):
    texts = ["a", "b", "far too long", None, " ", "c"]
    documents = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    run = EmbeddingRun(spark, str(tmp_path), hashing_model(4, max_chars=3))
    run.embed(documents)
    initial_files = set(tmp_path.rglob("*.parquet"))
    run.retry_failed()

    actual = [
        row[1:]
        for row in collect_sorted_rows(
            run.read().select("doc_id", "attempts", "status")
        )
    ]
    assert actual == [
        (2, "ok"),
        (2, "ok"),
        (2, "failed"),
        (2, "failed"),
        (2, "empty"),
        (1, "ok"),
    ]
    assert collect_sorted_rows(run.quarantined().drop("error")) == [
        (2, "far too long"),
        (3, None),
    ]
    assert initial_files < set(tmp_path.rglob("*.parquet"))
    with pytest.raises(FileExistsError):
        run.embed(documents)


def test_custom_chat_model_receives_engine_and_can_return_mapping(spark, tmp_path):
    def chat(engine, messages):
        if engine == "busy":
            return {"error": {"code": "429"}}
        return {
            "choices": [
                {"message": {"content": f"{engine} heard {messages[0]['content']}"}}
            ]
        }

    # These chat messages are synthetic test data.
    rows = [
        (1, "small", [("user", "hi")]),
        (2, "busy", [("user", "hi")]),
        (3, "small", []),
    ]
    schema = "call_id bigint, engine string, messages array<struct<role: string, content: string>>"
    calls = spark.createDataFrame(rows * 2, schema)
    replies = run_chat_batch(calls, str(tmp_path), model=ChatModel(lambda: chat))
    actual = collect_sorted_rows(replies.select("call_id", "status", "reply"))
    assert actual == [
        (1, "ok", "small heard hi"),
        (2, "failed", None),
        (3, "invalid", None),
    ]


def test_parses_response_with_duplicate_json_keys(spark):
    # This response is synthetic test data.
    json_fields = '"id":"a","id":"b","choices":[{"message":{"content":"hi"}}]'
    json_fields += ',"usage":{"prompt_tokens":3}'
    calls = spark.sql(
        "SELECT 1L call_id, TIMESTAMP_NTZ '2024-01-01' sent_at, 'e' engine, :text response",
        args={"text": f"{{{json_fields}}}"},
    )
    assert collect_sorted_rows(
        extract_logged_replies(calls).select("status", "reply")
    ) == [("ok", "hi")]
    assert aggregate_daily_usage(calls).first().prompt_tokens == 3
