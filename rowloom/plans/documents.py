"""Chunking, batching and embedding a table of ``(doc_id, source, text)`` documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.numeric import ceil_div
from rowloom.inference.embedding import TEXTS_PER_REQUEST, embed_texts
from rowloom.inference.models import HASHING_MODEL, LIMITED_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.inference.requests import FixedRequests
from rowloom.operators.batching import SLICE, assign_batches
from rowloom.operators.documents import PASSAGES_PER_REQUEST, chunk_documents
from rowloom.sources.files import SharedPath
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import load_table, replace_parquet


class EmbeddingRun:
    """A document embedding run that writes to a new ``output_dir`` and can retry failures once.

    Results are partitioned by attempt and status, so a retry reads only the failed rows and
    appends its results as new files without rewriting existing vectors.
    """

    _SCHEMA = (
        "doc_id bigint, request_no bigint, embedding array<float>, error string, text string, "
        "attempts int, status string"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: EmbeddingModel = HASHING_MODEL,
        quota: Quota | None = None,
    ):
        self._spark = spark
        self._folder = output_dir
        self._model = model
        self._quota = quota

    def embed(
        self, documents: DataFrame, request_size: int = TEXTS_PER_REQUEST
    ) -> None:
        """Embed consecutive documents in batches. A failed request affects only its own rows."""
        texts = documents.select("doc_id", "text")
        batched = assign_batches(texts, "doc_id", request_size, name="request_no")
        self._attempt(1, batched, "request_no")

    def retry_failed(self) -> None:
        """Retry each failed document in its own request to isolate the bad records."""
        self._attempt(
            2, self._failures(1).select("doc_id", "request_no", "text"), "doc_id"
        )

    def read(self) -> DataFrame:
        """Return the result of the latest attempt for each document."""
        results = self._stored()
        retried = results.filter(F.col("attempts") == 2)
        pending_retry = self._failures(1).join(
            retried.select("doc_id"), "doc_id", "left_anti"
        )
        completed = results.filter(
            (F.col("attempts") == 2) | (F.col("status") != "failed")
        )
        return completed.unionByName(pending_retry).drop("text")

    def quarantined(self) -> DataFrame:
        """Return the documents that failed both attempts, with their text and the model error."""
        return self._failures(2).select("doc_id", "text", "error")

    def _attempt(self, attempt: int, texts: DataFrame, request_key: str) -> None:
        # Each request's rows are already co-located, so only rate limiting requires a repartition.
        batching = FixedRequests(
            request_key, order="doc_id", arranged=self._quota is None
        )
        embedded = embed_texts(
            texts, model=self._model, requests=batching, quota=self._quota
        )
        results = embedded.select(
            "doc_id",
            "request_no",
            F.col("vector").alias("embedding"),
            "error",
            F.when(F.col("status") == "failed", F.col("text")).alias("text"),
            "status",
        )
        attempt_path = f"{self._folder}/attempts={attempt}"
        if any(
            name.startswith("status=")
            for name in SharedPath(self._spark, attempt_path).children()
        ):
            raise FileExistsError(
                f"{attempt_path} already holds the results of this attempt"
            )
        results.write.mode("append").partitionBy("status").parquet(attempt_path)

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(self._folder)

    def _failures(self, attempt: int) -> DataFrame:
        return self._stored().filter(
            (F.col("attempts") == attempt) & (F.col("status") == "failed")
        )


def embed_documents(
    documents: DataFrame,
    output_path: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    request_size: int = TEXTS_PER_REQUEST,
    quota: Quota | None = Quota(per_second=1),
) -> DataFrame:
    """Embed each ``text`` unchunked and persist the results so reads do not call the model."""
    embedded = embed_texts(documents, model=model, requests=request_size, quota=quota)
    return replace_parquet(embedded, output_path)


def batch_requests(
    documents: DataFrame, request_size: int = PASSAGES_PER_REQUEST
) -> DataFrame:
    """Group each source's texts, in order, into requests of at most ``request_size`` texts."""
    texts = documents.filter(F.col("text").isNotNull())
    batched = assign_batches(texts, "doc_id", request_size, group=["source"])
    members = F.sort_array(F.collect_list(F.struct("doc_id", "text"))).alias("members")
    return (
        batched.groupBy("source", SLICE, "batch_no")
        .agg(members)
        .withColumns(
            {"doc_ids": F.col("members.doc_id"), "texts": F.col("members.text")}
        )
        .drop(SLICE, "members")
    )


def estimate_embedding_workload(
    documents: DataFrame,
    chunk_size: int = 500,
    request_size: int = TEXTS_PER_REQUEST,
    requests_per_minute: int = 60,
) -> DataFrame:
    """Estimate the file count, request count and minimum runtime to embed each source."""
    n_texts = F.count("text")
    n_requests = ceil_div(n_texts, request_size)
    return documents.groupBy("source").agg(
        n_texts.alias("n_texts"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("total_chars"),
        ceil_div(n_texts, chunk_size).alias("n_chunks"),
        n_requests.alias("n_requests"),
        ceil_div(n_requests, requests_per_minute).alias("min_minutes"),
    )


def document_vector_table_build(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HASHING_MODEL
) -> DataFrame:
    """Build a searchable table of every document's source, text and vector."""
    documents = load_table(spark, data_dir, "documents", spread=True)
    embedded = embed_documents(
        documents.select("doc_id", "source", "text"),
        scratch_path(spark, "document-vectors"),
        model=model,
        request_size=PASSAGES_PER_REQUEST,
        quota=None,
    )
    return embedded.select("doc_id", "source", "text", "vector")


def embed_rate_limited(
    spark: SparkSession,
    data_dir: str,
    model: EmbeddingModel = HASHING_MODEL,
    requests_per_second: float = 1000,
) -> DataFrame:
    """Embed all documents under a cluster-wide rate limit, recording each request's start time."""
    embedded = embed_documents(
        load_table(spark, data_dir, "documents").select("doc_id", "text"),
        scratch_path(spark, "paced-vectors"),
        model=model,
        quota=Quota(requests_per_second),
    )
    return embedded.select(
        "doc_id", F.col("vector").alias("embedding"), "request_id", "started_us"
    )


def embed_failure_isolation(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = LIMITED_MODEL
) -> DataFrame:
    """Embed all documents in batches of five and report which requests the model rejected."""
    run = EmbeddingRun(spark, scratch_path(spark, "embedding-run"), model)
    run.embed(load_table(spark, data_dir, "documents"))
    return run.read().select("doc_id", "request_no", "status", "embedding", "error")


def embed_retry_failed(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = LIMITED_MODEL
) -> DataFrame:
    """Embed all documents, then retry to recover the valid texts from failed requests."""
    run = EmbeddingRun(spark, scratch_path(spark, "embedding-run"), model)
    run.embed(load_table(spark, data_dir, "documents"))
    run.retry_failed()
    return run.read().select("doc_id", "request_no", "attempts", "status", "embedding")


def document_chunks_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into chunks of at most 500 characters that overlap by up to 50."""
    documents = load_table(spark, data_dir, "documents", spread=True)
    return chunk_documents(documents.select("doc_id", "text"), size=500, overlap=50)


def document_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each source's documents into requests of up to 16 texts."""
    return batch_requests(load_table(spark, data_dir, "documents"))


def embedding_quota_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's embedding workload at one request per second."""
    return estimate_embedding_workload(load_table(spark, data_dir, "documents"))
