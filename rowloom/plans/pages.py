"""Web page pipelines: download, text and element extraction, passage embedding and retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.times import time_literal
from rowloom.inference.embedding import embed_texts, resolve_model_dimension, successful
from rowloom.inference.models import HASHING_MODEL, PRECISE_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.operators.documents import (
    embed_passages,
    get_latest_fetches,
    pages_to_documents,
    pages_with_title,
)
from rowloom.operators.elements import LINK_TEXT, find_elements
from rowloom.operators.pinned import MaterializedTable
from rowloom.plans.search_texts import embed_searches
from rowloom.plans.vectors import CUTOVER
from rowloom.similarity.exact import exact_search, fetch_payload
from rowloom.similarity.scoring import SQUARED_L2, Ranking
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import literal_table, load_table, replace_parquet
from rowloom.sources.vector_store import VectorStore, VectorTable
from rowloom.sources.web import (
    DownloadPolicy,
    Transport,
    download_pages,
    make_replay_transport,
)

# Seed record that defines the schema and vector dimension of a new passage table.
SEED_ID = "1"
SEED_TEXT = "Hello World"

_PASSAGE_KEY = ("fetch_id", "chunk_no")


def run_page_download(
    urls: DataFrame,
    output_path: str,
    transport: Transport,
    policy: DownloadPolicy = DownloadPolicy(),
) -> DataFrame:
    """Download each URL and write its page or error in the schema ``retrieve_passages`` expects.

    A ``fetch_id`` column is generated if the input has none.
    """
    pages = download_pages(
        urls.select("url", *{"fetch_id"} & set(urls.columns)), transport, policy
    )
    if "fetch_id" not in urls.columns:
        pages = pages.withColumn("fetch_id", F.monotonically_increasing_id())
    metadata_columns = "final_url", "status", "n_requests"
    output = pages.select(
        "fetch_id", "url", "fetched_at", "html", "error", *metadata_columns
    )
    return replace_parquet(output, output_path)


def _to_vector_records(embedded: DataFrame, *keys: str) -> DataFrame:
    """Select the vector table columns, using a request's ``error`` as the quarantine ``reason``."""
    return embedded.select(
        *keys, "url", "text", "vector", F.col("error").alias("reason")
    )


def create_page_table(
    store: VectorStore,
    name: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
) -> VectorTable:
    """Create or replace a passage table with the model's dimension and only the seed record."""
    model = resolve_model_dimension(store.spark, model, quota)
    seed = literal_table(store.spark, {"id": [SEED_ID], "text": [SEED_TEXT]})
    seed = embed_texts(
        seed.withColumn("url", F.lit(None).cast("string")), model=model, quota=quota
    )
    return store.create(name, _to_vector_records(seed, "id"), model.width)


def _append_pages(
    pages: DataFrame, table: VectorTable, model: EmbeddingModel, quota: Quota | None
) -> int:
    passages = embed_passages(
        pages.select("fetch_id", "url", "html"), model=model, quota=quota
    )
    table.append(
        _to_vector_records(
            passages.withColumn("id", F.concat_ws(":", *_PASSAGE_KEY)), "id"
        )
    )
    return table.report_rejected()


def add_pages(
    pages: DataFrame,
    store: VectorStore,
    name: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
) -> int:
    """Append passages from new pages to a table without re-embedding or rewriting existing rows.

    The model's dimension must match the table's. Passages from failed embedding requests are
    quarantined with their error. Returns the number of rows in the table's quarantine.
    """
    table = store.open(name)
    model = resolve_model_dimension(store.spark, model, quota)
    table.require_width(model.width)
    return _append_pages(pages, table, model, quota)


def search_vector_table(
    searches: DataFrame,
    store: VectorStore,
    name: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    n_passages: int = 4,
    key: str = "id",
) -> DataFrame:
    """Return the nearest records for each query text, with their squared L2 ``distance``.

    Only the queries are embedded, and the model's dimension must match the table's. ``key`` must
    be unique.
    """
    table = store.open(name)
    model = resolve_model_dimension(store.spark, model, quota)
    table.require_width(model.width)
    records = table.read()
    queries = embed_searches(searches, model, quota)
    corpus = successful(records).select(F.col(key).alias("id"), "vector")
    hits = exact_search(corpus, queries, Ranking(n_passages, SQUARED_L2))
    keyed_hits = hits.withColumnRenamed("id", key)
    max_hits = queries.n_rows * n_passages
    results = fetch_payload(keyed_hits, records.drop("vector"), key, max_hits=max_hits)
    return results.withColumn("distance", F.col("score")).drop("score")


def load_page_table(
    pages: DataFrame,
    store: VectorStore,
    name: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
) -> int:
    """Create and populate a passage table, like ``create_page_table`` followed by ``add_pages``."""
    table = create_page_table(store, name, model=model, quota=quota)
    return _append_pages(pages, table, model, quota)


def retrieve_passages(
    pages: DataFrame,
    searches: DataFrame,
    store: VectorStore,
    name: str,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    n_passages: int = 4,
) -> DataFrame:
    """Store the passages of each URL's latest fetch once, and return the nearest for each query."""
    latest_pages = get_latest_fetches(pages).select("fetch_id", "url", "html")
    queries = embed_searches(searches, model, quota)
    passages = embed_passages(latest_pages, model=model, quota=quota)
    table = store.create(name, _to_vector_records(passages, *_PASSAGE_KEY), model.width)
    table.report_rejected()
    return find_nearest_passages(table.read(), queries, n_passages)


def find_nearest_passages(
    passages: DataFrame, queries: MaterializedTable, n_passages: int = 4
) -> DataFrame:
    """Return each query's nearest passages, with their URL, text and squared L2 ``distance``."""
    corpus = successful(passages).select(F.struct(*_PASSAGE_KEY).alias("id"), "vector")
    hits = exact_search(corpus, queries, Ranking(n_passages, SQUARED_L2))
    flat_hits = hits.select(
        "query_id", "rank", "id.*", F.col("score").alias("distance")
    )
    payload = passages.select(*_PASSAGE_KEY, "url", "text")
    results = fetch_payload(
        flat_hits, payload, *_PASSAGE_KEY, max_hits=queries.n_rows * n_passages
    )
    return results.select("query_id", "rank", *_PASSAGE_KEY, "url", "text", "distance")


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "web_pages", spread=True).select(
        "fetch_id", "url", "html"
    )


def page_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the listed URLs by replaying recorded responses, with retries and redirects."""
    policy = DownloadPolicy(backoff_seconds=0)
    replay_transport = make_replay_transport(
        load_table(spark, data_dir, "url_responses"), policy
    )
    urls = load_table(spark, data_dir, "page_urls")
    return run_page_download(
        urls, scratch_path(spark, "pages"), replay_transport, policy
    )


def page_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored page to a document with its source, title, language and text."""
    return pages_to_documents(_load_pages(spark, data_dir))


def page_title_contains(
    spark: SparkSession, data_dir: str, phrase: str = "tutorial"
) -> DataFrame:
    """Return the pages whose title contains a phrase (case-sensitive)."""
    pages = load_table(spark, data_dir, "web_pages").select("fetch_id", "url", "html")
    return pages_with_title(pages, phrase)


def page_find_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's select-all control, search box and sign-in link, if present."""
    locators = {"id": "select_all", "name": "q", LINK_TEXT: "Sign in"}
    return find_elements(_load_pages(spark, data_dir).drop("url"), locators)


def page_vector_table_load(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HASHING_MODEL
) -> DataFrame:
    """Load the passages of all stored pages into a named vector table and read it back."""
    store = VectorStore(spark, scratch_path(spark, "vector-store"))
    load_page_table(_load_pages(spark, data_dir), store, "pages", model=model)
    return store.open("pages").read()


def page_passage_retrieval(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = PRECISE_MODEL
) -> DataFrame:
    """Retrieve the four nearest passages from the stored pages for each search query."""
    return retrieve_passages(
        load_table(spark, data_dir, "web_pages"),
        load_table(spark, data_dir, "search_queries"),
        VectorStore(spark, scratch_path(spark, "vector-store")),
        "pages",
        model=model,
    )


def page_table_add_and_ask(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = PRECISE_MODEL
) -> DataFrame:
    """Append pages to one table in two chronological batches, searching it after each batch."""
    store_path = scratch_path(spark, "vector-store")
    pages = load_table(spark, data_dir, "web_pages", spread=True)
    searches = load_table(spark, data_dir, "search_queries")
    before_cutover = F.col("fetched_at") < time_literal(CUTOVER)
    create_page_table(VectorStore(spark, store_path), "pages", model=model)

    def append_and_search(round_no: int, new_pages: DataFrame) -> DataFrame:
        store = VectorStore(spark, store_path)
        add_pages(new_pages, store, "pages", model=model)
        n_rows = F.lit(store.open("pages").read().count()).cast("bigint")
        results = search_vector_table(searches, store, "pages", model=model)
        return results.select(
            F.lit(round_no).alias("round_no"), "*", n_rows.alias("n_table_rows")
        )

    return append_and_search(1, pages.filter(before_cutover)).union(
        append_and_search(2, pages.filter(~before_cutover))
    )
