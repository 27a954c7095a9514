"""Parse stored pages into documents, then chunk and embed them as passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.chunks import text_chunks
from rowloom.functions.markup import page_language, page_text, page_title
from rowloom.functions.reuse import evaluate_once
from rowloom.inference.embedding import embed_texts
from rowloom.inference.models import HASHING_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.operators.ordering import latest_per_key
from rowloom.session import limit_batch_bytes
from rowloom.sources.scratch import materialize

PASSAGE_CHARS = 500
PASSAGES_PER_REQUEST = 16


def pages_to_documents(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``title``, ``lang`` and ``text``."""
    limit_batch_bytes(pages.sparkSession)
    html = F.col("html")
    parsed_cols = {
        "title": page_title(html),
        "lang": page_language(html),
        "text": page_text(html),
    }
    return pages.withColumns(parsed_cols).drop("html")


def pages_with_title(pages: DataFrame, phrase: str) -> DataFrame:
    """Replace ``html`` with ``title`` and filter to titles containing ``phrase`` (case-sensitive)."""
    with_title = pages.withColumn(
        "title", evaluate_once(page_title(F.col("html")))
    ).drop("html")
    return with_title.filter(F.col("title").contains(phrase))


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each URL, even if a later fetch failed."""
    successful_fetches = pages.filter(F.col("html").isNotNull())
    return latest_per_key(successful_fetches, ["url"], ["fetched_at", "fetch_id"])


def chunk_documents(
    documents: DataFrame,
    size: int = PASSAGE_CHARS,
    overlap: int = 0,
    text: Column | str = "text",
) -> DataFrame:
    """Explode ``text`` into one row per chunk, with a zero-based ``chunk_no``.

    Blank texts produce no rows. If ``text`` comes from a Python UDF, it is chunked in the same
    Python worker rather than a second one.
    """
    limit_batch_bytes(documents.sparkSession)
    chunks = F.posexplode(text_chunks(text, size, overlap)).alias("chunk_no", "text")
    return documents.select(
        *[name for name in documents.columns if name != "text"], chunks
    )


def embed_passages(
    pages: DataFrame,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    size: int = PASSAGE_CHARS,
    overlap: int = 0,
) -> DataFrame:
    """Replace ``html`` with one embedded passage per row. No shuffle is needed without a quota."""
    passages = chunk_documents(pages, size, overlap, page_text(F.col("html"))).drop(
        "html"
    )
    if quota:
        # A rate-limited job counts its rows first, so materialize to avoid parsing every page twice.
        passages = materialize(passages, "passages")
    return embed_texts(
        passages, model=model, requests=PASSAGES_PER_REQUEST, quota=quota
    )
