"""Incrementally update a passage table as pages are refetched."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowloom.inference.models import HASHING_MODEL, EmbeddingModel
from rowloom.inference.pacing import Quota
from rowloom.operators.documents import embed_passages, get_latest_fetches
from rowloom.operators.joins import select_join_keys
from rowloom.operators.merging import MergeRule
from rowloom.sources.scratch import materialize
from rowloom.sources.tables import repartition_small_input
from rowloom.sources.versioned import VersionedTable
from rowloom.streaming.runner import BatchMarker, start_idempotent_updates

log = logging.getLogger(__name__)

PAGES_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp_ntz, html string"
_LATEST_FETCH_RULE = MergeRule(["url"], ["fetched_at", "fetch_id"], keep_ties=True)


def _fetch_version() -> Column:
    return F.struct(*_LATEST_FETCH_RULE.recency)


def _filter_newer_fetches(pages: DataFrame, existing_df: DataFrame) -> DataFrame:
    markers = existing_df.filter(F.col("chunk_no").isNull()).select(
        "url", _fetch_version().alias("stored")
    )
    stored_versions = markers.join(select_join_keys(pages, ["url"]), "url", "left_semi")
    stored_versions = stored_versions.groupBy("url").agg(
        F.max("stored").alias("stored")
    )
    is_newer = F.col("stored").isNull() | (_fetch_version() > F.col("stored"))
    return pages.join(stored_versions, "url", "left").filter(is_newer).drop("stored")


def start_page_refresh(
    pages: DataFrame,
    table: VersionedTable,
    *,
    model: EmbeddingModel = HASHING_MODEL,
    quota: Quota | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Replace a URL's passages in ``table`` whenever a newer successful fetch arrives.

    Each URL also has a marker row with a null ``chunk_no``. This lets stale, late-arriving fetches
    be filtered out before embedding, even when the current page has no text.

    If a request fails, its passages are quarantined with the error, and the affected pages keep
    their previous passages and markers. Redelivering the fetch retries it.
    """

    def refresh_pages(batch_df: DataFrame, batch_marker: BatchMarker) -> None:
        fetches = materialize(get_latest_fetches(batch_df), "batch")
        newer_fetches = (
            _filter_newer_fetches(fetches, table.received())
            if table.exists()
            else fetches
        )
        markers = newer_fetches.select("url", "fetch_id", "fetched_at")
        embedded_df = embed_passages(
            repartition_small_input(newer_fetches, fetches), model=model, quota=quota
        )
        result_columns = "chunk_no", "text", "vector", F.col("error").alias("reason")
        passages = materialize(
            embedded_df.select(*markers.columns, *result_columns), "passages"
        )
        updates = passages.unionByName(markers, allowMissingColumns=True)
        failed_df = passages.filter("reason IS NOT NULL")
        if n_failed := failed_df.count():
            log.warning("%d passages failed; their pages were not refreshed", n_failed)
            successful_df = updates.join(
                select_join_keys(failed_df, ["url"]), "url", "left_anti"
            )
            table.merge(
                successful_df.unionByName(failed_df),
                _LATEST_FETCH_RULE,
                F.col("reason"),
                **batch_marker,
            )
        else:
            table.merge(updates.drop("reason"), _LATEST_FETCH_RULE, **batch_marker)

    return start_idempotent_updates(pages, table, refresh_pages, every)


def read_passages(table: VersionedTable) -> DataFrame:
    """Read the current passages, excluding marker rows."""
    return table.read().filter(F.col("chunk_no").isNotNull())
