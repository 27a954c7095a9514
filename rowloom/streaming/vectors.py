"""Streaming vector ingestion and continuous similarity search for saved queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowloom.operators.merging import MergeRule
from rowloom.operators.pinned import MaterializedTable
from rowloom.similarity.exact import exact_search
from rowloom.similarity.scoring import Ranking, rank_hits
from rowloom.sources.lines import line_fault, number_lines
from rowloom.sources.vector_lines import check_vector_lines
from rowloom.sources.versioned import VersionedTable
from rowloom.streaming.runner import BatchMarker, start_idempotent_updates

_LATEST_LINE_RULE = MergeRule(["id"], ["file_name", "line_no"], {"n_lines": "sum"})


def start_vector_ingest(
    lines: DataFrame, table: VersionedTable, width: int, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid vector for each ID into ``table``.

    Recency is determined by file name and line number, regardless of arrival order. Invalid lines
    are quarantined with their raw text.
    """

    def upsert_batch(batch_df: DataFrame, batch_marker: BatchMarker) -> None:
        parsed_df = number_lines(batch_df, partial(check_vector_lines, width=width))
        updates = parsed_df.withColumn("n_lines", F.lit(1).cast("bigint")).drop("width")
        table.merge(updates, _LATEST_LINE_RULE, reject=line_fault(), **batch_marker)

    return start_idempotent_updates(lines, table, upsert_batch, every)


def read_ingested_vectors(table: VersionedTable) -> DataFrame:
    """Read each ID's vector, source file name, line number and count of valid lines."""
    return table.read().select("id", "embedding", "file_name", "line_no", "n_lines")


def start_continuous_search(
    corpus: DataFrame,
    queries: MaterializedTable,
    ranking: Ranking,
    table: VersionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the exact top-k results for each query in ``table``.

    Each batch's hits are reranked with the stored results, without rescanning earlier vectors.
    """

    def update_hits(batch_df: DataFrame, batch_marker: BatchMarker) -> None:
        hits = exact_search(batch_df, queries, ranking)
        if table.exists():
            hits = rank_hits(hits.unionByName(table.read()).drop("rank"), ranking)
        table.overwrite(hits, **batch_marker)

    return start_idempotent_updates(corpus, table, update_hits, every)
