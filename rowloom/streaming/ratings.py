"""Incrementally update the mean rating per genre combination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowloom.plans.movies import (
    RELEASED_AFTER,
    aggregate_genre_totals,
    mean_rating,
    get_recent_linked_movies,
    sum_weighted_totals,
)
from rowloom.sources.scratch import materialize
from rowloom.sources.versioned import VersionedTable
from rowloom.streaming.runner import BatchMarker, start_idempotent_updates


def start_genre_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    links: DataFrame,
    table: VersionedTable,
    *,
    after_year: int = RELEASED_AFTER,
    every: str | None = None,
) -> StreamingQuery:
    """Add each batch's counts and sums to the totals in ``table``. Late data is never dropped.

    Each batch is pre-aggregated by movie before joining the catalog. A streaming aggregation would
    have to join individual ratings first, causing data skew on popular movies.
    """
    movie_catalog = materialize(
        get_recent_linked_movies(movies, links, after_year), "catalogue"
    )

    def update_totals(batch_df: DataFrame, batch_marker: BatchMarker) -> None:
        totals = aggregate_genre_totals(batch_df, movie_catalog)
        if table.exists():
            totals = (
                totals.unionByName(table.read())
                .groupBy("genres")
                .agg(*sum_weighted_totals())
            )
        table.overwrite(totals, **batch_marker)

    return start_idempotent_updates(
        ratings.select("movie_id", "rating"), table, update_totals, every
    )


def read_genre_ratings(table: VersionedTable) -> DataFrame:
    """Read the current rating count and mean rating per genre combination."""
    return table.read().select("genres", "n_ratings", mean_rating())
