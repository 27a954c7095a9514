"""Approximate nearest neighbors when both the queries and the corpus are large.

The corpus is partitioned into leaves, and each query scans only a subset of them. Both tables
are read several times and neither is broadcast.
"""

from __future__ import annotations

import functools
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.operators.joins import join_dimension
from rowloom.operators.ordering import top_per_group
from rowloom.operators.pinned import MaterializedTable
from rowloom.operators.sampling import sample_by_key
from rowloom.session import get_parallelism
from rowloom.similarity.blocks import max_tile_rows, tile_join
from rowloom.similarity.clustering import refine_centers, init_centers
from rowloom.similarity.exact import exact_search, hit_schema
from rowloom.similarity.leaves import (
    FINE_DECIMALS,
    SHARD_PROBES,
    assign_leaves,
    make_leaf_scan_kernel,
    probe_leaves,
    shard_of,
    skips_shards,
)
from rowloom.similarity.matrices import vector_bytes
from rowloom.similarity.scoring import DOT, Ranking, rank_hits
from rowloom.sources.scratch import materialize
from rowloom.sources.tables import repartition_small_input

log = logging.getLogger(__name__)

_MIN_QUERIES_PER_TILE = 256
# Recall is estimated on about this many queries and must exceed its target by at least
# _STANDARD_ERRORS standard errors.
_RECALL_SAMPLE_QUERIES = 1000
_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class ProbeSettings:
    """Search settings: each query scans ``n_probes`` leaves, chosen from ``shard_probes`` shards.

    ``approximate_knn_self_join`` then expands to the leaves containing each row's neighbors of
    neighbors, up to ``hops`` times. Leaf centers are refined in ``passes`` over the whole corpus.

    With fixed settings, recall drops as the corpus grows. If ``min_recall`` is set, both probe
    counts are initial values: they are doubled for all queries until a sample of the results
    reaches that recall against an exact search, or until every leaf has been searched.
    """

    n_probes: int = 64
    leaf_size: int = 256
    shard_probes: int | None = SHARD_PROBES
    passes: int = 1
    hops: int = 1
    min_recall: float | None = None


DEFAULT_PROBE_SETTINGS = ProbeSettings(min_recall=0.9)


def approximate_search(
    corpus: DataFrame,
    queries: DataFrame,
    ranking: Ranking,
    *,
    width: int,
    effort: ProbeSettings = DEFAULT_PROBE_SETTINGS,
) -> DataFrame:
    """Like ``exact_search``, but scan only the top-ranked leaves for each query."""
    return _search_until_recall(
        corpus, queries, ranking, width, replace(effort, hops=0), lambda hits: hits
    )


def approximate_knn_self_join(
    corpus: DataFrame,
    ranking: Ranking,
    *,
    width: int,
    effort: ProbeSettings = DEFAULT_PROBE_SETTINGS,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each row's approximate top k, excluding itself."""
    ranking_with_self = replace(ranking, k=ranking.k + 1)
    # Ties go to the lower id, so duplicates past the first k + 1 never rank. They remain queries.
    hash_columns = {
        "_high": F.xxhash64("vector"),
        "_low": F.xxhash64(F.lit(1), "vector"),
    }
    capped_corpus = top_per_group(
        corpus.withColumns(hash_columns),
        list(hash_columns),
        ["id"],
        ranking_with_self.k,
    )
    candidates = materialize(capped_corpus.select("id", "vector"), "candidates")
    queries = corpus.select(F.col("id").alias("query_id"), "vector")

    def drop_self_matches(hits: DataFrame) -> DataFrame:
        return rank_hits(
            hits.filter(F.col("id") != F.col("query_id")).drop("rank"), ranking
        )

    return _search_until_recall(
        candidates, queries, ranking_with_self, width, effort, drop_self_matches
    )


def _search_until_recall(
    corpus: DataFrame,
    queries: DataFrame,
    ranking: Ranking,
    width: int,
    effort: ProbeSettings,
    postprocess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Widen the search until the output of ``postprocess`` meets the recall target, if any."""
    trained_centers, members = _partition_into_leaves(corpus, width, effort)

    # Drop empty leaves so that k probes are guaranteed to find k candidates.
    nonempty_leaves = members.select(F.col("leaf_id").alias("id")).distinct()
    centers = MaterializedTable(
        trained_centers.frame.join(nonempty_leaves, "id"),
        vector_bytes(width),
        max_rows=trained_centers.n_rows,
    )
    n_probes, shard_probes = max(effort.n_probes, ranking.k), effort.shard_probes

    def select_probes() -> DataFrame:
        log.info("Probing %d of %d leaves for each query", n_probes, centers.n_rows)
        leaf_ranking = Ranking(n_probes, ranking.metric, FINE_DECIMALS)
        return probe_leaves(
            repartition_small_input(queries),
            centers,
            leaf_ranking,
            shard_probes=shard_probes,
        )

    probes = materialize(select_probes(), "probes")
    hits = materialize(_scan_leaves(members, probes, ranking, width), "neighbors")

    def expand_search(new_probes: DataFrame) -> bool:
        """Scan ``new_probes`` and merge their hits. Return False if there are no new probes."""
        nonlocal hits, probes
        new_probes = materialize(new_probes, "probes")
        if new_probes.isEmpty():
            return False
        merged_hits = hits.unionByName(
            _scan_leaves(members, new_probes, ranking, width)
        )
        hits = materialize(rank_hits(merged_hits.drop("rank"), ranking), "neighbors")
        probes = probes.unionByName(new_probes)
        return True

    @functools.cache
    def get_ground_truth() -> tuple[MaterializedTable, DataFrame]:
        """Return a sample of the queries and their exact search results."""
        fraction = _RECALL_SAMPLE_QUERIES / max(queries.count(), 1)
        sample = MaterializedTable(
            sample_by_key(queries, "query_id", fraction, "recall"), vector_bytes(width)
        )
        return sample, materialize(
            postprocess(exact_search(corpus, sample, ranking)), "exact"
        )

    def meets_recall_target() -> bool:
        sample, exact_hits = get_ground_truth()
        approx_hits = postprocess(hits.join(sample.join_side, "query_id", "left_semi"))
        recall, std_error = _estimate_recall(approx_hits, exact_hits, ranking.metric)
        log.info(
            "Recall is %.3f (standard error %.3f) on %d queries",
            recall,
            std_error,
            sample.n_rows,
        )
        return recall - _STANDARD_ERRORS * std_error >= effort.min_recall

    # Once every leaf has been searched, the hits are exact.
    while n_probes < centers.n_rows or skips_shards(centers, shard_probes):
        for _ in range(effort.hops):
            if not expand_search(
                queries.join(_find_unvisited_leaves(hits, probes), "query_id")
            ):
                break
        if effort.min_recall is None or meets_recall_target():
            break
        n_probes, shard_probes = 2 * n_probes, shard_probes and 2 * shard_probes
        expand_search(_exclude_visited_leaves(select_probes(), probes))
    return postprocess(hits.drop("leaf_id"))


def _estimate_recall(
    approx_hits: DataFrame, exact_hits: DataFrame, metric: str
) -> tuple[float, float]:
    """Return mean recall and its standard error. Hits count if no worse than the last exact hit."""
    similarity = F.col("score") if metric == DOT else -F.col("score")
    thresholds = exact_hits.groupBy("query_id").agg(
        F.min(similarity).alias("bar"), F.count("*").alias("n")
    )
    by_query = thresholds.join(approx_hits, "query_id", "left").groupBy("query_id")
    recalls = by_query.agg(
        (F.count_if(similarity >= F.col("bar")) / F.max("n")).alias("share")
    )
    mean, stddev, n = recalls.agg(
        F.avg("share"), F.stddev_pop("share"), F.count("*")
    ).first()
    return (mean, stddev / math.sqrt(n)) if n else (1.0, 0.0)


def _exclude_visited_leaves(
    new_probes: DataFrame, previous_probes: DataFrame
) -> DataFrame:
    """Remove the leaves that each query has already searched from ``new_probes``."""
    join_keys = ["query_id", "shard"]
    visited = previous_probes.groupBy(*join_keys).agg(
        F.flatten(F.collect_list("leaves")).alias("visited")
    )
    unvisited = F.coalesce(F.array_except("leaves", "visited"), "leaves")
    remaining = (
        new_probes.join(visited, join_keys, "left")
        .withColumn("leaves", unvisited)
        .drop("visited")
    )
    return remaining.filter(F.size("leaves") > 0)


def _find_unvisited_leaves(hits: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``(query_id, shard, leaves)`` for unvisited leaves containing neighbors of neighbors.

    Only leaf ids are shuffled. Each row collects at most k^2 of them, and the join is salted to
    handle skew from rows that are neighbors of many others.
    """
    neighbor_leaves = (
        hits.groupBy("query_id").agg(F.collect_set("leaf_id")).toDF("id", "suggested")
    )
    candidate_leaves = join_dimension(
        hits.select("query_id", "id"), neighbor_leaves, "id"
    ).drop("id")
    visited_leaves = probes.select("query_id", F.col("leaves").alias("visited"))
    suggested, visited = (
        F.flatten(F.collect_list(name)) for name in ("suggested", "visited")
    )
    return (
        candidate_leaves.unionByName(visited_leaves, allowMissingColumns=True)
        .groupBy("query_id")
        .agg(F.array_except(suggested, visited).alias("leaves"))
        .select("query_id", F.explode("leaves").alias("leaf_id"))
        .groupBy("query_id", shard_of(F.col("leaf_id")).alias("shard"))
        .agg(F.collect_list("leaf_id").alias("leaves"))
    )


def _partition_into_leaves(
    corpus: DataFrame, width: int, effort: ProbeSettings
) -> tuple[MaterializedTable, DataFrame]:
    """Cluster the corpus and return the centers and materialized rows with their leaf and shard."""
    n_rows = corpus.count()
    routing_kwargs = {"shard_probes": effort.shard_probes}
    initial_centers = init_centers(
        corpus, n_rows, math.ceil(n_rows / effort.leaf_size), width
    )
    centers = refine_centers(
        corpus, initial_centers, width, passes=effort.passes, **routing_kwargs
    )
    assigned = assign_leaves(
        corpus.select("id", "vector"), centers, **routing_kwargs
    ).drop("distance")
    return centers, materialize(
        assigned.withColumn("shard", shard_of(F.col("leaf_id"))), "members"
    )


def _scan_leaves(
    members: DataFrame, probes: DataFrame, ranking: Ranking, width: int
) -> DataFrame:
    """Join materialized probes to leaf members on shard and rank the resulting hits."""
    n_cores = get_parallelism(members.sparkSession)
    probes_per_core = max(_MIN_QUERIES_PER_TILE, math.ceil(probes.count() / n_cores))
    hits = tile_join(
        members,
        probes,
        make_leaf_scan_kernel(ranking),
        f"{hit_schema(members.schema, probes.schema)}, leaf_id int",
        key="shard",
        left_rows=max_tile_rows(width),
        right_rows=min(max_tile_rows(width) // 2, probes_per_core),
    )
    return rank_hits(hits, ranking)
