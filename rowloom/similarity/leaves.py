"""Leaf assignment and probing for approximate search. A leaf is a cluster around a learned center.

Centers are a materialized ``(id, vector)`` table keyed by leaf id. Their number grows with the
data, so routing has two levels: a vector is compared with the centroid of each shard of leaves,
then only with the centers in its top ``shard_probes`` shards. With ``shard_probes=None`` it is
compared with every center. Broadcasting the centers changes the plan, but not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.numeric import floor_div
from rowloom.operators.pinned import MaterializedTable
from rowloom.session import limit_batch_bytes
from rowloom.similarity.blocks import Batches, Kernel, block_join, tile_join
from rowloom.similarity.exact import (
    make_top_k_kernel,
    exact_search,
    build_hit_batch,
    hit_schema,
    get_column_type,
)
from rowloom.similarity.matrices import (
    NearestCenters,
    row_slices,
    group_indices_by_value,
    squared_lengths,
    to_list_array,
    to_matrix,
    vector_bytes,
)
from rowloom.similarity.scoring import (
    SQUARED_L2,
    TopKCollector,
    Ranking,
    best_matches,
    rank_hits,
)
from rowloom.sources.scratch import materialize

# Consecutive leaves are close in vector space. A query is sent once to each shard it probes.
LEAVES_PER_SHARD = 256
SHARD_PROBES = 8
# Internal rankings need far finer rounding than reported scores.
FINE_DECIMALS = 12
# A probe buffers several times as many candidates as it returns, so batch probes to bound memory.
_PROBE_BATCH_SIZE = 8192


def shard_of(leaf_id: Column) -> Column:
    """Return the shard that contains a leaf."""
    return floor_div(leaf_id, LEAVES_PER_SHARD).cast("int")


def skips_shards(centers: MaterializedTable, shard_probes: int | None) -> bool:
    """Return whether routing prunes any shards rather than searching every center."""
    return shard_probes is not None and centers.n_rows > shard_probes * LEAVES_PER_SHARD


def _find_top_centers(
    vectors: np.ndarray,
    center_batch: pa.RecordBatch,
    ranking: Ranking,
    shard_probes: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices pairing each vector with its top centers. Centers must be sorted by id."""
    center_vectors = to_matrix(center_batch["vector"])
    if shard_probes is None:
        return best_matches(vectors, center_vectors, ranking)[:2]
    shard_rows = list(
        group_indices_by_value(
            center_batch["id"].to_numpy() // LEAVES_PER_SHARD
        ).values()
    )
    shard_centroids = np.array(
        [center_vectors[rows].mean(axis=0) for rows in shard_rows]
    )
    shard_ranking = Ranking(shard_probes, ranking.metric, FINE_DECIMALS)
    query_rows, probed_shards, _ = best_matches(vectors, shard_centroids, shard_ranking)
    collector = TopKCollector(vectors, center_vectors, ranking)
    for shard, probe_indices in group_indices_by_value(probed_shards).items():
        collector.compare(query_rows[probe_indices], shard_rows[shard])
    return collector.result()[:2]


def _search_stored_centers(
    queries: DataFrame,
    centers: MaterializedTable,
    ranking: Ranking,
    shard_probes: int | None,
) -> DataFrame:
    """Like ``_find_top_centers``, but return ranked hits for centers too large to broadcast."""
    if not skips_shards(centers, shard_probes):
        return exact_search(centers.frame, MaterializedTable.stored(queries), ranking)

    def compute_centroid(shard: pa.Table) -> pa.Table:
        mean = to_matrix(shard.sort_by("id")["vector"].combine_chunks()).mean(
            axis=0, keepdims=True
        )
        return pa.table({"id": shard["shard"][:1], "vector": to_list_array(mean)})

    sharded = centers.frame.select("id", "vector", shard_of(F.col("id")).alias("shard"))
    shard_centroids = sharded.groupBy("shard").applyInArrow(
        compute_centroid, "id int, vector array<double>"
    )
    row_bytes = vector_bytes(len(sharded.first().vector))
    shard_ranking = Ranking(shard_probes, ranking.metric, FINE_DECIMALS)
    routes = probe_leaves(
        queries, MaterializedTable(shard_centroids, row_bytes), shard_ranking
    )
    probes = materialize(
        routes.select("query_id", "vector", F.explode("leaves").alias("shard"))
    )
    schema = hit_schema(sharded.schema, queries.schema)
    hits = tile_join(sharded, probes, make_top_k_kernel(ranking), schema, key="shard")
    return rank_hits(hits, ranking)


def assign_leaves(
    points: DataFrame,
    centers: MaterializedTable,
    *,
    shard_probes: int | None = None,
    then: Callable[[Batches], Batches] = iter,
    schema: str | None = None,
) -> DataFrame:
    """Add ``leaf_id`` and squared ``distance`` to rows with a unique ``id`` and a ``vector``.

    Each row is assigned to the nearest center in the probed shards, with ties broken by lowest id.
    ``then`` post-processes the batches in the same Python worker and returns rows of ``schema``.
    """
    limit_batch_bytes(points.sparkSession)
    schema = (
        schema or f"{points.schema.toNullable().toDDL()}, leaf_id int, distance double"
    )
    nearest_ranking = Ranking(1, SQUARED_L2, FINE_DECIMALS)
    prunes_shards = skips_shards(centers, shard_probes)
    if not centers.is_small:
        queries = points.select(F.col("id").alias("query_id"), "vector")
        hits = _search_stored_centers(queries, centers, nearest_ranking, shard_probes)
        assignments = hits.select("query_id", "id", "score").toDF(
            "id", "leaf_id", "distance"
        )
        assigned = points.join(assignments, "id").select(
            *points.columns, "leaf_id", "distance"
        )
        return assigned if then is iter else assigned.mapInArrow(then, schema)

    # All blocks in a task share the same broadcast centers, so prepare them once and cache them.
    cached_centers: tuple[pa.RecordBatch, NearestCenters | None] | None = None

    def assign_block(
        block: pa.RecordBatch, center_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        nonlocal cached_centers
        if cached_centers is None:
            center_batch = center_batch.sort_by("id")
            cached_centers = center_batch, (
                None
                if prunes_shards
                else NearestCenters(to_matrix(center_batch["vector"]))
            )
        center_batch, center_index = cached_centers
        vectors, center_vectors = to_matrix(block["vector"]), to_matrix(
            center_batch["vector"]
        )
        if prunes_shards:
            _, nearest = _find_top_centers(
                vectors, center_batch, nearest_ranking, shard_probes
            )
        else:
            nearest = center_index.rows_screened(vectors)
        distances = squared_lengths(vectors - center_vectors[nearest])
        block = block.append_column("leaf_id", center_batch["id"].take(nearest))
        yield block.append_column("distance", pa.array(distances))

    return block_join(points, centers, assign_block, schema, combine=then)


def probe_leaves(
    queries: DataFrame,
    centers: MaterializedTable,
    ranking: Ranking,
    *,
    shard_probes: int | None = None,
) -> DataFrame:
    """Return each query's top ``ranking.k`` leaves as ``(query_id, vector, shard, leaves)``."""
    if not centers.is_small:
        hits = _search_stored_centers(queries, centers, ranking, shard_probes)
        by_shard = hits.groupBy("query_id", shard_of(F.col("id")).alias("shard"))
        return queries.join(
            by_shard.agg(F.collect_list("id").alias("leaves")), "query_id"
        )
    shard_probes = shard_probes if skips_shards(centers, shard_probes) else None

    def probe_block(
        block: pa.RecordBatch, center_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        center_batch = center_batch.sort_by("id")
        vectors = to_matrix(block["vector"])
        for chunk in row_slices(len(vectors), min(ranking.k, len(center_batch))):
            query_rows, center_rows = _find_top_centers(
                vectors[chunk], center_batch, ranking, shard_probes
            )
            yield _group_probes_by_shard(
                block[chunk], query_rows, center_batch["id"].to_numpy()[center_rows]
            )

    query_id_type, vector_type = (
        get_column_type(queries.schema, name) for name in ("query_id", "vector")
    )
    schema = (
        f"query_id {query_id_type}, vector {vector_type}, shard int, leaves array<int>"
    )
    return block_join(
        queries.select("query_id", "vector"), centers, probe_block, schema
    )


def _group_probes_by_shard(
    queries: pa.RecordBatch, query_rows: np.ndarray, leaf_ids: np.ndarray
) -> pa.RecordBatch:
    """Group (query row, leaf id) pairs into one row per query and shard."""
    order = np.lexsort((leaf_ids, query_rows))
    query_rows = query_rows[order]
    leaf_ids = leaf_ids[order]
    shards = leaf_ids // LEAVES_PER_SHARD
    starts = np.flatnonzero(
        np.diff(query_rows, prepend=-1) | np.diff(shards, prepend=-1)
    )
    offsets = np.append(starts, len(leaf_ids)).astype(np.int32)
    return (
        queries.take(query_rows[starts])
        .append_column("shard", pa.array(shards[starts]))
        .append_column("leaves", pa.ListArray.from_arrays(offsets, leaf_ids))
    )


def make_leaf_scan_kernel(
    ranking: Ranking,
    decode_vectors: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Kernel:
    """Build a kernel that scores each query against only the members of its probed leaves.

    It yields ``(query_id, id, score, leaf_id)``. Pass ``decode_vectors`` for compressed members.
    """

    def scan(
        members: pa.RecordBatch, probes: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        members = members.sort_by("id")
        candidates = (
            decode_vectors(members)
            if decode_vectors
            else to_matrix(members["vector"], None)
        )
        rows_by_leaf = group_indices_by_value(members["leaf_id"].to_numpy())
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes.slice(start, _PROBE_BATCH_SIZE)
            collector = TopKCollector(to_matrix(batch["vector"]), candidates, ranking)
            probe_rows = batch["leaves"].value_parent_indices().to_numpy()
            for leaf_id, indices in group_indices_by_value(
                batch["leaves"].flatten().to_numpy()
            ).items():
                if leaf_id in rows_by_leaf:
                    collector.compare(probe_rows[indices], rows_by_leaf[leaf_id])
            query_rows, member_rows, scores = collector.result()
            del collector
            hits = build_hit_batch(members, batch, query_rows, member_rows, scores)
            yield hits.append_column("leaf_id", members["leaf_id"].take(member_rows))

    return scan
