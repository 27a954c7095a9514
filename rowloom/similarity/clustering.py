"""Distributed k-means where the number of centers grows with the data.

MLlib's KMeans initializes and stores all centers in one process, which does not scale to one center
per few hundred rows. This module stores the centers in a table. They are initialized per cell from
a sample, then refined with Lloyd iterations over the full dataset.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.arrays import total
from rowloom.functions.numeric import floor_div
from rowloom.operators.ordering import with_ordinal
from rowloom.operators.pinned import MaterializedTable
from rowloom.operators.sampling import sample_by_key
from rowloom.session import get_shuffle_partitions
from rowloom.similarity.blocks import Batches, add_up, sum_arrays
from rowloom.similarity.leaves import (
    LEAVES_PER_SHARD,
    SHARD_PROBES,
    assign_leaves,
    shard_of,
    skips_shards,
)
from rowloom.similarity.matrices import (
    nearest_rows,
    row_slices,
    squared_lengths,
    to_list_array,
    to_matrix,
    to_ordered_matrix,
    vector_bytes,
)
from rowloom.sources.scratch import materialize
from rowloom.sources.tables import repartition_small_input

log = logging.getLogger(__name__)

SAMPLE_PER_CENTER = 64
_INIT_CANDIDATES_PER_CENTER = 16
_MEDIAN_ROWS = 512
# During initialization, clip outliers to this multiple of the median extent from the data's center.
_MAX_EXTENT = 100.0


def fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, steps: int = 8
) -> np.ndarray:
    """Fit up to ``k`` centers to one task's distinct, weighted points using Lloyd's algorithm."""
    if len(points) <= k:
        return points.astype(np.float64)
    # float32 is twice as fast, and precise enough once the points are centered and scaled.
    origin = np.median(
        points[:: math.ceil(len(points) / _MEDIAN_ROWS)].astype(np.float64), axis=0
    )
    slices = list(row_slices(*points.shape))
    extents = np.concatenate(
        [np.abs(points[rows] - origin).max(axis=1) for rows in slices]
    )
    scale = np.median(extents) or 1.0
    row_scales = np.maximum(scale, extents / _MAX_EXTENT)[:, None]
    scaled = np.empty(points.shape, np.float32)
    for rows in slices:
        scaled[rows] = (points[rows] - origin) / row_scales[rows]
    centers = _init_kmeans_plus_plus(scaled, weights, k)
    for _ in range(steps):
        labels = nearest_rows(scaled, centers)
        cluster_weights = np.bincount(labels, weights, k)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column * weights, k) for column in scaled.T]
        )
        np.divide(
            sums,
            cluster_weights,
            out=centers,
            where=cluster_weights > 0,
            casting="same_kind",
        )
    return centers * scale + origin


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Select initial centers from a subsample using k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)
    sample_indices = rng.permutation(len(points))[: _INIT_CANDIDATES_PER_CENTER * k]
    points = points[sample_indices]
    weights = weights[sample_indices].astype(np.float64)
    sq_norms = np.square(points).sum(axis=1)
    selected = []
    min_sq_dists = np.inf
    sampling_weights = weights
    for draw in rng.random(k):
        cumulative = np.cumsum(sampling_weights)
        selected.append(np.searchsorted(cumulative, draw * cumulative[-1]))
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms - points @ (2 * points[selected[-1]]) + sq_norms[selected[-1]],
        )
        sampling_weights = weights * np.abs(min_sq_dists)
    return points[selected]


def _order_by_nearest_neighbor(centers: np.ndarray) -> np.ndarray:
    """Order centers by greedy nearest-neighbor traversal so that nearby leaves get similar IDs."""
    sq_dists = np.array([squared_lengths(centers - center) for center in centers])
    order = [0]
    for _ in centers[1:]:
        sq_dists[:, order[-1]] = np.inf
        order.append(sq_dists[order[-1]].argmin())
    return centers[order]


def init_centers(
    points: DataFrame, n_points: int, k: int, width: int
) -> MaterializedTable:
    """Initialize ``k`` centers, with IDs starting at 0, from ``n_points`` rows of ``(id, vector)``.

    Each center includes an estimated ``n_vectors``. Fewer than ``k`` are returned only if there are
    fewer than ``k`` distinct vectors. Vectors are deduplicated before the shuffle, and the sampling
    fraction is increased until the sample has enough distinct vectors.
    """
    fraction = SAMPLE_PER_CENTER * k / n_points if n_points else 1.0
    while True:
        sample = sample_by_key(points, "id", fraction, seed=f"centers-{k}")
        distinct_vectors = sample.groupBy(F.xxhash64("vector").alias("id")).agg(
            F.any_value("vector").alias("vector"),
            (F.count("*") / min(fraction, 1.0)).alias("weight"),
        )
        centers = MaterializedTable(
            _fit_shard_centers(distinct_vectors, k, width),
            vector_bytes(width),
            max_rows=k,
        )
        if centers.n_rows == k or fraction >= 1:
            return centers
        fraction *= 4


def _fit_shard_centers(sample: DataFrame, k: int, width: int) -> DataFrame:
    """Fit each shard's centers independently on an equal-sized partition of the sample.

    The sample is sorted by a coarser clustering before it is split. This keeps partitions spatially
    compact and allocates centers to dense regions in proportion to their row counts.
    """
    if k <= LEAVES_PER_SHARD:
        cells = sample.withColumn("cell", F.lit(0))
    else:
        sample = materialize(sample, "sample")
        n_sampled = sample.count()
        k = min(k, n_sampled)
        n_cells = math.ceil(k / LEAVES_PER_SHARD)
        coarse_centers = init_centers(sample, n_sampled, n_cells, width)
        assignments = assign_leaves(sample, coarse_centers, shard_probes=SHARD_PROBES)
        ranked = with_ordinal(
            assignments, ["leaf_id", F.col("vector")[0], "id"], keep=sample.columns
        )
        leaf_id = floor_div(F.col("ordinal").cast("decimal(19,0)") * k, n_sampled)
        n_tasks = min(n_cells, get_shuffle_partitions(sample.sparkSession))
        cells = ranked.withColumn("cell", shard_of(leaf_id)).repartitionById(
            n_tasks, "cell"
        )

    def fit_cell(cell: pa.Table) -> pa.Table:
        order = np.argsort(cell["id"].to_numpy(), kind="stable")
        first_id = cell["cell"][0].as_py() * LEAVES_PER_SHARD
        vectors = to_ordered_matrix(cell["vector"], order)
        weights = cell["weight"].to_numpy()[order]
        centers = _order_by_nearest_neighbor(
            fit_local_kmeans(vectors, weights, min(LEAVES_PER_SHARD, k - first_id))
        )
        ids = np.arange(first_id, first_id + len(centers), dtype=np.int32)
        sizes = np.bincount(
            nearest_rows(vectors, centers), weights, len(centers)
        ).astype(np.int64)
        return pa.table(
            {"id": ids, "vector": to_list_array(centers), "n_vectors": sizes}
        )

    return cells.groupBy("cell").applyInArrow(
        fit_cell, "id int, vector array<double>, n_vectors bigint"
    )


def refine_centers(
    points: DataFrame,
    centers: MaterializedTable,
    width: int,
    *,
    passes: int,
    shard_probes: int | None,
) -> MaterializedTable:
    """Run ``passes`` Lloyd iterations, updating each center to the mean of its assigned points."""
    points = repartition_small_input(points)
    updated_vector = F.coalesce("mean", "vector").alias("vector")
    for _ in range(passes):
        leaves = _compute_leaf_stats(points, centers, shard_probes).select(
            "id", updated_vector, "n_vectors"
        )
        centers = MaterializedTable(
            leaves, vector_bytes(width), max_rows=centers.n_rows
        )
    return centers


def refine_until_converged(
    points: DataFrame,
    centers: MaterializedTable,
    width: int,
    *,
    shard_probes: int | None = SHARD_PROBES,
    tolerance: float = 0.01,
    max_passes: int = 50,
) -> MaterializedTable:
    """Refine centers until no leaf is empty and the relative improvement is at most ``tolerance``.

    Iterations use approximate assignment (shard routing) until they converge. Only then is every
    point compared with every center, to confirm convergence and return exact
    ``(id, vector, n_vectors, squared_error)`` rows.
    """
    k, row_bytes = centers.n_rows, vector_bytes(width)
    points = repartition_small_input(points)
    for iteration in range(max_passes):
        leaf_stats = _compute_leaf_stats(points, centers, shard_probes)
        leaves = MaterializedTable(leaf_stats, 2 * row_bytes, max_rows=k).frame
        aggregations = (
            F.sum("squared_error"),
            F.sum("gain"),
            F.count_if(F.col("n_vectors") == 0),
        )
        error, gain, n_empty = leaves.agg(*aggregations).first()
        is_approximate = skips_shards(centers, shard_probes)
        pass_type = "Routed" if is_approximate else "Exact"
        log.info(
            "%s pass %d: error %s, possible gain %s, %d empty",
            pass_type,
            iteration,
            error,
            gain,
            n_empty,
        )
        has_converged = not k or gain <= tolerance * error
        if has_converged and not n_empty and not is_approximate:
            return MaterializedTable(leaves.drop("mean", "gain"), row_bytes, max_rows=k)
        if n_empty and not is_approximate:
            updated_centers = _reseed_empty_leaves(
                leaves, assign_leaves(points, centers)
            )
        else:
            updated_centers = leaves.select(
                "id", F.coalesce("mean", "vector").alias("vector")
            )
        centers = MaterializedTable(updated_centers, row_bytes, max_rows=k)
        shard_probes = None if has_converged else shard_probes
    raise RuntimeError(f"The centers did not settle within {max_passes} passes")


def _compute_leaf_stats(
    points: DataFrame, centers: MaterializedTable, shard_probes: int | None
) -> DataFrame:
    """Compute per-leaf statistics for one Lloyd iteration.

    Each task shuffles one row of partial sums per leaf, regardless of leaf size.
    """

    def build_sum_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones = np.ones(len(batch))
            distances = batch["distance"].to_numpy()
            rows = np.column_stack([ones, distances, to_matrix(batch["vector"])])
            yield pa.record_batch(
                [batch["leaf_id"], to_list_array(rows)], ["id", "sums"]
            )

    partial_sums = assign_leaves(
        points.select("id", "vector"),
        centers,
        shard_probes=shard_probes,
        then=lambda batches: add_up(build_sum_terms(batches)),
        schema="id int, sums array<double>",
    )
    sums = F.col("sums")
    mean = F.transform(
        F.slice(sums, 3, F.array_size("vector")), lambda value: value / sums[0]
    )
    sq_center_shift = total(
        F.zip_with("mean", "vector", lambda a, b: (a - b) * (a - b))
    )
    return (
        centers.frame.join(sum_arrays(partial_sums), "id", "left")
        .withColumn("mean", mean)
        .select(
            "id",
            "vector",
            F.coalesce(sums[0].cast("bigint"), F.lit(0)).alias("n_vectors"),
            sums[1].alias("squared_error"),
            "mean",
            (sums[0] * sq_center_shift).alias("gain"),
        )
    )


def _reseed_empty_leaves(leaves: DataFrame, assignments: DataFrame) -> DataFrame:
    """Reinitialize the centers of empty leaves with the vectors farthest from any center."""
    is_empty = F.col("n_vectors") == 0
    empty_leaves = with_ordinal(leaves.filter(is_empty).select("id"), ["id"])
    distinct_vectors = assignments.groupBy("vector").agg(
        F.max("distance").alias("distance")
    )
    farthest = with_ordinal(
        distinct_vectors, [F.desc("distance"), "vector"], keep=["vector"]
    )
    reseeded = empty_leaves.join(farthest, "ordinal").select(
        "id", F.col("vector").cast("array<double>")
    )
    return leaves.filter(~is_empty).select("id", "vector").unionByName(reseeded)
