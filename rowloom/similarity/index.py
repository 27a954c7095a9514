"""Persistent approximate nearest neighbor (ANN) indexes for dot-product search.

Vectors are partitioned and quantized. Searches select candidates by approximate score, then rescore
them exactly.

An index is a versioned table of ``(id, vector, leaf_id, distance, codes, shard)`` plus any other
record columns, clustered by leaf, with its centers and codebooks attached. The table is committed
last, so an interrupted build never exposes a partial index.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.numeric import floor_div
from rowloom.functions.vectors import is_valid_vector, rejection_reason
from rowloom.operators.joins import find_hot_keys, salts_per_key
from rowloom.operators.merging import MergeRule
from rowloom.operators.pinned import MaterializedTable
from rowloom.session import run_concurrently
from rowloom.similarity.blocks import Batches, block_join, max_tile_rows
from rowloom.similarity.clustering import (
    refine_centers,
    init_centers,
    refine_until_converged,
)
from rowloom.similarity.exact import HIT_BYTES, exact_search, hit_schema
from rowloom.similarity.leaves import (
    FINE_DECIMALS,
    LEAVES_PER_SHARD,
    SHARD_PROBES,
    assign_leaves,
    make_leaf_scan_kernel,
    probe_leaves,
    shard_of,
)
from rowloom.similarity.matrices import to_matrix, vector_bytes
from rowloom.similarity.quantization import (
    Codebooks,
    codebooks_from_frame,
    codebooks_to_frame,
    pack_codes,
    train_codebooks,
    unpack_codes,
)
from rowloom.similarity.scoring import DOT, Ranking, rank_hits, rounded_dot
from rowloom.sources.tables import repartition_small_input
from rowloom.sources.versioned import Catalog, VersionedTable

log = logging.getLogger(__name__)

LEAF_SIZE = 500
# Number of adjacent leaves written to the same file, unless they exceed the file size.
# Also the minimum size of a hot leaf, as a multiple of the target leaf size.
_HOT_LEAF_FACTOR = 4


@dataclass(frozen=True)
class SearchSettings:
    """Settings for probing leaves, shortlisting by quantized score and reranking by exact score.

    If ``shortlist`` is None, every record in a probed leaf is scored exactly. With ``widen``, a
    query's probe count is doubled until its leaves contain at least ``n_neighbors`` records.
    """

    n_neighbors: int = 10
    probe_percent: float = 80
    shortlist: int | None = 150
    widen: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.probe_percent <= 100:
            raise ValueError(
                f"The probed share must be above 0 and at most 100: {self}"
            )
        if self.shortlist is not None and self.shortlist < self.n_neighbors:
            raise ValueError(f"The shortlist must hold all neighbors: {self}")

    @property
    def n_candidates(self) -> int:
        return self.shortlist or self.n_neighbors


@dataclass(frozen=True)
class IndexLayout:
    """Trained centers and codebooks, which can be shared by multiple indexes."""

    width: int
    centers: MaterializedTable
    codebooks: Codebooks
    # Number of center shards probed when assigning a new vector; None probes all shards.
    shard_probes: int | None
    # Maps each leaf skewed by duplicate vectors to its number of write tasks.
    hot_leaves: Mapping[int, int] = field(default_factory=dict)
    # Number of training vectors. Not available for a reopened index.
    n_learned: int | None = None


def _filter_valid_vectors(records: DataFrame, width: int) -> DataFrame:
    return records.filter(is_valid_vector(F.col("vector"), width))


def train_centers(
    points: DataFrame,
    n_points: int,
    width: int,
    leaf_size: int,
    *,
    settle: bool,
    passes: int = 1,
    shard_probes: int | None = SHARD_PROBES,
) -> MaterializedTable:
    """Train one center per ``leaf_size`` points.

    Runs until convergence if ``settle`` is set, otherwise for ``passes`` iterations.
    """
    initial_centers = init_centers(
        points, n_points, math.ceil(n_points / leaf_size), width
    )
    if settle:
        return refine_until_converged(
            points, initial_centers, width, shard_probes=shard_probes
        )
    return refine_centers(
        points, initial_centers, width, passes=passes, shard_probes=shard_probes
    )


def train_layout(
    records: DataFrame,
    width: int,
    *,
    leaf_size: int = LEAF_SIZE,
    passes: int = 1,
    shard_probes: int | None = SHARD_PROBES,
    settle: bool = False,
    centers: MaterializedTable | None = None,
) -> IndexLayout:
    """Train centers and codebooks on ``(id, vector)`` records, targeting ``leaf_size`` rows per leaf.

    Both are refined with ``passes`` Lloyd iterations over all valid vectors. Each vector is assigned
    to a leaf in its ``shard_probes`` nearest shards, and the index stores that setting for upserts.
    With ``settle``, iterations continue until the centers converge and every row is assigned to its
    exact nearest center, which costs O(rows * leaves). Pretrained ``centers`` are used unchanged.
    """
    points = _filter_valid_vectors(records, width).select("id", "vector")
    n_points = points.count()
    options = {"settle": settle, "passes": passes, "shard_probes": shard_probes}
    # Quantization errors average out in high dimensions, so fewer bits per component are needed.
    subvector_width = math.gcd(width, 2 if width <= 128 else 8)
    trained_centers, codebooks = run_concurrently(
        records.sparkSession,
        lambda: centers or train_centers(points, n_points, width, leaf_size, **options),
        lambda: train_codebooks(points, n_points, width, subvector_width, passes),
    )
    leaf_sizes = trained_centers.frame.select("id", "n_vectors")
    hot_leaves = find_hot_keys(
        leaf_sizes, n_points, min_rows=_HOT_LEAF_FACTOR * leaf_size
    )
    return IndexLayout(
        width,
        trained_centers,
        codebooks,
        None if settle else shard_probes,
        hot_leaves,
        n_points,
    )


def _encode(records: DataFrame, layout: IndexLayout) -> DataFrame:
    codebooks = layout.codebooks

    def add_codes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = codebooks.encode(to_matrix(batch["vector"], np.float32))
            yield batch.append_column("codes", pack_codes(codes))

    encoded = assign_leaves(
        repartition_small_input(_filter_valid_vectors(records, layout.width)),
        layout.centers,
        shard_probes=layout.shard_probes,
        then=add_codes,
        schema=f"{records.schema.toNullable().toDDL()}, leaf_id int, distance double, codes binary",
    )
    return encoded.withColumn("shard", shard_of(F.col("leaf_id")))


def _cluster_by_leaf(df: DataFrame, layout: IndexLayout) -> DataFrame:
    """Cluster rows by leaf, salting known hot leaves. The rebalance hint handles any later skew."""
    partition_keys = {
        "_group": floor_div(F.col("leaf_id"), _HOT_LEAF_FACTOR),
        "_salt": F.pmod(F.xxhash64("id"), salts_per_key("leaf_id", layout.hot_leaves)),
    }
    rebalanced_df = (
        df.withColumns(partition_keys)
        .hint("rebalance", *partition_keys)
        .drop(*partition_keys)
    )
    return rebalanced_df.sortWithinPartitions("leaf_id")


class VectorIndex:
    """A persisted index. ``properties`` holds its name, width, metric, count and search settings."""

    def __init__(self, table: VersionedTable, layout: IndexLayout | None = None):
        self._table = table
        self._layout = layout
        self.properties: dict[str, Any] = table.properties

    @property
    def name(self) -> str:
        return self.properties["name"]

    @property
    def width(self) -> int:
        return self.properties["width"]

    @property
    def count(self) -> int:
        return self.properties["count"]

    @property
    def layout(self) -> IndexLayout:
        """The centers and codebooks, loaded lazily for a reopened index."""
        if self._layout is None:
            width = self.width
            n_leaves = self.properties["n_leaves"]
            centers = MaterializedTable(
                self._attachment("centers"), vector_bytes(width), max_rows=n_leaves
            )
            codebooks = codebooks_from_frame(self._attachment("codebooks"))
            self._layout = IndexLayout(
                width, centers, codebooks, self.properties["shard_probes"]
            )
        return self._layout

    def read(self) -> DataFrame:
        """Read the indexed records with their leaf assignments and quantization codes."""
        return self._table.read()

    def rejected(self) -> DataFrame:
        """Return records rejected during the build or later upserts, each with its ``reason``."""
        build_rejects = self._attachment("rejected")
        return build_rejects.union(
            self._table.rejected().select(*build_rejects.columns)
        )

    def leaf_sizes(self) -> DataFrame:
        """Return the record count per leaf. Rebuild the index if upserts have skewed the counts."""
        return self.read().groupBy("leaf_id").agg(F.count("*").alias("leaf_size"))

    def upsert(self, records: DataFrame, key: str, recency_cols: Sequence[str]) -> None:
        """Upsert into the existing leaves, keeping the latest record per ``key`` by ``recency_cols``."""
        if (
            not self.properties["n_leaves"]
            and not _filter_valid_vectors(records, self.width).isEmpty()
        ):
            raise ValueError(
                "An index built from no vectors has no leaves; build it again"
            )
        reason = rejection_reason(F.col("vector"), self.width)
        invalid_records = records.filter(reason.isNotNull())
        delta = _encode(records, self.layout).unionByName(
            invalid_records, allowMissingColumns=True
        )
        self._table.merge(delta, MergeRule([key], recency_cols), reject=reason)
        self.properties = self._table.properties

    def probes(self, queries: MaterializedTable, percent: float) -> DataFrame:
        """Return the leaves to probe per query, rounding the count up. See ``probe_leaves``."""
        n_probes = max(1, math.ceil(self.properties["n_leaves"] * percent / 100))
        leaf_ranking = Ranking(n_probes, DOT, FINE_DECIMALS)
        return probe_leaves(queries.frame, self.layout.centers, leaf_ranking)

    def search(
        self, queries: MaterializedTable, settings: SearchSettings | None = None
    ) -> DataFrame:
        """Return ``(query_id, rank, id, score)`` with exact scores. Defaults to the stored settings."""
        settings = settings or SearchSettings(**self.properties["search"])
        ranking = Ranking(settings.n_neighbors)
        if settings.probe_percent == 100 and settings.shortlist is None:
            return exact_search(self.read(), queries, ranking)
        max_candidates = queries.n_rows * min(settings.n_candidates, self.count)
        candidates = MaterializedTable(
            self._scan(queries, settings), HIT_BYTES, max_rows=max_candidates
        )
        hits = candidates.frame.drop("leaf_id")
        if settings.shortlist is not None:
            hits = self._rescore(candidates, queries, ranking)
        if (
            candidates.n_rows == max_candidates
            or not settings.widen
            or settings.probe_percent == 100
        ):
            return hits
        return self._widen_short_lists(hits, candidates.frame, queries, settings)

    def _attachment(self, name: str) -> DataFrame:
        directory = self.properties["attachments"][name]
        return self._table.spark.read.parquet(self._table.locate(directory))

    def _scan(self, queries: MaterializedTable, settings: SearchSettings) -> DataFrame:
        """Rank records in the probed leaves, reading codes instead of vectors when shortlisting."""
        codebooks = self.layout.codebooks
        ranking = Ranking(settings.n_candidates)

        def decode_vectors(batch: pa.RecordBatch) -> np.ndarray:
            # Codebook entries are stored as float32, so no precision is lost.
            return codebooks.decode(unpack_codes(batch["codes"]), np.float32)

        scan_col, decoder = (
            ("vector", None)
            if settings.shortlist is None
            else ("codes", decode_vectors)
        )
        kernel = make_leaf_scan_kernel(ranking, decoder)
        records = self.read().select("id", "shard", "leaf_id", scan_col)
        probe_bytes = vector_bytes(self.width) + 4 * LEAVES_PER_SHARD
        n_shards = math.ceil(self.properties["n_leaves"] / LEAVES_PER_SHARD)
        probes_df = self.probes(queries, settings.probe_percent)
        probes = MaterializedTable(
            probes_df, probe_bytes, max_rows=queries.n_rows * n_shards
        )
        schema = f"{hit_schema(records.schema, queries.schema)}, leaf_id int"
        # Each tile emits a full shortlist per query, so use the largest stripes that fit in a task.
        stripe_rows = max_tile_rows(self.width)
        hits = block_join(
            records, probes, kernel, schema, key="shard", left_rows=stripe_rows
        )
        return rank_hits(hits, ranking)

    def _rescore(
        self, shortlist: MaterializedTable, queries: MaterializedTable, ranking: Ranking
    ) -> DataFrame:
        """Rerank the shortlist by exact score, reading vectors only from the leaves it references."""
        vectors = shortlist.prune(self.read(), "leaf_id").select("id", "vector")
        query_vectors = queries.join_side.withColumnRenamed("vector", "query")
        pairs = vectors.join(shortlist.join_side, "id").join(query_vectors, "query_id")
        score = rounded_dot(F.col("query"), F.col("vector"), ranking.decimals)
        return rank_hits(pairs.select("query_id", "id", score.alias("score")), ranking)

    def _widen_short_lists(
        self,
        hits: DataFrame,
        candidates: DataFrame,
        queries: MaterializedTable,
        settings: SearchSettings,
    ) -> DataFrame:
        """Retry queries that returned too few hits, probing twice as many leaves."""
        last_rank = min(settings.n_neighbors, self.count) - 1
        complete_ids = candidates.filter(F.col("rank") == last_rank).select("query_id")
        retry_queries = MaterializedTable(
            queries.frame.join(complete_ids, "query_id", "left_anti"),
            vector_bytes(self.width),
        )
        if not retry_queries.n_rows:
            return hits
        percent = min(
            100, 2 * max(settings.probe_percent, 100 / self.properties["n_leaves"])
        )
        log.info(
            "Probing %.3g%% of the leaves for %d queries with short lists",
            percent,
            retry_queries.n_rows,
        )
        retry_hits = self.search(
            retry_queries, replace(settings, probe_percent=percent)
        )
        return hits.join(complete_ids, "query_id", "left_semi").unionByName(retry_hits)


class IndexStore:
    """A catalog of named indexes stored under the ``root`` directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._catalog = Catalog(spark, root, counted=True)

    def build(
        self,
        name: str,
        records: DataFrame,
        layout: IndexLayout,
        settings: SearchSettings = SearchSettings(),
        description: str = "",
    ) -> VectorIndex:
        """Create or replace an index from records with a unique ``id`` and a ``vector``."""
        table = self._catalog.table(name)
        reason = rejection_reason(F.col("vector"), layout.width)
        side_tables = {
            "centers": layout.centers.frame.select("id", "vector", "n_vectors").hint(
                "rebalance"
            ),
            "codebooks": codebooks_to_frame(self._spark, layout.codebooks),
            "rejected": records.withColumn("reason", reason).filter(reason.isNotNull()),
        }
        write_tasks = [
            partial(table.attach, df, label) for label, df in side_tables.items()
        ]
        table.overwrite(
            _cluster_by_leaf(_encode(records, layout), layout),
            attachments=dict(
                zip(side_tables, run_concurrently(self._spark, *write_tasks))
            ),
            name=name,
            description=description,
            width=layout.width,
            metric=DOT,
            n_leaves=layout.centers.n_rows,
            shard_probes=layout.shard_probes,
            search=asdict(settings),
        )
        return VectorIndex(table, layout)

    def open(self, name: str) -> VectorIndex:
        """Open an existing index from storage. Raises ``LookupError`` if it does not exist."""
        return VectorIndex(self._catalog.existing(name))

    def names(self) -> list[str]:
        return self._catalog.names()

    def drop(self, name: str) -> list[str]:
        """Drop the named index. See ``VersionedTable.drop``."""
        return self._catalog.drop(name)
