"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Deduplicate texts with identical shingle sets into a single node.
2. Prefilter by counting the shingles in part of the hash range. Most nodes have too many unique
   shingles to match any other node, and only the remaining candidates are fully indexed.
3. Compute posting list lengths in Spark and apply prefix filtering. Two similar sets must share one
   of their shortest lists, so each set is sent only to the groups for those lists. A list's group
   key is its minimum node id.
4. Search each group with DivideSkip, in tiles of bounded size.

Each step prunes only what cannot reach the threshold. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowloom.llm.columns import null_to_empty, row_key, unpack_row, pack_row
from rowloom.llm.components import connected_components
from rowloom.llm.divide_skip import find_similar_set_pairs
from rowloom.llm.shingles import with_shingles
from rowloom.operators.joins import (
    broadcast_if_small,
    join_dimension,
    join_materialized_dimension,
)
from rowloom.operators.sampling import sample_by_key
from rowloom.session import get_slice_count
from rowloom.sources.scratch import materialize, materialize_steps

# Extra fraction of the hash range to count, beyond the fraction by which similar sets may differ.
_PREFILTER_MARGIN = 0.1
# The prefilter count is the join's largest shuffle, so it runs in parts, each freed before the next.
_PREFILTER_PARTS = 2
# Postings to sample per index slice, used to detect hot posting lists that would exceed a slice.
_SAMPLED_PER_SLICE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``n_words``-word shingles reaches ``percent``.

    The two stripe limits bound how much one side of a tile loads per task and do not affect results.
    """

    n_words: int = 5
    percent: int = 80
    stripe_sets: int = 512
    stripe_shingles: int = 500_000

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and percent must be between 1 and 100"
            )


def find_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its component.

    Matches are followed transitively. Words are compared after ASCII lowercasing, and the threshold
    is inclusive. A text with fewer words than a shingle forms a single shingle; a null or wordless
    text has no shingles and matches nothing. Texts are never truncated. Rows are distinguished by
    their text, so duplicate rows and duplicate or null ids each produce an output row; nulls are
    ignored when choosing a component's id. Other columns are ignored.
    """
    labelled = _assign_components(docs, config, id_col, text_col)
    return labelled.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unmodified row with the minimum id from each component (see ``find_components``).

    Rows without words match nothing, so they are all retained.
    """
    labelled = _assign_components(docs, config, id_col, text_col).filter(
        "root IS NOT NULL"
    )
    canonical_key = F.min(F.struct(F.isnull("id"), "id", "key"))["key"]
    retained_keys = labelled.groupBy("root").agg(
        canonical_key.alias("key"), F.lit(True).alias("stays")
    )
    key_status = labelled.groupBy("key").count().join(retained_keys, "key", "left")
    duplicates = materialize(
        key_status.filter("stays IS NULL OR count > 1"), "duplicates"
    )
    keyed = docs.select(row_key(id_col, text_col).alias("key"), pack_row())
    unique_rows = join_materialized_dimension(
        keyed, duplicates.select("key"), "key", "left_anti"
    )
    repeated_keys = duplicates.filter("stays").select("key")
    if repeated_keys.isEmpty():
        return unpack_row(unique_rows)
    deduplicated = join_materialized_dimension(
        keyed, repeated_keys, "key", "left_semi"
    ).dropDuplicates(["key"])
    return unpack_row(unique_rows.unionByName(deduplicated))


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(left_id, right_id, jaccard)`` for each matching pair, with ``left_id < right_id``.

    Documents with identical shingle sets are represented by their minimum id. The others are paired
    only with that representative, at a similarity of 1. Edge cases are handled as in
    ``find_components``, except that a pair needs two distinct ids. A cluster of n near duplicates
    has O(n^2) pairs; if only clusters are needed, ``find_components`` takes about n comparisons.
    """

    def build_pairs() -> DataFrame:
        corpus = _Corpus(docs, config, id_col, text_col)
        members = corpus.members.withColumn("label", F.col("node"))
        assignments = corpus.tiles(members, left=F.lit(True), right=F.col("is_indexed"))
        edges = corpus.search(
            assignments, _find_tile_pairs, "a bigint, b bigint, jaccard double"
        ).distinct()
        edges = materialize(edges, "links")
        for endpoint in ("a", "b"):
            ids = corpus.nodes.select("node", "first_id").toDF(
                endpoint, f"{endpoint}_id"
            )
            edges = join_materialized_dimension(edges, ids, endpoint)
        canonical_ids = corpus.nodes.filter("n_rows > 1").select(
            "fingerprint", "first_id"
        )
        duplicates = join_materialized_dimension(
            corpus.rows.select("fingerprint", "id"), canonical_ids, "fingerprint"
        )
        pairs = edges.select("a_id", "b_id", "jaccard")
        pairs = pairs.union(duplicates.select("first_id", "id", F.lit(1.0)).distinct())
        return pairs.filter("a_id != b_id").select(
            F.least("a_id", "b_id").alias("left_id"),
            F.greatest("a_id", "b_id").alias("right_id"),
            "jaccard",
        )

    return materialize_steps(docs.sparkSession, build_pairs, "pairs")


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(id, key, size, root, component_id)`` per row; ``root`` is null for singletons."""

    def build_components() -> DataFrame:
        corpus = _Corpus(docs, config, id_col, text_col)
        node_roots = corpus.nodes.join(corpus.roots(), "node", "left")
        node_roots = materialize(
            node_roots.withColumn("root", F.coalesce("root", "node")), "rooted"
        )
        components = node_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.sum("n_rows").alias("n_rows")
        )
        components = components.filter("n_rows > 1").drop("n_rows")
        component_lookup = join_dimension(
            node_roots.select("fingerprint", "root"), components, "root"
        )
        rows = join_dimension(
            corpus.rows.drop("n_private"), component_lookup, "fingerprint", "left"
        )
        return rows.withColumn("component_id", F.coalesce("component_id", "id")).drop(
            "fingerprint"
        )

    return materialize_steps(docs.sparkSession, build_components, "components")


class _Corpus:
    """Materialized intermediate tables for one similarity join.

    * ``rows``: the ``id``, ``key``, ``fingerprint``, ``size`` and ``n_private`` of every row.
    * ``nodes``: each distinct, non-empty shingle set, with its ``node`` id and ``first_id``.
    * ``sets``: the ``shingles`` of the nodes that pass the prefilter.
    * ``members``: the groups, keyed by ``anchor``, in which those nodes are searched.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
    ):
        self._similarity = config
        texts = docs.select(
            F.col(id_col).alias("id"),
            row_key(id_col, text_col).alias("key"),
            null_to_empty(text_col).alias("text"),
        )
        self.rows = materialize_steps(
            docs.sparkSession, lambda: self._screened(texts), "rows"
        )
        distinct_sets = self.rows.filter("size > 0").groupBy(
            "fingerprint", "size", "n_private"
        )
        distinct_sets = distinct_sets.agg(
            F.min("id").alias("first_id"),
            F.min("key").alias("key"),
            F.count("*").alias("n_rows"),
        )
        nodes = distinct_sets.withColumn("node", F.monotonically_increasing_id())
        self.nodes = materialize(nodes, "nodes")
        size = F.col("size")
        is_candidate = 100 * (size - F.col("n_private")) >= config.percent * size
        self.sets = materialize(
            self._whole_sets(texts, self.nodes.filter(is_candidate)), "sets"
        )
        self.members = materialize(self._with_stripes(self._memberships()), "members")

    def _screened(self, texts: DataFrame) -> DataFrame:
        """Compute per-row set statistics. ``n_private`` is a lower bound on shingles in no other set."""
        hash_fraction = min(1.0, 1 - self._similarity.percent / 100 + _PREFILTER_MARGIN)
        rows = materialize(
            with_shingles(texts, self._similarity.n_words, hash_fraction), "counted"
        )
        rows = rows.withColumn("owner", F.xxhash64("fingerprint"))

        def count_unshared_shingles(part: int) -> DataFrame:
            postings = rows.select("owner", F.explode("shingles").alias("shingle"))
            in_part = F.pmod("shingle", F.lit(_PREFILTER_PARTS)) == part
            owners = postings.filter(in_part).groupBy("shingle")
            owners = owners.agg(
                F.min("owner").alias("owner"), F.max("owner").alias("other")
            )
            return materialize(
                owners.filter("owner = other").groupBy("owner").count(), "private"
            )

        partial_counts = reduce(
            DataFrame.union, map(count_unshared_shingles, range(_PREFILTER_PARTS))
        )
        unshared_counts = partial_counts.groupBy("owner").agg(
            F.sum("count").alias("n_private")
        )
        row_stats = join_dimension(
            rows.drop("shingles"), unshared_counts, "owner", "left"
        )
        return row_stats.drop("owner").fillna(0, "n_private")

    def _whole_sets(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        node_texts = join_dimension(texts, nodes.select("key", "node"), "key").select(
            "node", "text"
        )
        return with_shingles(node_texts.distinct(), self._similarity.n_words).drop(
            "fingerprint"
        )

    def _postings(self) -> DataFrame:
        """Return one row per set and shingle, with the ``length`` and ``anchor`` of its posting list.

        Both are computed by shuffling the list to one partition, unless it would exceed an index
        slice. There are fewer such hot lists than slices, and their values are estimated from a
        sample. The values only order and group the lists, so estimates do not affect the matches.
        """

        def explode_postings(sets: DataFrame) -> DataFrame:
            return sets.select("node", "size", F.explode("shingles").alias("shingle"))

        n_postings = self.sets.agg(F.sum("size")).first()[0] or 1
        fraction = min(
            1.0,
            _SAMPLED_PER_SLICE * get_slice_count(self.sets.sparkSession) / n_postings,
        )
        sampled = explode_postings(
            sample_by_key(self.sets, "node", fraction, seed="lists")
        )
        sampled = sampled.groupBy("shingle").agg(
            F.count("*").alias("n_sampled"), F.min("node").alias("first_sampled")
        )
        hot_shingles = F.broadcast(
            sampled.filter(F.col("n_sampled") > _SAMPLED_PER_SLICE)
        )
        window = Window.partitionBy(
            "shingle", F.when(F.isnotnull("n_sampled"), F.col("node"))
        )
        list_stats = {
            "length": F.coalesce(
                F.ceil(F.col("n_sampled") / fraction), F.count("*").over(window)
            ),
            "anchor": F.coalesce("first_sampled", F.min("node").over(window)),
        }
        return (
            explode_postings(self.sets)
            .join(hot_shingles, "shingle", "left")
            .withColumns(list_stats)
        )

    def _memberships(self) -> DataFrame:
        """Assign each set to the groups of the posting lists in its prefix (prefix filtering).

        All sets use the same list order, shortest first. The overlap of two sets is bounded by each
        one's suffix from their first common list. That suffix must cover the threshold fraction of
        either set, and more for the smaller one; ``is_indexed`` marks sets meeting the stricter bound.
        """
        percent = self._similarity.percent
        size = F.col("size")
        shared_postings = self._postings().filter("length > 1")
        runs = shared_postings.groupBy("node", "size", "length", "anchor").count()
        node_window = Window.partitionBy("node")
        suffix_window = node_window.orderBy(F.desc("length"), F.desc("anchor"))
        runs = runs.withColumns(
            {
                "remaining": F.sum("count").over(suffix_window),
                "typicality": F.sum(F.col("count") * F.col("length")).over(node_window)
                / F.sqrt(size),
            }
        )
        is_indexed = (100 + percent) * F.max("remaining") >= 2 * percent * size
        return (
            runs.filter(100 * F.col("remaining") >= percent * size)
            .groupBy("node", "size", "typicality", "anchor")
            .agg(is_indexed.alias("is_indexed"))
        )

    def _with_stripes(self, members: DataFrame) -> DataFrame:
        """Keep groups that may contain a match; add ``n_stripes`` and ``hub``, the most central node."""
        members = materialize(members, "memberships")
        groups = members.groupBy("anchor").agg(
            ((F.count("*") > 1) & F.max("is_indexed")).alias("can_link"),
            self._n_stripes(F.lit(True)).alias("n_stripes"),
            F.max_by("node", "typicality").alias("hub"),
        )
        groups = groups.filter("can_link").drop("can_link")
        return join_dimension(members.drop("typicality"), groups, "anchor")

    def _n_stripes(self, condition: Column) -> Column:
        n_sets = F.count_if(condition)
        stripes_by_size = (
            F.sum(F.when(condition, F.col("size"))) / self._similarity.stripe_shingles
        )
        n_stripes = F.ceil(
            F.greatest(n_sets / self._similarity.stripe_sets, stripes_by_size)
        )
        return F.least(n_stripes, n_sets).cast("int")

    def roots(self) -> DataFrame:
        """Return ``(node, root)`` for matched nodes without comparing all pairs in a large cluster.

        The first pass searches each stripe of a group independently, along with the group's hub.
        This resolves small groups and connects most of a large one. The second pass only needs to
        compare members outside their group's largest component against the other stripes.
        """
        schema = "node bigint, root bigint"
        all_stripes = F.sequence(F.lit(0), F.col("n_stripes") - 1)
        stripes = F.when(F.col("node") == F.col("hub"), all_stripes)
        stripe = F.explode(stripes.otherwise(F.array(_stripe("n_stripes"))))
        assignments = self.members.select(
            "*", F.col("node").alias("label"), stripe.alias("tile")
        )
        roots = connected_components(self.search(assignments, _merge_labels, schema))

        striped = self.members.filter("n_stripes > 1").join(roots, "node", "left")
        striped = materialize(
            striped.withColumn("label", F.coalesce("root", "node")), "split"
        )
        group_stats = striped.groupBy("anchor", "label").count().groupBy("anchor")
        group_stats = group_stats.agg(
            F.max_by("label", "count").alias("largest"), F.count("*").alias("n_parts")
        )
        unresolved_groups = materialize(group_stats.filter("n_parts > 1"), "unfinished")
        if unresolved_groups.isEmpty():
            return roots
        outside_largest = F.col("label") != F.col("largest")
        members = join_materialized_dimension(striped, unresolved_groups, "anchor")
        assignments = self.tiles(
            members, left=outside_largest, right=~outside_largest | F.col("is_indexed")
        )
        merged = connected_components(self.search(assignments, _merge_labels, schema))
        remapped = join_materialized_dimension(
            roots, merged.toDF("root", "new_root"), "root", "left"
        )
        return remapped.select(
            "node", F.coalesce("new_root", "root").alias("root")
        ).union(merged)

    def tiles(self, members: DataFrame, left: Column, right: Column) -> DataFrame:
        """Assign members to tiles so that every ``left``/``right`` pair in a group shares a tile."""
        grid_shapes = members.groupBy("anchor").agg(
            self._n_stripes(left).alias("n_left"),
            self._n_stripes(right).alias("n_right"),
        )
        members_with_grid = join_dimension(members, grid_shapes, "anchor")
        n_left = F.col("n_left").cast("bigint")
        n_right = F.col("n_right").cast("bigint")
        row_start = _stripe("n_left") * n_right
        row_tiles = F.when(left, F.sequence(row_start, row_start + n_right - 1))
        column_tiles = F.when(
            right, F.sequence(_stripe("n_right"), n_left * n_right - 1, n_right)
        )
        tile_ids = F.coalesce(
            F.array_union(row_tiles, column_tiles), row_tiles, column_tiles
        )
        return members_with_grid.withColumn("tile", F.explode(tile_ids))

    def search(
        self,
        assignments: DataFrame,
        process_tile: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group the shingle sets by tile and apply ``process_tile`` to each group."""
        percent = self._similarity.percent
        tile_members = materialize(
            assignments.select("anchor", "tile", "node", "label", "is_indexed"), "seats"
        )
        tiles = self.sets.join(broadcast_if_small(tile_members), "node").groupBy(
            "anchor", "tile"
        )
        return tiles.applyInArrow(lambda tile: process_tile(tile, percent), schema)


def _stripe(n_stripes_col: str) -> Column:
    return F.pmod(F.hash("anchor", "node"), F.col(n_stripes_col))


def _unpack_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    elements = tile["shingles"].combine_chunks().flatten().to_numpy()
    return elements, tile["size"].to_numpy(), tile["is_indexed"].to_numpy()


def _merge_labels(tile: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each known component to the minimum label it connects to in this tile."""
    old_labels = tile["label"].to_numpy()
    new_labels = old_labels.copy()
    find_similar_set_pairs(*_unpack_tile(tile), percent, new_labels)
    return pa.table(
        {
            "node": old_labels[old_labels != new_labels],
            "root": new_labels[old_labels != new_labels],
        }
    )


def _find_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    a, b, overlaps = (
        np.array(find_similar_set_pairs(*_unpack_tile(tile), percent), np.int64)
        .reshape(-1, 3)
        .T
    )
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    endpoints = {
        "a": np.minimum(nodes[a], nodes[b]),
        "b": np.maximum(nodes[a], nodes[b]),
    }
    return pa.table(
        endpoints | {"jaccard": overlaps / (sizes[a] + sizes[b] - overlaps)}
    )
