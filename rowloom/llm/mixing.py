"""Mixing sources to target weights by hash thresholds, with built-in functions only.

Every document draws a number from a hash of its id. A source is taken whole as often as its target
allows, and once more for the documents whose draw lies below the source's threshold. Thresholds
come from histograms of size by hash bucket, of which only the bucket on the boundary is refined.
No document is sorted, and since the draws are fixed, a smaller mix is part of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowloom.llm.columns import count_words, null_safe_key, unpack_row, pack_row
from rowloom.operators.joins import join_materialized_dimension, select_join_keys
from rowloom.sources.scratch import materialize

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def _sample_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _SAMPLE_HASH_BITS)


@dataclass(frozen=True)
class MixPlan:
    """The decisions for one budget. ``thresholds`` has one row per source."""

    thresholds: DataFrame
    id_col: str
    source_col: str
    seed: int

    def count_copies(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``, replacing columns of those names."""
        results = {name: F.col(name) for name in ("source_size", "target", "copies")}
        return unpack_row(self._decided(docs), **results)

    def take(self, docs: DataFrame) -> DataFrame:
        """The mix itself: every row, with all its columns, as many times as it is taken."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return unpack_row(self._decided(docs).select("row", repeats))

    def _decided(self, docs: DataFrame) -> DataFrame:
        keyed = docs.select(null_safe_key(self.source_col).alias("stratum"), pack_row())
        is_drawn = _sample_hash(F.col("row")[self.id_col], self.seed) < F.col(
            "threshold"
        )
        planned = join_materialized_dimension(keyed, self.thresholds, "stratum")
        return planned.withColumn("copies", F.col("epochs") + is_drawn.cast("int"))


class Mixer:
    """Measures a corpus once, and plans any number of mixes from the stored measures.

    ``size`` is what budgets count, by default the words of ``text``. A null or empty text has size
    0, and a text is never cut, however long: a source misses its target by at most half of the one
    document on the boundary, which is left out on a tie. Null is a source like any other. Rows with
    the same id, null included, all count and are taken together. An empty table gives empty mixes.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        *,
        id_col: str = "doc_id",
        source_col: str = "source",
        seed: int = 0,
    ):
        self._id_col = id_col
        self._source_col = source_col
        self._seed = seed
        size = (
            count_words("text")
            if size is None
            else F.coalesce(size.cast("bigint"), F.lit(0))
        )
        self.sizes = materialize(
            docs.select(id_col, source_col, size.alias("size")), "sizes"
        )
        totals = self.sizes.groupBy(source_col).agg(F.sum("size").alias("source_size"))
        self.sources = materialize(totals, "sources")
        self.total_size = self.sources.agg(F.sum("source_size")).first()[0] or 0

    def plan(
        self, weights: DataFrame, budgets: Sequence[float], max_repeats: float
    ) -> list[MixPlan]:
        """One mix for each budget, shared out by each source's ``weight`` in ``weights``.

        A target stops at ``max_repeats`` times its source's size, and the excess goes to the other
        sources by weight. A source without a positive weight gets nothing.
        """
        stratum = null_safe_key(self._source_col).alias("stratum")
        given = weights.groupBy(stratum).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = self.sources.select(stratum, "source_size").join(
            given, "stratum", "left"
        )
        limits = {
            "weight": F.greatest("weight", F.lit(0.0)),
            "cap": F.col("source_size") * float(max_repeats),
        }
        targets = _compute_targets(
            materialize(weighted.withColumns(limits), "weights"), budgets
        )
        draw = _sample_hash(F.col(self._id_col), self._seed).alias("draw")
        plans = materialize(
            _find_thresholds(self.sizes.select(stratum, draw, "size"), targets), "mix"
        )
        return [
            MixPlan(
                plans.filter(F.col("mix_no") == number),
                self._id_col,
                self._source_col,
                self._seed,
            )
            for number in range(len(budgets))
        ]


def _compute_targets(sources: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Per source and mix: the ``target``, its whole ``epochs`` and the ``rest`` to be drawn."""
    levels = F.array(*(F.lit(_size_per_weight(sources, budget)) for budget in budgets))
    target = F.least("cap", F.col("level") * F.col("weight"))
    wanted = F.round(target).cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    return sources.select("*", F.posexplode(levels).alias("mix_no", "level")).select(
        "stratum",
        "mix_no",
        "source_size",
        target.alias("target"),
        F.call_function("div", wanted, size).alias("epochs"),
        (wanted % size).alias("rest"),
    )


def _size_per_weight(sources: DataFrame, budget: float) -> float:
    """What one unit of weight is worth once the capped sources have passed on their excess."""
    level, n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= level * F.col("weight")
        now_capped, spent, open_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if now_capped <= n_capped or not open_weight:
            return level
        level = (budget - spent) / open_weight
        n_capped = now_capped


def _find_thresholds(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Narrow each boundary down, twelve bits at a time, until it holds a single draw."""
    mix = ["stratum", "mix_no"]
    boundaries = targets.filter("rest > 0").select(
        *mix, "rest", F.lit(0).alias("bucket")
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        draws = draws.withColumn("bucket", F.shiftright("draw", shift))
        boundaries = materialize(_refine_boundaries(boundaries, draws), "boundaries")
        if boundaries.filter("lowest < highest").isEmpty():
            break
        place = ["stratum", "bucket"]
        draws = materialize(
            draws.join(select_join_keys(boundaries, place), place, "left_semi"), "draws"
        )
    is_nearer_with_it = 2 * F.col("rest") > F.col("size")
    found = boundaries.select(
        *mix, (F.col("lowest") + is_nearer_with_it.cast("int")).alias("edge")
    )
    threshold = F.coalesce("edge", F.lit(0)).alias("threshold")
    planned = targets.join(found, mix, "left")
    return planned.select(*mix, "source_size", "target", "epochs", threshold)


def _refine_boundaries(boundaries: DataFrame, draws: DataFrame) -> DataFrame:
    """The finer bucket in which each ``rest`` runs out, and how much of it is left there."""
    histogram = draws.groupBy("stratum", "bucket").agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    inside = histogram.withColumn("parent", F.shiftright("bucket", _BUCKET_BITS)).join(
        boundaries.select("stratum", "mix_no", "rest", F.col("bucket").alias("parent")),
        ["stratum", "parent"],
    )
    # The window holds one row per bucket, however many documents the source has.
    so_far = F.sum("size").over(
        Window.partitionBy("stratum", "mix_no").orderBy("bucket")
    )
    reached = inside.withColumn("rest", F.col("rest") - (so_far - F.col("size")))
    return reached.filter("0 <= rest AND rest < size").drop("parent")
