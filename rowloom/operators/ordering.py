"""Rank and number rows without shuffling a whole table or skewed group into a single partition."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowloom.operators.pinned import MaterializedTable
from rowloom.sources.scratch import materialize

Order = Sequence[Column | str]

POSITION = "_position"
# monotonically_increasing_id() stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33
# Typical size of a run's key, such as a file name, plus its offset.
_RUN_BYTES = 256


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, with a zero-based rank.

    Spark applies the limit to each group before the shuffle, so a skewed group shuffles at most
    ``limit`` rows per task. This only applies to small limits; larger ones use a distributed sort.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(pushdown_threshold):
        ranked = with_ordinal(df, order, group=group, name=rank).filter(
            F.col(rank) < limit
        )
        return ranked.withColumn(rank, F.col(rank).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ranked = df.withColumn(rank, row_number).filter(F.col(rank) <= limit)
    return ranked.withColumn(rank, F.col(rank) - 1)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``recency_cols`` descending with nulls last."""
    order = [F.desc(name) for name in recency_cols]
    return top_per_group(df, keys, order, 1, rank="_rank").drop("_rank")


def select_row_range(df: DataFrame, order: Order, start: int, stop: int) -> DataFrame:
    """Return the rows in ``[start, stop)`` when sorted by ``order``, with their ``ordinal``.

    Each task keeps its first ``stop`` rows and a single task merges them, so this suits shallow
    pagination. For deep pagination, call ``number_rows`` once and read ranges from the result.
    """
    ordinal = F.row_number().over(Window.orderBy(*order)).cast("bigint") - 1
    numbered = df.orderBy(*order).limit(stop).withColumn("ordinal", ordinal)
    return numbered.filter(F.col("ordinal") >= start)


def with_ordinal(
    df: DataFrame,
    order: Order,
    *,
    group: Sequence[str] = (),
    keep: Sequence[Column | str] = ("*",),
    name: str = "ordinal",
) -> DataFrame:
    """Add a consecutive, zero-based row number within each ``group``, sorted by ``order``.

    Rows are range-partitioned, so a group may span many partitions, then materialized once to fix
    the sampled boundaries. Only the ``keep`` columns are written. ``order`` should break all ties.
    """
    if not group:
        return number_rows(df, order, keep).rows(name=name)
    materialized = materialize(
        sort_with_positions(df, [*group, *order], keep), "sorted"
    )
    runs = materialized.withColumn("_run", F.shiftright(POSITION, _ROW_BITS))
    return number_runs(runs, group, "_run", name)


def number_rows(
    df: DataFrame, order: Order, keep: Sequence[Column | str] = ("*",)
) -> Numbering:
    """Sort and materialize the rows once so that any range of ordinals can be read."""
    return Numbering(materialize(sort_with_positions(df, order, keep), "sorted"))


def sort_with_positions(
    df: DataFrame, order: Order, keep: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Sort the rows and add a position column encoding the partition ID and row offset.

    Materialize the result before passing it to ``Numbering``.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.select(*keep, F.monotonically_increasing_id().alias(POSITION))


class Numbering:
    """Gapless ordinals for stored ``sort_with_positions`` rows, from one count per task."""

    def __init__(self, materialized: DataFrame):
        self._stored = materialized
        self._task = F.shiftright(POSITION, _ROW_BITS).cast("int")
        row_counts = dict(materialized.groupBy(self._task).count().collect())
        ordered_counts = (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        )
        self._offsets = list(accumulate(ordered_counts, initial=0))
        self.n_rows = sum(row_counts.values())

    def rows(
        self, start: int = 0, stop: int | None = None, name: str = "ordinal"
    ) -> DataFrame:
        """Return the rows with ordinals in ``[start, stop)``, skipping files outside that range."""
        df = self._stored
        if start:
            df = df.filter(F.col(POSITION) >= self._position(start))
        if stop is not None:
            df = df.filter(F.col(POSITION) < self._position(stop))
        partition_offsets = F.from_json(
            F.lit(json.dumps(self._offsets)), "array<bigint>"
        )
        row_offset = F.col(POSITION).bitwiseAND((1 << _ROW_BITS) - 1)
        return df.withColumn(name, partition_offsets[self._task] + row_offset).drop(
            POSITION
        )

    def _position(self, ordinal: int) -> int:
        partition_id = bisect_right(self._offsets, ordinal) - 1
        return (partition_id << _ROW_BITS) + ordinal - self._offsets[partition_id]


def number_runs(
    materialized: DataFrame,
    group: Sequence[str],
    run_col: str,
    name: str,
    full_df: DataFrame | None = None,
) -> DataFrame:
    """Number the rows within groups that are stored as multiple runs of consecutive positions.

    The window processes one row per run and the join key includes the run, so neither is skewed.
    If only a subset of the rows was materialized, pass the complete set as ``full_df``.
    """
    keys = [*group, run_col]
    runs = (full_df or materialized).groupBy(*keys)
    runs = runs.agg(F.min(POSITION).alias("first"), F.count("*").alias("size"))
    rows_before = F.sum("size").over(
        Window.partitionBy(*group).orderBy(run_col)
    ) - F.col("size")
    # A struct key makes the join null-safe for null group values.
    join_key = F.struct(*keys).alias("_key")
    offsets = runs.select(join_key, (rows_before - F.col("first")).alias("_shift"))
    joined = materialized.select("*", join_key).join(
        MaterializedTable(offsets, _RUN_BYTES).join_side, "_key"
    )
    numbered = joined.withColumn(name, F.col(POSITION) + F.col("_shift"))
    return numbered.drop("_key", "_shift", run_col, POSITION)


def sort_evenly(df: DataFrame, order: Order) -> DataFrame:
    """Sort for writing, salting the sort key so that a hot key can span several tasks and files."""
    # Unlike a random salt, the input partition ID is stable across task retries.
    salted = df.withColumn("_salt", F.spark_partition_id())
    return (
        salted.repartitionByRange(*order, "_salt")
        .drop("_salt")
        .sortWithinPartitions(*order)
    )
