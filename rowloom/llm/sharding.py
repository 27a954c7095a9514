"""Stratified sharding: equal-sized shards that preserve the corpus's source proportions.

Each source's rows are ordered by a seeded hash and given evenly spaced fractional ranks between 0
and 1. Sorting by that rank interleaves the sources, so every contiguous range has the same source
mix. The shards are consecutive ranges of this ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.llm.columns import null_safe_key, unpack_row, pack_row
from rowloom.operators.joins import join_dimension
from rowloom.operators.ordering import number_rows, with_ordinal
from rowloom.sources.scratch import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (position in the shard), both zero-based without gaps.

    Shard sizes differ by at most one row. Both rankings use range-partitioned sorts, so a large
    source spans many tasks. Only row numbers are sorted: the full rows are materialized once and
    shuffled at most once, to join their assignments. Text length and missing text have no effect.

    Null sources and ids are treated as ordinary values. Duplicate rows each get a slot, and ties
    are broken by the other columns, so the result depends only on the rows and the seed. With fewer
    rows than shards, some shards are empty. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    hashed_df = docs.select(
        null_safe_key(source_col).alias("stratum"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
        F.monotonically_increasing_id().alias("number"),
        pack_row(),
    )
    rows_df = materialize(hashed_df, "drawn")
    ranked_df = with_ordinal(
        rows_df,
        ["draw", "content"],
        group=["stratum"],
        keep=["stratum", "number"],
        name="rank",
    )
    with_counts_df = join_dimension(
        ranked_df, rows_df.groupBy("stratum").count(), "stratum"
    )
    fractional_rank_df = with_counts_df.withColumn(
        "fraction", (F.col("rank") + 0.5) / F.col("count")
    )
    global_order = number_rows(
        fractional_rank_df, ["fraction", "stratum"], keep=["number"]
    )
    indexed_df = rows_df.select("number", "row").join(global_order.rows(), "number")

    n_rows = F.lit(max(global_order.n_rows, 1))
    ordinal = F.col("ordinal")
    shard = F.call_function("div", ordinal * n_shards, n_rows)
    shard_start = F.call_function(
        "div", shard * n_rows + (n_shards - 1), F.lit(n_shards)
    )
    return unpack_row(indexed_df, shard=shard.cast("int"), slot=ordinal - shard_start)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, in ``slot`` order when files are sorted by name."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
