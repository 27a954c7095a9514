"""Block joins between two vector tables, comparing each pair of blocks with one matrix product.

Row pairs are never materialized: a kernel receives two blocks and emits only the selected results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowloom.functions.numeric import ceil_div
from rowloom.operators.pinned import MaterializedTable
from rowloom.session import limit_batch_bytes, get_parallelism, get_shuffle_partitions
from rowloom.similarity.matrices import (
    row_slices,
    group_indices_by_value,
    to_list_array,
    to_matrix,
    vector_bytes,
)
from rowloom.sources.tables import empty_frame

Batches = Iterable[pa.RecordBatch]
Kernel = Callable[[pa.RecordBatch, pa.RecordBatch], Batches]

# At this many rows per side, a tile's compute cost outweighs its shuffle cost.
TILE_ROWS = 4096
MAX_TILE_BYTES = 64 << 20


def max_tile_rows(width: int) -> int:
    """Return the maximum number of vectors a task should load for one side of a tile."""
    return MAX_TILE_BYTES // vector_bytes(width)


def block_join(
    left: DataFrame,
    right: MaterializedTable,
    kernel: Kernel,
    schema: str,
    *,
    key: str | None = None,
    combine: Callable[[Batches], Batches] = iter,
    left_rows: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to blocks that cover each left-right row pair exactly once.

    If ``key`` is given, only rows with the same join key are paired. A small right side is
    broadcast to avoid shuffling the left side, and ``combine`` can then aggregate each task's
    output. Otherwise, this falls back to ``tile_join``.
    """
    if not right.is_small:
        return tile_join(
            left, right.frame, kernel, schema, key=key, left_rows=left_rows
        )
    if not right.n_rows:
        return empty_frame(left.sparkSession, schema)
    limit_batch_bytes(left.sparkSession)
    right_broadcast = right.broadcast

    def join_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        right_blocks = _split_by_key(_as_batch(right_broadcast.value), key)
        for batch in batches:
            for key_value, left_block in _split_by_key(batch, key).items():
                if key_value in right_blocks:
                    yield from kernel(left_block, right_blocks[key_value])

    candidates = right.prune(left, key) if key else left
    return candidates.mapInArrow(
        lambda batches: combine(join_partition(batches)), schema
    )


def tile_join(
    left: DataFrame,
    right: DataFrame,
    kernel: Kernel,
    schema: str,
    *,
    key: str | None = None,
    left_rows: int | None = None,
    right_rows: int | None = None,
) -> DataFrame:
    """Run a ``block_join`` between two large DataFrames. Each input is read twice.

    Each side is hash-partitioned on its first column into stripes of roughly the given size, per
    join key if there is one. Each left-right pair of stripes forms a tile, so a hot key is split
    into many groups of bounded size.
    """
    left_rows = left_rows or TILE_ROWS
    right_rows = right_rows or TILE_ROWS
    columns = left.columns, right.columns
    if key:
        stripe_counts = _count_stripes_per_key(left, right, key, left_rows, right_rows)
        left, right = left.join(stripe_counts.join_side, key), right.join(
            stripe_counts.join_side, key
        )
        n_left = F.col("_n_left")
        n_right = F.col("_n_right")
        n_tiles = (
            stripe_counts.frame.agg(F.sum(n_left.cast("bigint") * n_right)).first()[0]
            or 1
        )
    else:
        n_left = max(1, math.ceil(left.count() / left_rows))
        n_right = max(1, math.ceil(right.count() / right_rows))
        n_left, n_right, n_tiles = F.lit(n_left), F.lit(n_right), n_left * n_right
    tile_keys = [*([key] if key else []), "_left", "_right"]
    n_tasks = _n_tasks(left.sparkSession, n_tiles)
    left = _replicate(left, columns[0][0], "_left", n_left, "_right", n_right)
    right = _replicate(right, columns[1][0], "_right", n_right, "_left", n_left)
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def join_tile(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        if not len(left_tile) or not len(right_tile):
            return empty_table
        blocks = _as_batch(left_tile.select(columns[0])), _as_batch(
            right_tile.select(columns[1])
        )
        result_batches = list(kernel(*blocks))
        return pa.Table.from_batches(result_batches) if result_batches else empty_table

    groups = [
        df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys) for df in (left, right)
    ]
    return groups[0].cogroup(groups[1]).applyInArrow(join_tile, schema)


def _n_tasks(spark: SparkSession, n_tiles: int) -> int:
    """Choose a task count with few tiles per task, since even small tiles are CPU-intensive."""
    return min(
        4 * n_tiles, max(get_shuffle_partitions(spark), 32 * get_parallelism(spark))
    )


def _count_stripes_per_key(
    left: DataFrame, right: DataFrame, key: str, left_rows: int, right_rows: int
) -> MaterializedTable:
    def count_stripes(df: DataFrame, stripe_rows: int, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            ceil_div(F.count("*"), stripe_rows).cast("int").alias(output_col)
        )

    counts = count_stripes(left, left_rows, "_n_left").join(
        count_stripes(right, right_rows, "_n_right"), key
    )
    return MaterializedTable(counts, row_bytes=64)


def _replicate(
    df: DataFrame,
    id_col: str,
    stripe_col: str,
    n_stripes: Column,
    other_stripe_col: str,
    n_other_stripes: Column,
) -> DataFrame:
    return df.select(
        "*",
        F.pmod(F.xxhash64(id_col), n_stripes).cast("int").alias(stripe_col),
        F.explode(F.sequence(F.lit(0), n_other_stripes - 1)).alias(other_stripe_col),
    ).drop("_n_left", "_n_right")


def _as_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _split_by_key(
    batch: pa.RecordBatch, key: str | None
) -> dict[int | None, pa.RecordBatch]:
    if key is None:
        return {None: batch}
    return {
        value: batch.take(indices)
        for value, indices in group_indices_by_value(batch[key].to_numpy()).items()
    }


def add_up(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum ``(key, array)`` rows element-wise by key, keeping one row per key in memory."""
    keys = sums = schema = None
    for batch in filter(len, batches):
        values = to_matrix(batch.column(1))
        width = values.shape[1]
        if schema is None:
            keys = batch.column(0)[:0]
            sums = np.zeros(0)
            schema = batch.schema
        # Dictionary encoding follows first-seen order, so existing keys keep their indices.
        encoded_keys = pa.concat_arrays([keys, batch.column(0)]).dictionary_encode()
        offsets = encoded_keys.indices.to_numpy()[len(keys) :].astype(np.intp) * width
        keys = encoded_keys.dictionary
        if n_new := len(keys) * width - len(sums):
            sums = np.pad(sums, (0, n_new))
        for rows in row_slices(*values.shape):
            np.add.at(
                sums,
                (offsets[rows, None] + np.arange(width)).ravel(),
                values[rows].ravel(),
            )
    if schema is not None:
        yield pa.record_batch(
            [keys, to_list_array(sums.reshape(len(keys), -1))], schema=schema
        )


def sum_arrays(partial_sums: DataFrame) -> DataFrame:
    """Merge the per-task partial sums from ``add_up`` into one total per key."""
    return partial_sums.repartition(partial_sums.columns[0]).mapInArrow(
        add_up, partial_sums.schema
    )
