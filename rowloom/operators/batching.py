"""Split ordered rows into numbered batches."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowloom.functions.numeric import floor_div
from rowloom.functions.reuse import bind
from rowloom.operators.ordering import Numbering, with_ordinal
from rowloom.session import get_slice_count

# Column holding the start ordinal of a row's slice within its group. Batches never span slices.
SLICE = "_slice"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": f"{_TIMESTAMP_FORMAT}XXX",
}


def assign_batches(
    df: DataFrame,
    key: str,
    batch_size: int,
    *,
    group: Sequence[str] = (),
    name: str = "batch_no",
) -> DataFrame:
    """Number batches of ``batch_size`` rows from 0 in each group, ordered by the unique ``key``.

    Only the keys are sorted at first, to split large groups into even slices of whole batches. The
    wide rows are then shuffled once, by group and ``SLICE``, and keep that partitioning downstream.
    """
    sliced = df.withColumn(
        SLICE, _lookup_slice(df.select(*group, key), group, key, batch_size)
    )
    row_offset = F.row_number().over(Window.partitionBy(*group, SLICE).orderBy(key)) - 1
    return sliced.withColumn(name, floor_div(F.col(SLICE) + row_offset, batch_size))


def _lookup_slice(
    keys_df: DataFrame, group: Sequence[str], key: str, batch_size: int
) -> Column:
    """Look up each row's slice start. There are fewer than ``n_slices`` boundaries in total."""
    n_slices = get_slice_count(keys_df.sparkSession)
    rows_per_slice = batch_size * max(
        1, math.ceil(keys_df.count() / n_slices / batch_size)
    )
    ordinal = F.col("ordinal")
    sort_key = F.struct(*group, key)
    numbered = with_ordinal(keys_df, [key], group=group)
    boundaries = numbered.filter((ordinal > 0) & (ordinal % rows_per_slice == 0))
    sorted_boundaries = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("place"), ordinal))
    )

    def get_slice_start(boundary: Column) -> Column:
        group_matches = [
            boundary.place[column].eqNullSafe(F.col(column)) for column in group
        ]
        return F.when(
            reduce(operator.and_, group_matches, boundary.isNotNull()), boundary.ordinal
        ).otherwise(0)

    floor_boundary = _find_floor_boundary(
        _collect_as_literal(boundaries.agg(sorted_boundaries)), n_slices, sort_key
    )
    return bind(floor_boundary, get_slice_start)


def _collect_as_literal(scalar_df: DataFrame) -> Column:
    """Collect a single-value DataFrame as a literal, since subqueries are not allowed in lambdas."""
    (json_value,) = scalar_df.select(
        F.to_json(scalar_df[0], _TIMESTAMP_OPTIONS)
    ).first()
    return F.from_json(
        F.lit(json_value), scalar_df.schema[0].dataType, _TIMESTAMP_OPTIONS
    )


def _find_floor_boundary(
    boundaries: Column, max_boundaries: int, sort_key: Column
) -> Column:
    """Binary search the ascending ``boundaries`` for the last one at or before ``sort_key``."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundaries, index + step - 1).place <= sort_key
        return F.when(can_advance, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(max_boundaries.bit_length()))]
    return F.get(boundaries, F.aggregate(F.lit(steps), F.lit(0), advance) - 1)


def select_chunks(
    numbering: Numbering,
    chunk_size: int,
    *,
    start_chunk: int = 0,
    max_rows: int | None = None,
) -> DataFrame:
    """Return rows with ``ordinal`` and ``chunk_id``, from ``start_chunk`` up to ``max_rows``.

    ``max_rows`` counts from the start of chunk 0, so a resumed run stops where the original would.
    """
    df = numbering.rows(start_chunk * chunk_size, max_rows)
    return df.withColumn("chunk_id", floor_div(F.col("ordinal"), chunk_size))
