"""Materialization of tables that are usually, but not always, small (e.g. queries, centroids)."""

from __future__ import annotations

import sys
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.session import get_broadcast_budget
from rowloom.sources.scratch import materialize

# Above this size, an IN list costs more to plan and evaluate than predicate pushdown saves in I/O.
MAX_PUSHED_VALUES = 10_000


def _collect_within_limit(df: DataFrame, max_text_bytes: int) -> pa.Table | None:
    """Collect to Arrow, or return None if any row's text exceeds ``max_text_bytes``.

    Oversized rows are replaced with null on the executors, so they never reach the driver.
    """
    text_cols = [
        name for name, dtype in df.dtypes if "string" in dtype or "binary" in dtype
    ]
    if not text_cols:
        return df.toArrow()
    n_bytes = F.octet_length(
        F.concat_ws("", *(df[name].cast("string") for name in text_cols))
    )
    row = F.struct("*").cast(df.schema.toNullable())
    (rows,) = (
        df.select(F.when(n_bytes <= max_text_bytes, row).alias("row")).toArrow().columns
    )
    return None if rows.null_count else pa.table(rows.flatten(), names=df.columns)


def _collect_if_small(
    df: DataFrame, row_bytes: int, max_rows: int | None
) -> pa.Table | None:
    budget = get_broadcast_budget(df.sparkSession)
    row_limit = min(budget // row_bytes, 1 << 30)
    if max_rows is not None and max_rows > row_limit:
        return None
    if max_rows is None:
        rows = _collect_within_limit(df.limit(row_limit + 1), row_bytes)
    else:
        rows = _collect_within_limit(df, budget // max(max_rows, 1))
    within_budget = (
        rows is not None and len(rows) <= row_limit and rows.nbytes <= budget
    )
    return rows.combine_chunks() if within_budget else None


class MaterializedTable:
    """A table materialized in memory if it fits the broadcast budget, otherwise in scratch storage.

    The collect is capped at the number of ``row_bytes``-sized rows that fit the budget, and skips
    rows whose text exceeds the per-row share. A table that exceeds these limits is recomputed, so
    pass a known upper bound as ``max_rows`` for expensive tables: if that many rows cannot fit,
    the table is written directly to scratch storage.
    """

    def __init__(self, df: DataFrame, row_bytes: int, max_rows: int | None = None):
        self.spark = df.sparkSession
        self.schema = df.schema
        self._rows = _collect_if_small(df, row_bytes, max_rows)
        self.is_small = self._rows is not None
        self._stored = None if self.is_small else materialize(df, "pinned")

    @classmethod
    def stored(cls, df: DataFrame) -> MaterializedTable:
        """Materialize a table known to be large directly to scratch storage."""
        return cls(df, row_bytes=1, max_rows=sys.maxsize)

    @cached_property
    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self._rows) if self.is_small else self._stored

    @cached_property
    def n_rows(self) -> int:
        return len(self._rows) if self.is_small else self._stored.count()

    @cached_property
    def broadcast(self) -> Broadcast:
        """The rows as a broadcast Arrow table, for use on executors."""
        if not self.is_small:
            raise ValueError("The table exceeds the broadcast budget")
        return self.spark.sparkContext.broadcast(self._rows)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint only if it is small."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def prune(self, other: DataFrame, key: str) -> DataFrame:
        """Filter ``other`` on an integer join key so that its scan can skip non-matching data."""
        if not self.is_small or not pa.types.is_integer(self._rows[key].type):
            return other
        values = self._rows[key].unique().drop_null()
        if not 0 < len(values) <= MAX_PUSHED_VALUES:
            return other
        return other.filter(f"`{key}` IN ({', '.join(map(str, values.to_pylist()))})")
