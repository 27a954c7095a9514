"""Equi-joins that broadcast based on measured size and salt hot keys to handle skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.session import get_broadcast_budget, get_slice_count
from rowloom.sources.scratch import materialize

# Per-row overhead in a hash relation, and the size of a fixed-width field.
_ROW_BYTES = 32
_FIELD_BYTES = 8


def _fits_in_memory(df: DataFrame) -> bool:
    """Check the uncompressed size against the broadcast budget; on-disk size can be far smaller."""
    row_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_budget(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the broadcast budget."""
    return F.broadcast(df) if _fits_in_memory(df) else df


def select_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select a materialized table's keys for semi and anti joins, broadcasting them if they fit."""
    keys_df = df.select(*keys)
    return F.broadcast(keys_df) if _fits_in_memory(keys_df) else keys_df.distinct()


def find_hot_keys(
    key_counts: DataFrame, n_rows: int, min_rows: int = 1
) -> dict[Any, int]:
    """Given ``(key, count)`` rows, map each hot key to the number of tasks to split it across.

    A key is hot when its count exceeds both ``min_rows`` and one of ``get_slice_count`` equal
    slices of ``n_rows``, so the driver always collects fewer keys than there are slices.
    """
    rows_per_slice = max(min_rows, n_rows / get_slice_count(key_counts.sparkSession))
    hot_key_counts = key_counts.filter(key_counts[1] > rows_per_slice).collect()
    return {key: math.ceil(count / rows_per_slice) for key, count in hot_key_counts}


def salts_per_key(key: str, hot_keys: Mapping[Any, int]) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot.

    Spark map lookups are linear scans. Rounding the counts up to powers of two groups the keys
    into a few tiers instead, each requiring a single hash set lookup.
    """
    keys_by_salt_count = defaultdict(list)
    for value, n_salts in hot_keys.items():
        keys_by_salt_count[1 << (n_salts - 1).bit_length()].append(value)
    cases = [
        F.when(F.col(key).isin(values), n_salts)
        for n_salts, values in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.when(F.isnull(key), hot_keys.get(None, 1)), F.lit(1))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large, skewed fact table to a smaller dimension: inner, left, left_semi or left_anti.

    The dimension is broadcast if its measured size fits the budget. Otherwise, each hot key is
    salted across several tasks, and only the dimension rows for those keys are replicated.
    """
    return join_materialized_dimension(
        facts, materialize(dimension, "dimension"), key, how
    )


def join_materialized_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_dimension``, for a dimension that is already materialized and cheap to read twice.

    Pass ``keys_from`` to detect hot keys in a cheaper-to-scan table with the same keys as ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the replicated dimension rows")
    if _fits_in_memory(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    key_source = keys_from or facts
    hot_keys = find_hot_keys(key_source.groupBy(key).count(), key_source.count())
    if not hot_keys:
        return facts.join(dimension, key, how)
    n_salts = salts_per_key(key, hot_keys)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted = facts.withColumn("_salt", F.pmod(F.spark_partition_id(), n_salts))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def filter_new_records(
    batch: DataFrame, history: DataFrame, key: str, pruning_col: str | None = None
) -> DataFrame:
    """Return the rows of a materialized batch whose key is not in a much larger history table.

    A plain anti join would shuffle the entire history, so it is first filtered to the batch's keys.
    ``pruning_col`` defaults to the key. It must be non-null and determined by the key, and should
    tend to increase over time. History files outside the batch's range of that column are skipped.
    """
    pruning_col = pruning_col or key
    pruned = history.filter(
        F.col(pruning_col).between(
            *batch.agg(F.min(pruning_col), F.max(pruning_col)).first()
        )
    )
    existing_keys = pruned.select(key).join(
        select_join_keys(batch, [key]), key, "left_semi"
    )
    return batch.join(existing_keys, key, "left_anti")
