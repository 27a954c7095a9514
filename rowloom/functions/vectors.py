"""Checks on embedding vectors, written without lambdas so that they compile to generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_invalid_components(vector: Column) -> Column:
    """Whether a component is null, NaN or infinite. Null and empty vectors are not damaged."""
    # array_contains is null where it finds nothing but meets a null, and NaN is the largest value.
    low_or_null = F.coalesce(
        F.array_contains(vector, F.expr("float('-inf')")), vector.isNotNull()
    )
    high = F.coalesce(F.array_max(vector) >= F.expr("float('inf')"), F.lit(False))
    return low_or_null | high


def is_valid_vector(vector: Column, width: int) -> Column:
    """Whether the vector has exactly ``width`` components, all finite. Never null."""
    return F.array_size(vector).eqNullSafe(width) & ~has_invalid_components(vector)


def is_zero(vector: Column) -> Column:
    """Whether the vector has components and all are 0. Never null."""
    flat = F.array_min(vector).eqNullSafe(0.0) & F.array_max(vector).eqNullSafe(0.0)
    return flat & ~has_invalid_components(vector)


def rejection_reason(vector: Column, width: int) -> Column:
    """Why the vector is unusable, or null if it is usable."""
    return (
        F.when(vector.isNull(), "no_vector")
        .when(F.array_size(vector) != width, "wrong_width")
        .when(has_invalid_components(vector), "bad_component")
    )
