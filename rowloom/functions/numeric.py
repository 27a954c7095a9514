"""Scalar arithmetic and aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return whether the number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(number), number)


def floor_div(count: Column, size: int) -> Column:
    """Return the batch index of item ``count`` by integer division, exact for all 64-bit counts."""
    return F.call_function("div", count, F.lit(size))


def ceil_div(count: Column, size: int) -> Column:
    """Return the number of batches needed for ``count`` items, rounding up."""
    return floor_div(count + (size - 1), size)


def population_std(number: Column) -> Column:
    """Return a group's population standard deviation, exactly 0 when all values are equal."""
    return F.when(F.max(number) - F.min(number) == 0, 0.0).otherwise(
        F.stddev_pop(number)
    )
