"""Row-wise arithmetic on array columns, in double precision."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowloom.functions.reuse import bind


def _elementwise(
    a: Column, b: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    # Check the lengths, since zip_with pads the shorter array with nulls.
    combined = F.zip_with(
        a, b, lambda x, y: combine(x.cast("double"), y.cast("double"))
    )
    return F.when(F.array_size(a) == F.array_size(b), combined)


def add(a: Column, b: Column) -> Column:
    """Return the element-wise sum, or null if the lengths differ."""
    return _elementwise(a, b, operator.add)


def multiply(a: Column, b: Column) -> Column:
    """Return the element-wise product, or null if the lengths differ."""
    return _elementwise(a, b, operator.mul)


def total(values: Column) -> Column:
    """Return the sum of the elements, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def dot(a: Column, b: Column) -> Column:
    """Return the unnormalized dot product, or null if the lengths differ."""
    return total(multiply(a, b))


def mean_and_std(values: Column, *, integers: bool = False) -> Column:
    """Return the mean and population standard deviation as ``struct<mean, std>``.

    Both fields are null if the array is empty or contains a null. The standard deviation is
    computed on offsets from the first element, so a large common offset causes no precision loss.
    Set ``integers`` for 64-bit values, which a double cannot represent exactly: their sum and
    offsets are then computed as decimals.
    """
    numeric_type = "decimal(38,0)" if integers else "double"
    size = F.array_size(values)
    first = F.get(values, 0)
    value_sum = F.aggregate(
        values, F.lit(0).cast(numeric_type), lambda acc, value: acc + value
    )

    def compute_std(offsets: Column) -> Column:
        def sum_squared_diffs(mean: Column) -> Column:
            return F.aggregate(
                offsets, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )

        return F.sqrt(
            F.try_divide(
                bind(F.try_divide(total(offsets), size), sum_squared_diffs), size
            )
        )

    offsets = F.transform(
        values, lambda value: (value.cast(numeric_type) - first).cast("double")
    )
    return F.struct(
        F.try_divide(value_sum.cast("double"), size).alias("mean"),
        bind(offsets, compute_std).alias("std"),
    )
