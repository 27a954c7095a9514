"""Generated numeric series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def linspace(
    spark: SparkSession, start: float, stop: float, n_points: int
) -> DataFrame:
    """Return ``(point_no, x)`` evenly spaced from ``start`` to ``stop``, with exact endpoints."""
    point_no = F.col("id")
    n_steps = max(n_points - 1, 1)
    interpolated = point_no * float(stop - start) / n_steps + float(start)
    x = F.when(point_no == n_steps, float(stop)).otherwise(interpolated)
    return spark.range(n_points).select(point_no.alias("point_no"), x.alias("x"))
