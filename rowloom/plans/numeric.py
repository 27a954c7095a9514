"""Array arithmetic, generated series and timestamp cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions import arrays
from rowloom.functions.times import add_seconds, format_micros, time_literal
from rowloom.sources.series import linspace
from rowloom.sources.tables import load_table

# A typical hand-written cutoff: no time zone, and more fractional digits than a timestamp supports.
EVENT_CUTOFF = "2024-01-15 15:35:00.00000000"


def compute_array_arithmetic(pairs: DataFrame) -> DataFrame:
    """Compute element-wise ``a + b`` and ``a * b``, and the mean and standard deviation of ``a``."""
    a, b = F.col("a"), F.col("b")
    status = (
        F.when(a.isNull() | b.isNull(), "missing")
        .when(F.array_size(a) != F.array_size(b), "unequal")
        .otherwise("ok")
    )
    is_integer_array = dict(pairs.dtypes)["a"] == "array<bigint>"
    return pairs.withColumn(
        "moments", arrays.mean_and_std(a, integers=is_integer_array)
    ).select(
        "pair_id",
        status.alias("status"),
        arrays.add(a, b).alias("sums"),
        arrays.multiply(a, b).alias("products"),
        F.col("moments.mean").alias("mean_a"),
        F.col("moments.std").alias("std_a"),
    )


def compute_trigger_times(
    events: DataFrame, cutoff: str, delay_seconds: int = 60
) -> DataFrame:
    """Return the events after ``cutoff``, each with a trigger time ``delay_seconds`` later."""
    event_time = F.col("ts").cast("timestamp_ntz")
    trigger_time = add_seconds(event_time, delay_seconds)
    return events.filter(event_time > time_literal(cutoff)).select(
        "event_id",
        format_micros(event_time).alias("ts_text"),
        trigger_time.alias("trigger_at"),
        format_micros(trigger_time).alias("trigger_text"),
    )


def array_arithmetic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sums, products, mean and population standard deviation for each array pair."""
    return compute_array_arithmetic(
        load_table(spark, data_dir, "array_pairs", spread=True)
    )


def sine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a sine curve from 0 to 10 at as many points as there are events."""
    n_points = load_table(spark, data_dir, "events").count()
    return linspace(spark, 0, 10, n_points).withColumn("y", F.sin("x"))


def event_trigger_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events after the cutoff, each with a trigger time one minute later."""
    return compute_trigger_times(load_table(spark, data_dir, "events"), EVENT_CUTOFF)
