"""Spark session setup and concurrent job submission."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; every job also runs with Spark's defaults.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site per Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_BUDGET_KEY = "spark.rowloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BUDGET = 64 << 20

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 << 20


def get_session(
    app_name: str = "rowloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices a skewed table needs for hash partitioning to balance tasks."""
    return max(4 * get_shuffle_partitions(spark), 1024)


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return an operator's broadcast size limit in bytes. Larger tables are shuffled instead."""
    return int(spark.conf.get(BROADCAST_BUDGET_KEY, str(DEFAULT_BROADCAST_BUDGET)))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at ``DEFAULT_BATCH_BYTES`` unless the session already sets a limit.

    A Python worker needs several times its batch size in memory. Spark has no per-call option and
    reads this setting only at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, DEFAULT_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    inherit_properties = inheritable_thread_target
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inherit_properties(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
