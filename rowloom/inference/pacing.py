"""Cluster-wide request rate limiting.

The rate is divided among a few tasks, each of which throttles itself. Since so few tasks would run
for days on a large table, it is sent in waves of a few minutes, each persisted before the next.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.session import get_parallelism
from rowloom.sources.files import SharedPath
from rowloom.sources.scratch import scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quota:
    """A cluster-wide request rate limit.

    At most ``per_second * t + 2 * max_tasks`` requests start in any t-second window. Each task runs
    up to ``in_flight`` concurrent requests, and a lost task wastes at most ``wave_seconds`` of its
    share. Keep ``spark.speculation`` off, since a duplicated task would use its share twice.
    """

    per_second: float = 1.0
    in_flight: int = 16
    max_tasks: int = 24
    wave_seconds: float = 600.0

    def __post_init__(self) -> None:
        if min(self.per_second, self.in_flight, self.max_tasks, self.wave_seconds) <= 0:
            raise ValueError(f"All parts of a quota must be positive: {self}")

    @property
    def requests_per_wave(self) -> int:
        return math.ceil(self.per_second * self.wave_seconds)

    def n_tasks(self, spark: SparkSession) -> int:
        return min(get_parallelism(spark), self.max_tasks, math.ceil(self.per_second))


class RateLimiter:
    """Limits a task to one request every ``interval`` seconds across all of its threads."""

    def __init__(
        self,
        interval: float,
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self._interval = interval
        self._clock = clock
        self._sleep = sleep
        self._lock = threading.Lock()
        # Delay the first request so that retried and subsequent tasks also respect the rate limit.
        self._due = clock() + interval

    def wait(self) -> None:
        with self._lock:
            self._sleep(max(0.0, self._due - self._clock()))
            self._due = max(self._due + self._interval, self._clock())


def send_in_waves(
    df: DataFrame, send: Callable[[DataFrame], DataFrame], n_waves: int, *keys: str
) -> DataFrame:
    """Apply ``send`` to ``df`` in sequential waves. Rows with equal ``keys`` share a wave."""
    if n_waves <= 1:
        return send(df)
    spark = df.sparkSession
    staging_path = scratch_path(spark, "waiting")
    output_path = scratch_path(spark, "answered")
    partitioned = df.repartition(n_waves, *keys).withColumn(
        "_wave", F.spark_partition_id()
    )
    partitioned.write.partitionBy("_wave").parquet(staging_path)
    waves = [
        name
        for name in SharedPath(spark, staging_path).children()
        if name.startswith("_wave=")
    ]
    for wave_number, wave in enumerate(waves, 1):
        wave_df = spark.read.schema(df.schema).parquet(f"{staging_path}/{wave}")
        send(wave_df).write.mode("append").parquet(output_path)
        log.info("Sent wave %d of %d", wave_number, len(waves))
    return spark.read.parquet(output_path)
