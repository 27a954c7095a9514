"""Call an external service for DataFrame rows, with batching, rate limiting and failure isolation.

Spark retries lost tasks, so a request may be sent more than once. Every action on the result may
resend all requests, so materialize it before reusing it.
"""

from __future__ import annotations

import itertools
import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from rowloom.inference.pacing import RateLimiter, Quota, send_in_waves
from rowloom.session import limit_batch_bytes

# Responses can be far larger than their inputs, so emit them in batches of about this many rows.
_RESPONSE_BATCH_ROWS = 512
_PAYLOAD = "_payload"

# A record batch and the row indices of each request within it.
_RequestBatch = tuple[pa.RecordBatch, list[Sequence[int]]]


@dataclass(frozen=True)
class SizeBasedBatching:
    """Groups adjacent rows into requests of up to ``size`` rows. Null payloads are not sent."""

    size: int

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"A request holds at least one row, not {self.size}")

    @property
    def keys(self) -> tuple[str, ...]:
        return ()

    def n_waves(self, df: DataFrame, quota: Quota) -> int:
        return math.ceil(df.count() / self.size / quota.requests_per_wave)

    def arrange(self, df: DataFrame, n_tasks: int | None) -> DataFrame:
        return df.repartition(n_tasks) if n_tasks else df

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_RequestBatch]:
        for batch in batches:
            indices = np.flatnonzero(batch[_PAYLOAD].is_valid()).tolist()
            starts = range(0, len(indices), self.size)
            yield batch, [indices[start : start + self.size] for start in starts]


@dataclass(frozen=True)
class FixedRequests:
    """Groups rows into requests by key, so that requests do not depend on the partitioning.

    Rows with the same value in the numeric ``key`` column form one request, sorted by the ``order``
    column. Set ``arranged`` if no request spans two partitions. This skips the shuffle and the
    split into waves, so under a quota the caller must pass at most one wave at a time.
    """

    key: str
    order: str
    arranged: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.key,)

    def n_waves(self, df: DataFrame, quota: Quota) -> int:
        if self.arranged:
            return 1
        n_requests = df.agg(F.approx_count_distinct(self.key)).first()[0]
        return math.ceil(n_requests / quota.requests_per_wave)

    def arrange(self, df: DataFrame, n_tasks: int | None) -> DataFrame:
        if self.arranged:
            partitioned = df.coalesce(n_tasks) if n_tasks else df
        else:
            partitioned = (
                df.repartition(n_tasks, self.key)
                if n_tasks
                else df.repartition(self.key)
            )
        return partitioned.sortWithinPartitions(self.key, self.order)

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_RequestBatch]:
        """Split batches by key, buffering the last request as it may continue in the next batch."""
        pending = None
        for batch in batches:
            rows = batch if pending is None else pa.concat_batches([pending, batch])
            starts = [
                0,
                *(np.flatnonzero(np.diff(rows[self.key].to_numpy())) + 1).tolist(),
            ]
            pending = rows.slice(starts[-1])
            yield rows.slice(0, starts[-1]), [
                range(*span) for span in itertools.pairwise(starts)
            ]
        if pending is not None:
            yield pending, [range(len(pending))]


@dataclass(frozen=True)
class Service:
    """An external service. ``connect()`` returns a batch function giving one result per input."""

    connect: Callable[[], Callable[[list], Sequence]]
    result_name: str
    result_type: DataType
    to_arrow: Callable[[list], pa.Array]


class _Response(NamedTuple):
    results: Sequence
    error: str | None
    started_us: int


def _send_request(
    call: Callable[[list], Sequence], pacer: RateLimiter | None, inputs: list
) -> _Response:
    if pacer:
        pacer.wait()
    started_us = time.time_ns() // 1000
    try:
        results = call(inputs)
        if len(results) != len(inputs):
            raise ValueError(f"got {len(results)} results for {len(inputs)} inputs")
    except Exception as error:
        return _Response(
            [None] * len(inputs), f"{type(error).__name__}: {error}", started_us
        )
    return _Response(results, None, started_us)


def _append_responses(
    batch: pa.RecordBatch,
    service: Service,
    responses: Iterable[tuple[Sequence[int], _Response, str]],
) -> pa.RecordBatch:
    outcomes: list[tuple[Any, ...]] = [(None, None, None, None)] * len(batch)
    for indices, response, request_id in responses:
        for i, result in zip(indices, response.results):
            outcomes[i] = (result, response.error, request_id, response.started_us)
    results, errors, request_ids, start_times = zip(*outcomes)
    return (
        batch.drop_columns(_PAYLOAD)
        .append_column(service.result_name, service.to_arrow(list(results)))
        .append_column("error", pa.array(errors, pa.string()))
        .append_column("request_id", pa.array(request_ids, pa.string()))
        .append_column("started_us", pa.array(start_times, pa.int64()))
    )


def _split_request_batches(batches: Iterable[_RequestBatch]) -> Iterator[_RequestBatch]:
    """Split batches into smaller ones at request boundaries."""
    for batch, requests in batches:
        start, chunk_requests = 0, []
        for indices in requests:
            if indices[0] - start >= _RESPONSE_BATCH_ROWS:
                yield batch[start : indices[0]], chunk_requests
                start, chunk_requests = indices[0], []
            chunk_requests.append([i - start for i in indices])
        yield batch[start:], chunk_requests


def _process_partition(
    batches: Iterable[_RequestBatch],
    service: Service,
    pacer: RateLimiter | None = None,
    map_fn: Callable = map,
) -> Iterator[pa.RecordBatch]:
    """Send a partition's requests over one connection. Empty partitions never connect."""
    send = None
    # The stage id keeps request ids unique across waves.
    context = TaskContext.get()
    request_ids = (
        f"{context.stageId()}-{context.partitionId()}-{n}" for n in itertools.count()
    )
    for batch, requests in _split_request_batches(batches):
        if len(batch):
            send = send or partial(_send_request, service.connect(), pacer)
            payloads = batch[_PAYLOAD].to_pylist()
            responses = map_fn(
                send, [[payloads[i] for i in indices] for indices in requests]
            )
            yield _append_responses(
                batch, service, zip(requests, responses, request_ids)
            )


def call_service(
    df: DataFrame,
    payload: Column,
    service: Service,
    requests: int | FixedRequests,
    quota: Quota | None = None,
) -> DataFrame:
    """Send each row's ``payload`` to the service, batching rows into requests by size or by key.

    Every row is returned with the service's result, ``error``, ``request_id`` and ``started_us``
    (epoch microseconds). An exception or a response of the wrong length fails only its own request.
    Runs eagerly if the quota requires multiple waves; otherwise the result is lazy.
    """
    limit_batch_bytes(df.sparkSession)
    batching = SizeBasedBatching(requests) if isinstance(requests, int) else requests
    n_tasks = quota.n_tasks(df.sparkSession) if quota else None
    schema = (
        StructType(list(df.schema.toNullable().fields))
        .add(service.result_name, service.result_type)
        .add("error", StringType())
        .add("request_id", StringType())
        .add("started_us", LongType())
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if quota is None:
            yield from _process_partition(batching.cut(batches), service)
            return
        with ThreadPoolExecutor(quota.in_flight) as pool:
            rate_limiter = RateLimiter(n_tasks / quota.per_second)
            yield from _process_partition(
                batching.cut(batches), service, rate_limiter, pool.map
            )

    def send(wave_df: DataFrame) -> DataFrame:
        return (
            batching.arrange(wave_df, n_tasks)
            .withColumn(_PAYLOAD, payload)
            .mapInArrow(run, schema)
        )

    # A stream is already split into micro-batches, so it needs no waves.
    if quota is None or df.isStreaming:
        return send(df)
    return send_in_waves(df, send, batching.n_waves(df, quota), *batching.keys)
