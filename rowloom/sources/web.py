"""Download a table of URLs in multiple passes.

Each pass makes one request per pending download and materializes the responses. Retries and
redirects are therefore ordinary requests: they count towards the quota, and an executor failure
repeats only part of one pass. Responses come from the network or are replayed from a log.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from urllib.error import HTTPError
from urllib.parse import urljoin, urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowloom.functions.charsets import decode_page_column
from rowloom.functions.times import from_epoch_seconds
from rowloom.inference.pacing import Quota
from rowloom.inference.requests import Service, call_service
from rowloom.operators.joins import join_materialized_dimension
from rowloom.operators.ordering import latest_per_key, top_per_group
from rowloom.sources.scratch import materialize

# HTTP status codes that trigger a retry or a redirect.
RETRY_STATUSES = (408, 429, 500, 502, 503, 504)
REDIRECT_STATUSES = (301, 302, 303, 307, 308)

RESPONSE = pa.struct(
    {
        "status": pa.int32(),
        "location": pa.string(),
        "content_type": pa.string(),
        "body": pa.binary(),
    }
)

# Takes rows with an ``address`` and a zero-based ``attempt`` number. Adds ``started_us`` and either
# a ``response`` or an ``error``.
Transport = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DownloadPolicy:
    """Retry and redirect limits for downloads. Retries use exponential backoff.

    Only the listed ``schemes`` are allowed, so neither an input URL nor a redirect can read the
    executor's local files.
    """

    attempts: int = 3
    max_redirects: int = 10
    backoff_seconds: float = 1.0
    schemes: tuple[str, ...] = ("http", "https")


class _NoRedirects(HTTPRedirectHandler):
    def redirect_request(self, *_: object) -> None:
        return None


@dataclass(frozen=True)
class UrlFetcher:
    """Make one request and return its ``RESPONSE``. Raise if the body exceeds ``max_bytes``."""

    timeout_seconds: float = 30.0
    max_bytes: int | None = None
    user_agent: str = "rowloom"

    def __call__(self, url: str) -> dict:
        request = Request(url, headers={"User-Agent": self.user_agent})
        try:
            response = build_opener(_NoRedirects).open(
                request, timeout=self.timeout_seconds
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read(None if self.max_bytes is None else self.max_bytes + 1)
        if self.max_bytes is not None and len(body) > self.max_bytes:
            raise ValueError(f"the page has over {self.max_bytes} bytes")
        return {
            "status": response.status or 200,
            "location": response.headers["Location"],
            "content_type": response.headers["Content-Type"],
            "body": body,
        }


def make_network_transport(
    fetch: Callable[[str], dict] = UrlFetcher(), quota: Quota | None = None
) -> Transport:
    """Create a transport that calls ``fetch`` on the executors.

    Rows are not partitioned by host, which avoids skew from large sites.
    """

    def connect() -> Callable[[list[str]], list[dict]]:
        return lambda addresses: [fetch(address) for address in addresses]

    to_arrow = partial(pa.array, type=RESPONSE)
    service = Service(connect, "response", from_arrow_type(RESPONSE), to_arrow)
    return lambda df: call_service(
        df, F.col("address"), service, requests=1, quota=quota
    )


def make_replay_transport(
    responses: DataFrame, policy: DownloadPolicy = DownloadPolicy()
) -> Transport:
    """Create a transport that replays a log of ``response_id``, ``url`` and ``RESPONSE`` fields.

    Successive attempts for a URL get its recorded responses in order, then repeat the last one.
    """
    response_log = responses.select(
        "response_id", "url", F.struct(*RESPONSE.names).alias("response")
    )
    earliest = top_per_group(response_log, ["url"], ["response_id"], policy.attempts)
    attempts = F.explode(F.sequence("rank", F.lit(policy.attempts - 1)))
    keyed_df = earliest.withColumn("attempt", attempts).withColumn(
        "request", _request_key("url")
    )
    latest = latest_per_key(keyed_df, ["url", "attempt"], ["rank"])
    lookup_df = materialize(latest.select("request", "response"), "recording")

    def replay(requests: DataFrame) -> DataFrame:
        keyed_df = requests.withColumn("request", _request_key("address"))
        result_columns = {
            "error": F.when(F.isnull("response.status"), "no answer"),
            "started_us": F.unix_micros(F.current_timestamp()),
        }
        return (
            join_materialized_dimension(keyed_df, lookup_df, "request", "left")
            .withColumns(result_columns)
            .drop("request")
        )

    return replay


def download_pages(
    urls: DataFrame, transport: Transport, policy: DownloadPolicy = DownloadPolicy()
) -> DataFrame:
    """Download each row's ``url`` and add its ``html`` or ``error``.

    Also adds ``final_url``, ``status``, ``n_requests`` and ``fetched_at`` (UTC). Duplicate URLs
    are downloaded only once. ``urls`` is evaluated twice.
    """
    keyed_urls = urls.withColumn("_listed", F.coalesce("url", F.lit("")))
    counters = {name: F.lit(0) for name in ("attempt", "n_redirects", "n_requests")}
    pending = keyed_urls.select("_listed", F.col("_listed").alias("address")).distinct()
    pending = materialize(pending.withColumns(counters), "downloads")
    results = []
    is_allowed = F.lower(F.regexp_extract("address", r"\A([^:/]*):", 1)).isin(
        *policy.schemes
    )
    while True:
        responses = materialize(
            _classify_responses(transport(pending.where(is_allowed)), policy), "answers"
        )
        results += [
            _build_scheme_errors(pending.where(~is_allowed), policy),
            _get_final_results(responses),
        ]
        pending = _get_follow_up_requests(responses)
        highest_attempt = pending.agg(F.max("attempt")).first()[0]
        if highest_attempt is None:
            break
        time.sleep(policy.backoff_seconds * (2**highest_attempt // 2))
    pages = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    decoded = pages.withColumn(
        "html", decode_page_column(F.col("body"), F.col("content_type"))
    )
    materialized_pages = materialize(decoded.drop("body", "content_type"), "pages")
    return join_materialized_dimension(keyed_urls, materialized_pages, "_listed").drop(
        "_listed"
    )


def _request_key(url_column: str) -> Column:
    return F.concat_ws(" ", "attempt", url_column)


def _to_fetched_at(epoch_microseconds: Column) -> Column:
    seconds = epoch_microseconds.cast("decimal(20,0)") / 1_000_000
    return from_epoch_seconds(seconds).alias("fetched_at")


def _resolve_redirect_urls(addresses: pa.Array, locations: pa.Array) -> pa.Array:
    def resolve(address: str, location: str | None) -> str | None:
        try:
            return (
                location
                and urlsplit(urljoin(address, location))._replace(fragment="").geturl()
            )
        except ValueError:
            return None

    return pa.array(
        list(map(resolve, addresses.to_pylist(), locations.to_pylist())), pa.string()
    )


def _classify_responses(responses: DataFrame, policy: DownloadPolicy) -> DataFrame:
    """Set the ``retry`` flag, redirect ``target`` and ``error``, and increment ``n_requests``."""
    status = F.col("response.status")
    target = F.col("target")
    location = F.when(
        status.isin(*REDIRECT_STATUSES), F.nullif("response.location", F.lit(""))
    )
    can_redirect = F.col("n_redirects") < policy.max_redirects
    is_retryable = status.isNull() | status.isin(*RETRY_STATUSES)
    error = (
        F.when(
            target.isNotNull() & ~can_redirect,
            f"more than {policy.max_redirects} redirects",
        )
        .when(
            ~status.between(200, 299),
            F.concat(F.lit("HTTP status "), status.cast("string")),
        )
        .otherwise(F.col("error"))
    )
    resolved = responses.withColumn(
        "target", F.arrow_udf(_resolve_redirect_urls, "string")("address", location)
    )
    return resolved.withColumns(
        {
            "error": error,
            "target": F.when(can_redirect, target),
            "retry": is_retryable & (F.col("attempt") + 1 < policy.attempts),
            "n_requests": F.col("n_requests") + 1,
        }
    )


def _get_follow_up_requests(responses: DataFrame) -> DataFrame:
    retry = F.col("retry")
    return responses.where(retry | F.isnotnull("target")).select(
        "_listed",
        F.coalesce("target", "address").alias("address"),
        F.when(retry, F.col("attempt") + 1).otherwise(0).alias("attempt"),
        (F.col("n_redirects") + (~retry).cast("int")).alias("n_redirects"),
        "n_requests",
    )


def _get_final_results(responses: DataFrame) -> DataFrame:
    return responses.where(~F.col("retry") & F.isnull("target")).select(
        "_listed",
        F.col("address").alias("final_url"),
        "n_requests",
        "error",
        _to_fetched_at(F.col("started_us")),
        "response.status",
        "response.content_type",
        F.when(F.isnull("error"), F.coalesce("response.body", F.lit(b""))).alias(
            "body"
        ),
    )


def _build_scheme_errors(pending: DataFrame, policy: DownloadPolicy) -> DataFrame:
    return pending.select(
        "_listed",
        F.col("address").alias("final_url"),
        "n_requests",
        F.lit(f"the scheme is not one of {', '.join(policy.schemes)}").alias("error"),
        _to_fetched_at(F.unix_micros(F.current_timestamp())),
    )
