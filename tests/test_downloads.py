"""Offline tests for page downloads. All sites and responses are synthetic."""

import time
from datetime import UTC, datetime
from urllib.parse import urljoin

import pytest

from rowloom.functions.charsets import decode_page
from rowloom.inference.pacing import Quota
from rowloom.plans.pages import page_download, run_page_download
from rowloom.sources.tables import load_table
from rowloom.sources.web import (
    REDIRECT_STATUSES,
    RETRY_STATUSES,
    DownloadPolicy,
    UrlFetcher,
    download_pages,
    make_replay_transport,
    make_network_transport,
)
from tests.support import collect_sorted_rows


def url_table(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.mark.parametrize(
    "body, content_type, text",
    [
        ("мир".encode("koi8-r"), 'text/html; CHARSET="KOI8-R"', "мир"),
        (
            "<meta charset=windows-1251>мир".encode("cp1251"),
            None,
            "<meta charset=windows-1251>мир",
        ),
        (
            b"<META charset='latin-1'>\xe9",
            "text/html; charset=utf-8",
            "<META charset='latin-1'>é",
        ),
        ("é".encode(), "text/html; charset=no-such", "é"),
        (b"\\n", "text/html; charset=unicode_escape", "\\n"),
        (b"abcd", "text/html; charset=hex", "abcd"),
        ("é".encode("utf-16"), "text/html; charset=latin-1", "é"),
        ("aé".encode()[:-1], None, "a�"),
    ],
)
def test_decodes_page_with_first_valid_charset(body, content_type, text):
    assert decode_page(body, content_type) == text


def test_retries_only_transient_errors_and_follows_only_safe_redirects(spark):
    responses = [
        ("flaky", 503, None),
        ("flaky", None, None),
        ("flaky", 200, None),
        ("down", 503, None),
        ("gone", 404, None),
        ("gone", 200, None),
        ("a/moved", 301, "../flaky#top"),
        ("loop", 302, "//s/loop"),
        ("nowhere", 302, ""),
        ("sly", 302, "file:///private"),
    ]
    schema = "response_id int, url string, status int, location string"
    schema += ", content_type string, body binary"
    rows = [
        (n, f"http://s/{path}", *response, None, b"page")
        for n, (path, *response) in enumerate(responses)
    ]
    policy = DownloadPolicy(max_redirects=2, backoff_seconds=0)
    expected = {
        "http://s/flaky": (3, "page", None),
        "http://s/down": (3, None, "HTTP status 503"),
        "http://s/gone": (1, None, "HTTP status 404"),
        "http://s/silent": (3, None, "no answer"),
        "http://s/a/moved": (4, "page", None),
        "http://s/loop": (3, None, "more than 2 redirects"),
        "http://s/nowhere": (1, None, "HTTP status 302"),
        "http://s/sly": (1, None, "the scheme is not one of http, https"),
        None: (0, None, "the scheme is not one of http, https"),
    }
    transport = make_replay_transport(spark.createDataFrame(rows, schema), policy)
    pages = download_pages(
        url_table(spark, [*expected, *expected]), transport, policy
    ).collect()
    assert len(pages) == 2 * len(expected)
    assert {
        page.url: (page.n_requests, page.html, page.error) for page in pages
    } == expected


def test_retries_count_towards_rate_limit(spark, tmp_path):
    def respond_with_429(url):
        (tmp_path / str(time.time_ns())).touch()
        return {"status": 429}

    transport = make_network_transport(
        respond_with_429, Quota(per_second=20, max_tasks=1)
    )
    urls_df = url_table(spark, [f"http://s/{n}" for n in range(10)])
    download_pages(urls_df, transport, DownloadPolicy(backoff_seconds=0))
    request_times = sorted(int(path.name) / 1e9 for path in tmp_path.iterdir())
    assert (
        len(request_times) == 30
        and min(b - a for a, b in zip(request_times, request_times[6:])) >= 4 / 20
    )


def test_fetcher_returns_page_or_error(spark, tmp_path):
    urls = [
        "data:text/html;charset=latin-1,caf%E9",
        "data:text/html,far-too-long-a-page",
        "data:broken",
        (tmp_path / "private.txt").as_uri(),
    ]
    options = make_network_transport(UrlFetcher(max_bytes=10)), DownloadPolicy(
        attempts=1, schemes=("data",)
    )
    start_time = datetime.now(UTC).replace(tzinfo=None)
    downloaded_df = run_page_download(url_table(spark, urls), str(tmp_path), *options)
    pages = {row.url: row for row in downloaded_df.collect()}

    assert [pages[url].html for url in urls] == ["café", None, None, None]
    assert "over 10 bytes" in pages[urls[1]].error and "scheme" in pages[urls[3]].error
    assert len({page.fetch_id for page in pages.values()}) == 4
    assert (
        start_time
        <= pages[urls[0]].fetched_at
        <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_replayed_downloads_match_python_reference(spark, sample_dir):
    responses_by_url = {}
    for row in (
        load_table(spark, sample_dir, "url_responses").orderBy("response_id").collect()
    ):
        responses_by_url.setdefault(row.url, []).append(row)

    def download(url, attempt=0, n_redirects=0):
        if (
            not url.lower().startswith(("http:", "https:"))
            or url not in responses_by_url
        ):
            return None
        response = responses_by_url[url][: attempt + 1][-1]
        if response.status in (None, *RETRY_STATUSES):
            return download(url, attempt + 1, n_redirects) if attempt < 2 else None
        if (
            response.status in REDIRECT_STATUSES
            and response.location
            and n_redirects < 10
        ):
            return download(urljoin(url, response.location), 0, n_redirects + 1)
        return (
            decode_page(response.body or b"", response.content_type)
            if response.status < 300
            else None
        )

    url_rows = collect_sorted_rows(load_table(spark, sample_dir, "page_urls"))
    pages_df = page_download(spark, sample_dir)
    assert collect_sorted_rows(pages_df.select("fetch_id", "url", "html")) == [
        (*r, download(r[1])) for r in url_rows
    ]
    assert pages_df.filter("isnull(html) = isnull(error)").isEmpty()
