"""Tests for dictionary-compressed WARC archives. All pages and file corruption are synthetic."""

import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from rowloom.llm.warc import ArchiveOptions, read_warc, write_warc
from tests.llm.support import random_sentence, table, add_conflicting_columns
from tests.support import collect_sorted_rows, inject_task_failures

SCHEMA = "page_id bigint, url string, html string"
TEMPLATE = f"<html><nav>{random_sentence(150, 0)}</nav><p>{{}}</p></html>"
PAGES = [
    (n, f"https://site.example/{n}", TEMPLATE.format(random_sentence(20, n)))
    for n in range(1, 301)
]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "an archive"


def read_archive_frames(path):
    """Return an archive's Zstandard dictionary and compressed frames."""
    content = path.read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    remaining, frames = content[8 + dict_size :], []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        decompressor.decompress(remaining)
        frames.append(remaining[: len(remaining) - len(decompressor.unused_data)])
        remaining = decompressor.unused_data
    return dictionary, frames


def test_writes_one_frame_per_record_using_embedded_dictionary(spark, folder):
    pages_df = table(spark, PAGES, SCHEMA).coalesce(1)
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    (entry,) = write_warc(pages_df, str(folder), captured_at=captured_at).collect()
    dictionary, frames = read_archive_frames(folder / entry.archive)
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(frame) for frame in frames
    ]

    assert (entry.n_records, entry.n_bytes) == (
        300,
        (folder / entry.archive).stat().st_size,
    )
    assert (
        {zstandard.get_frame_parameters(f).dict_id for f in frames}
        == {dictionary.dict_id()}
        != {0}
    )
    for record, (_, url, html) in zip(records, PAGES, strict=True):
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert (
            f"WARC-Date: 2024-05-06T00:00:00Z\r\nWARC-Target-URI: {url}\r\n".encode()
            in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(f"\r\n\r\n{html}\r\n\r\n".encode())
    assert (
        entry.n_bytes < sum(len(zstandard.compress(record)) for record in records) / 2
    )


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_page_id(
    spark, folder, either_strategy
):
    payloads = ["é" * 50, "é" * 49 + "e", random_sentence(50, 1)]
    rows = [
        (n, f"https://site.example/{n}", payloads[n % 3]) for n in reversed(range(60))
    ]
    write_warc(table(spark, rows, SCHEMA), str(folder))
    records = read_warc(spark, str(folder)).collect()
    assert sorted(record.page_id for record in records) == list(range(60))
    for record in records:
        canonical_id = record.page_id % 3
        payload = payloads[canonical_id].encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        is_response = canonical_id in (1, record.page_id)
        expected = (
            ("response", None, payload)
            if is_response
            else ("revisit", canonical_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected


def test_writes_pages_exactly_once_with_archive_rollover_and_task_retries(
    spark, folder
):
    options = ArchiveOptions(archive_bytes=8000, training_bytes=10_000)
    manifest_df = write_warc(
        inject_task_failures(table(spark, PAGES, SCHEMA)), str(folder), options
    )
    assert manifest_df.count() > 6
    records_df = read_warc(spark, str(folder))
    assert (
        collect_sorted_rows(records_df.selectExpr("page_id", "url", "string(payload)"))
        == PAGES
    )


def test_read_fails_on_truncated_archive(spark, folder):
    (entry,) = write_warc(
        table(spark, PAGES[:5], SCHEMA).coalesce(1), str(folder)
    ).collect()
    path = folder / entry.archive
    path.write_bytes(path.read_bytes()[: -len(read_archive_frames(path)[1][-1])])
    with pytest.raises(Exception, match="4 records instead of 5"):
        read_warc(spark, str(folder)).collect()


def test_handles_edge_case_rows_and_conflicting_columns(spark, folder):
    duplicate_payload = random_sentence(30, 1)
    large_payload = "🌰 " * 2_000_000
    delimiter_payload = "\r\n\r\nWARC/1.1\r\n\0"
    rows = [
        (None, "u", duplicate_payload),
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: é", delimiter_payload),
    ]
    pages_df = table(
        spark,
        [
            *rows,
            (4, "u", large_payload),
            (5, "u", duplicate_payload),
            (5, "u", duplicate_payload),
        ],
        SCHEMA,
    )
    write_warc(add_conflicting_columns(pages_df), str(folder))
    records_df = read_warc(spark, str(folder))
    assert collect_sorted_rows(
        records_df.selectExpr("page_id", "url", "refers_to", "string(payload)")
    ) == [
        (None, "u", 5, None),
        (1, "about:blank", None, ""),
        (2, "about:blank", None, ""),
        (3, "a%20b%0D%0AX:%20%C3%A9", None, delimiter_payload),
        (4, "u", None, large_payload),
        *[(5, "u", None, duplicate_payload)] * 2,
    ]
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages_df, str(folder))


@pytest.mark.parametrize("rows", [[], [(0, None, None)]])
def test_round_trips_empty_and_single_row_tables(spark, folder, rows):
    write_warc(table(spark, rows, SCHEMA), str(folder))
    assert collect_sorted_rows(read_warc(spark, str(folder)).select("page_id")) == [
        row[:1] for row in rows
    ]
