"""Read and write pages as dictionary-compressed WARC archives.

Each task streams its pages into its own archives, training each archive's dictionary on its first
records. Archive names include a content hash, and an archive is only visible once it is complete.
The folder's ``manifest`` table is committed by Spark and lists the valid archives, so task retries
never duplicate a record.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowloom.llm import warc_format
from rowloom.operators.joins import join_dimension
from rowloom.sources.files import SharedPath

MANIFEST = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer settings. Payloads under ``min_revisit_bytes`` are not worth deduplicating."""

    min_revisit_bytes: int = 100
    archive_bytes: int = 256 << 20
    training_bytes: int = 2 << 20
    dictionary_bytes: int = 112 << 10
    level: int = 3


def write_warc(
    pages: DataFrame,
    folder: str,
    options: ArchiveOptions = ArchiveOptions(),
    *,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows in a new folder and return its manifest.

    Payloads are deduplicated: the page with the smallest ID is stored as a response record and its
    duplicates as revisit records. The folder must be accessible to both Spark and PyArrow.

    Null HTML becomes an empty payload, and long payloads are never truncated. A null or empty URL
    is written as ``about:blank``, and invalid URI characters are percent-encoded. A page with a
    null ID can be a revisit, but never the target of one. Duplicate rows produce duplicate records,
    and pages tied for the smallest ID are all responses. Other columns are ignored. Empty input
    produces no archives.
    """
    spark = pages.sparkSession
    uri = SharedPath(spark, folder).uri()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, warc_date) for page in _rows(batches))
        manifest_entries = []
        while training_records := _take_bytes(records, options.training_bytes):
            stem = f"pages-{TaskContext.get().partitionId():05d}-{len(manifest_entries):03d}"
            manifest_entries.append(
                _write_archive(training_records, records, uri, stem, options)
            )
        yield pa.RecordBatch.from_pylist(manifest_entries, MANIFEST)

    marked_pages = _mark_revisits(pages, options.min_revisit_bytes)
    marked_pages.mapInArrow(write_partition, from_arrow_schema(MANIFEST)).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive, n_records, n_bytes)`` for each archive in the folder's manifest."""
    return spark.read.schema(from_arrow_schema(MANIFEST)).parquet(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per WARC record, using the ``RECORDS`` schema.

    A revisit has a null ``payload`` but carries the full payload's length and digest, and the
    original page's ID in ``refers_to``. A corrupt or incomplete archive fails the job.
    """
    uri = SharedPath(spark, folder).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _rows(batches):
            yield from _read_archive(uri, entry["archive"], entry["n_records"])

    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartitionByRange(max(1, manifest.count()), "archive")
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(RECORDS))


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Replace each duplicate payload with a reference to its ``original`` page."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("n_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    candidate = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    by_digest = hashed_pages.where(F.col("n_bytes") >= min_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min(candidate).alias("original"), F.count("*").alias("n_pages")
    )
    joined = join_dimension(
        hashed_pages, originals.where("n_pages > 1"), "digest", "left"
    )
    is_response = F.isnull("original") | F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return joined.drop("n_pages").withColumns(
        {
            "payload": F.when(is_response, F.col("payload")),
            "original": F.when(~is_response, F.col("original")),
        }
    )


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 64) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _take_bytes(records: Iterator[bytes], n_bytes: int) -> list[bytes]:
    buffer = []
    for record in records:
        buffer.append(record)
        if (n_bytes := n_bytes - len(record)) <= 0:
            break
    return buffer


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['n_bytes']}\r\n\r\n"
    )
    return warc_format.format_record(
        fields, http_header.encode() + (page["payload"] or b"")
    )


def _write_archive(
    training_records: list[bytes],
    remaining_records: Iterator[bytes],
    uri: str,
    stem: str,
    options: ArchiveOptions,
) -> dict:
    """Write all ``training_records``, then ``remaining_records`` until the archive is full."""
    dictionary = warc_format.train_dictionary(
        training_records, options.dictionary_bytes
    )
    compressor = zstandard.ZstdCompressor(
        options.level, dictionary, write_checksum=True
    )
    fs, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    hasher = xxhash.xxh3_64()
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        n_bytes = archive.write(warc_format.dictionary_frame(dictionary))
        for n_records, record in enumerate(
            chain(training_records, remaining_records), start=1
        ):
            frame = compressor.compress(record)
            hasher.update(frame)
            n_bytes += archive.write(frame)
            if n_bytes >= options.archive_bytes and n_records >= len(training_records):
                break
    filename = f"{stem}-{hasher.hexdigest()}.warc.zst"
    fs.move(temp_path, f"{folder}/{filename}")
    return {"archive": filename, "n_records": n_records, "n_bytes": n_bytes}


def _read_archive(uri: str, filename: str, n_expected: int) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    rows, n_bytes, n_records = [], 0, 0
    with fs.open_input_file(f"{folder}/{filename}") as archive:
        for n_records, (fields, block) in enumerate(
            warc_format.parse_records(archive), start=1
        ):
            rows.append(_record_to_row(fields, block) | {"archive": filename})
            if (n_bytes := n_bytes + len(block)) >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS)
                rows, n_bytes = [], 0
    if n_records != n_expected:
        raise ValueError(
            f"{filename} holds {n_records} records instead of {n_expected}"
        )
    yield pa.RecordBatch.from_pylist(rows, RECORDS)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    http_message = io.BytesIO(block)
    http_fields = warc_format.parse_fields(http_message)
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_fields["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload": http_message.read() if fields["warc-type"] == "response" else None,
    }
