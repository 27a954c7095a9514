"""The ``.warc.zst`` file format: WARC 1.1 records in Zstandard frames with a shared dictionary.

The dictionary is stored in a skippable frame at the start of the file. Each record is a separate
frame, so it can be decompressed independently given its offset and the dictionary.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic number of the skippable frame that the WARC Zstandard format reserves for the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D

_FRAME_HEADER = "<II"
_END_OF_RECORD = b"\r\n\r\n"
# Dictionary training needs a minimum number of samples and gains nothing from a long sample's tail.
_MIN_SAMPLES = 16
_MAX_SAMPLE_BYTES = 128 << 10
_MIN_DICTIONARY_BYTES = 1 << 10


def train_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on one or more records, sized to a fraction of the input."""
    samples = [record[:_MAX_SAMPLE_BYTES] for record in records]
    dict_size = max(_MIN_DICTIONARY_BYTES, min(max_bytes, sum(map(len, samples)) // 16))
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, f=18, split_point=1.0
    )


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = dictionary.as_bytes()
    return struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(content)) + content


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, _END_OF_RECORD])


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a seekable file."""
    magic, dict_size = struct.unpack(
        _FRAME_HEADER, archive.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("The archive does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive.read(dict_size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, not {version[:40]!r}")
        fields = parse_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def parse_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse WARC or HTTP headers up to the first empty line, keyed by lowercase field name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields
