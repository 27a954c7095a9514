"""Decode downloaded pages whose declared character sets may be missing, unknown or wrong."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHARSET = rb"""charset\s*+=\s*+["']?+([\w.:-]++)"""
_HEADER_CHARSET_RE = re.compile(_CHARSET, re.IGNORECASE)
_META_CHARSET_RE = re.compile(rb"<meta\s[^<>]*?" + _CHARSET, re.IGNORECASE)
# Python registers these as codecs, but they are escaping schemes rather than character sets.
_UNSUPPORTED_ENCODINGS = frozenset(
    "idna punycode raw-unicode-escape undefined unicode-escape utf-7".split()
)


def _candidate_encodings(body: bytes, content_type: str) -> Iterator[str]:
    yield from (
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    for match in (
        _HEADER_CHARSET_RE.search(content_type.encode()),
        _META_CHARSET_RE.search(body),
    ):
        if match:
            yield match[1].decode()
    yield "utf-8"


def decode_page(body: bytes, content_type: str | None) -> str:
    """Decode a page, trying the byte order mark, header charset, meta charset and UTF-8 in order.

    If strict decoding fails for all of them, as with a truncated page, fall back to the first
    supported encoding and replace undecodable bytes.
    """
    for errors, encoding in product(
        ("strict", "replace"), _candidate_encodings(body, content_type or "")
    ):
        try:
            if codecs.lookup(encoding).name not in _UNSUPPORTED_ENCODINGS:
                return body.decode(encoding, errors)
        except (LookupError, UnicodeError):
            continue
    raise AssertionError("UTF-8 with replacement decodes anything")


def decode_page_column(body: Column, content_type: Column) -> Column:
    """Apply ``decode_page`` to a binary column, preserving nulls."""

    def decode(bodies: pa.Array, content_types: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), content_types.to_pylist())
        return pa.array(
            [None if b is None else decode_page(b, c) for b, c in pairs], pa.string()
        )

    return F.arrow_udf(decode, "string")(body, content_type)
