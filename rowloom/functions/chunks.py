"""Recursive text chunking on paragraph, line and word boundaries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowloom.functions.text import ASCII_WHITESPACE

# Paragraph, line and word boundaries. Text without any of them is split between code points.
SEPARATORS = ("\n\n", "\n", " ")


def _find_split_offsets(
    text: str, separators: Sequence[str]
) -> tuple[Sequence[int], Sequence[str]]:
    """Return split offsets for the first separator present, and the remaining finer separators.

    The offsets include the start and end of the text.
    """
    for position, separator in enumerate(separators):
        if separator in text:
            first_len, *other_lens = map(len, text.split(separator))
            ends = accumulate(
                (length + len(separator) for length in other_lens), initial=first_len
            )
            return [0, *ends] if first_len else list(ends), separators[position + 1 :]
    return range(len(text) + 1), ()


def _iter_chunks(
    text: str, size: int, overlap: int, separators: Sequence[str]
) -> Iterator[str]:
    """Yield chunks by sliding a window over the split offsets, binary searching for each end."""
    if len(text) <= size:
        yield text
        return
    offsets, finer_separators = _find_split_offsets(text, separators)
    last = len(offsets) - 1
    start = 0
    while start < last:
        end = bisect_right(offsets, offsets[start] + size, start) - 1
        if end == start:
            yield from _iter_chunks(
                text[offsets[start] : offsets[start + 1]],
                size,
                overlap,
                finer_separators,
            )
            start += 1
            continue
        yield text[offsets[start] : offsets[end]]
        if end == last:
            return
        min_start_offset = max(offsets[end] - overlap, offsets[end + 1] - size)
        start = bisect_left(offsets, min_start_offset, start, end)


def split_text(text: str | None, size: int, overlap: int = 0) -> list[str]:
    """Split text into trimmed, non-empty chunks of at most ``size`` code points."""
    spans = _iter_chunks(text or "", size, overlap, SEPARATORS)
    return [chunk for span in spans if (chunk := span.strip(ASCII_WHITESPACE))]


def text_chunks(text: Column | str, size: int = 500, overlap: int = 0) -> Column:
    """Split a text column into an array of chunks.

    Segments between separators are packed greedily, and oversized segments are split on the next
    finer separator. Consecutive chunks overlap by whole segments, up to ``overlap`` code points.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap must lie between 0 and {size - 1}, not at {overlap}"
        )

    def split(texts: pa.Array) -> pa.Array:
        chunks = [split_text(value, size, overlap) for value in texts.to_pylist()]
        return pa.array(chunks, pa.list_(texts.type))

    return F.arrow_udf(split, "array<string>")(text)
