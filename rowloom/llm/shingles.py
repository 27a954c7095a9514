"""Convert texts to sets of hashed word n-grams (shingles)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 2 << 20


def with_shingles(
    df: DataFrame, ngram_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace the non-null ``text`` column with ``fingerprint``, ``size`` and ``shingles``.

    The 128-bit fingerprint and the size describe the full shingle set. ``shingles`` contains the
    64-bit hashes in the lowest ``sample_fraction`` of the hash range, in ascending order.
    """
    max_hash = round(sample_fraction * 2**64) - 2**63 - 1

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            hash_sets = shingle_sets(batch["text"], ngram_size)
            sampled = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in hash_sets
            ]
            offsets = np.cumsum([0, *map(len, sampled)], dtype=np.int32)
            shingles = pa.ListArray.from_arrays(offsets, np.concatenate(sampled))
            yield (
                batch.append_column(
                    "fingerprint", pa.array(map(xxhash.xxh3_128_digest, hash_sets))
                )
                .append_column("size", pa.array(map(len, hash_sets)))
                .append_column("shingles", shingles)
                .drop_columns("text")
            )

    passthrough_fields = [f"{name} {dtype}" for name, dtype in df.drop("text").dtypes]
    shingle_fields = ["fingerprint binary", "size bigint", "shingles array<bigint>"]
    return df.mapInArrow(
        shingle_batches, ", ".join(passthrough_fields + shingle_fields)
    )


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A non-blank text with fewer than ``ngram_size`` words produces a single shingle.
    """
    word_hashes, end_offsets = _word_hashes(texts)
    ngram_hashes = _window_hashes(word_hashes, ngram_size)
    hash_sets, start = [], 0
    for end in end_offsets.tolist():
        if end - start >= ngram_size:
            hashes = np.sort(ngram_hashes[start : end - ngram_size + 1])
            hash_sets.append(
                hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
            )
        else:
            hash_sets.append(
                _window_hashes(word_hashes[start:end], max(end - start, 1))
            )
        start = end
    return hash_sets


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of lowercased word hashes and each text's end offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat_tokens = tokens.flatten().cast(pa.binary())
    encoded = flat_tokens.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Leading or trailing whitespace produces an empty token.
    empty_idx = np.flatnonzero(pc.binary_length(flat_tokens).to_numpy() == 0)
    ends = tokens.offsets.to_numpy()[1:]
    return hashes[
        np.delete(encoded.indices.to_numpy(), empty_idx)
    ], ends - empty_idx.searchsorted(ends)


def _window_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
