"""BPE encoding and decoding with a ``tokenizers`` vocabulary, using tree concatenation.

A long text is repeatedly halved, ignoring word boundaries, into short segments. These leaves are
encoded in parallel as separate rows. Adjacent segments are then merged pairwise up the tree. Each
boundary is repaired by re-encoding a window around it, which grows until it matches both sides.
The ids are identical to those from encoding the whole text at once. A short text is a single leaf.

Ids are packed as little-endian unsigned 32-bit integers, which training loaders memory-map.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowloom.llm.columns import null_to_empty

TOKEN_ID = np.dtype("<u4")
SEGMENT_CHARS = 16_384

# Minimum number of tokens a window must share with each side of a segment boundary.
_MIN_MATCHING_TOKENS = 4
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 40
_BATCH_ROWS = 256
# Normalizers and split patterns that tokenize each whitespace-delimited word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _WORDWISE_SPLIT,
)


class _WordCache(dict):
    """Caches the packed token ids of recent words, since most words in a corpus are repeats."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word.decode())
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _encodes_words_independently(definition: dict) -> bool:
    """Check whether the tokenizer is known to drop whitespace and use no context across it."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
        in _WORDWISE_SPLITTERS
        and not any(
            c.isspace()
            for token in definition["added_tokens"]
            for c in token["content"]
        )
    )


class Codec:
    """An executor-side tokenizer. It does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        settings = json.loads(definition)
        self._words = (
            _WordCache(self._encode_whole)
            if _encodes_words_independently(settings)
            else None
        )
        n_ids = max(tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(map(tokenizer.id_to_token, range(n_ids)), pa.string())
        # The window must be wide enough to contain a special token split across a boundary.
        self._first_reach = 4 * max(
            [8, *(len(t["content"]) for t in settings["added_tokens"])]
        )

    def encode(self, text: str) -> np.ndarray:
        if self._words is None:
            return np.frombuffer(self._encode_whole(text), TOKEN_ID)
        words = text.encode().split()
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), TOKEN_ID)

    def decode(self, encoded: Sequence[np.ndarray]) -> pa.Array:
        """Decode each sequence of token ids to text, including special tokens."""
        if self._tokenizer.decoder is not None:
            decode = self._tokenizer.decode
            return pa.array(
                [decode(ids.tolist(), skip_special_tokens=False) for ids in encoded]
            )
        # Without a decoder, join the tokens with spaces.
        offsets = pa.array(accumulate(map(len, encoded), initial=0), pa.int32())
        tokens = self._tokens.take(np.concatenate(encoded))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")

    def concatenate(
        self, segments: Sequence[tuple[str, np.ndarray]]
    ) -> tuple[str, np.ndarray]:
        """Merge consecutive, separately encoded segments into the full text and its token ids."""
        if len(segments) == 1:
            return segments[0]
        middle = len(segments) // 2
        left, left_ids = self.concatenate(segments[:middle])
        right, right_ids = self.concatenate(segments[middle:])
        radius = self._first_reach
        while (ids := self._mend(left, left_ids, right, right_ids, radius)) is None:
            radius *= 2
        return left + right, ids

    def _mend(
        self,
        left: str,
        left_ids: np.ndarray,
        right: str,
        right_ids: np.ndarray,
        radius: int,
    ) -> np.ndarray | None:
        """Merge two encodings by re-encoding ``radius`` characters on each side of the boundary.

        Returns None if the window is too narrow. A sequence is a valid BPE encoding if and only if
        every adjacent token pair is, so two encodings can be spliced wherever they have the same
        token at the same position.
        """
        before, after = left[-radius:], right[:radius]
        window = self.encode(before + after)
        head = self.encode(before)
        tail = self.encode(after)
        n_head = _common_prefix_length(head, window)
        n_tail = _common_prefix_length(tail[::-1], window[n_head:][::-1])
        left_overlap = (
            n_head + _common_prefix_length(head[::-1], left_ids[::-1]) - len(head)
        )
        right_overlap = n_tail + _common_prefix_length(tail, right_ids) - len(tail)
        if radius < len(left) and not _is_stable_boundary(
            left_overlap, before[radius // 2 :]
        ):
            return None
        if radius < len(right) and not _is_stable_boundary(
            right_overlap, after[: radius // 2]
        ):
            return None
        prefix_ids = left_ids[: len(left_ids) - (len(head) - n_head)]
        suffix_ids = right_ids[len(tail) - n_tail :]
        return np.concatenate(
            [prefix_ids, window[n_head : len(window) - n_tail], suffix_ids]
        )

    def _encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID).tobytes()


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:length] != b[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _is_stable_boundary(n_common_tokens: int, boundary_text: str) -> bool:
    # Normalization reorders a run of combining marks as a unit, so the window must include its end.
    has_non_mark = any(unicodedata.category(char)[0] != "M" for char in boundary_text)
    return has_non_mark and n_common_tokens >= _MIN_MATCHING_TOKENS


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    """Broadcast the tokenizer and return a getter that caches one codec per Python worker."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    with_decoded: bool = False,
    leaf_chars: int = SEGMENT_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and return its id, ``n_tokens`` and packed ``token_ids``.

    ``with_decoded`` adds the text ``decoded`` from those ids, which saves a second pass through
    ``decode_texts``. Only texts longer than ``leaf_chars`` are shuffled.

    A null or empty text has no tokens and decodes to an empty string. Each input row produces one
    output row, even with null ids or duplicate rows, and empty input produces empty output. Other
    columns are ignored.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        F.col(id_col).alias("id"), null_to_empty(text_col).alias("text")
    )
    id_field = f"id {texts.schema['id'].dataType.simpleString()}"
    schema = (
        f"{id_field}, n_tokens bigint, token_ids binary"
        + ", decoded string" * with_decoded
    )

    def build_columns(ids: pa.Array, encoded: list[np.ndarray]) -> dict[str, pa.Array]:
        columns = {
            "id": ids,
            "n_tokens": pa.array(map(len, encoded)),
            "token_ids": _pack(encoded),
        }
        return columns | (
            {"decoded": get_codec().decode(encoded)} if with_decoded else {}
        )

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            encoded = list(map(get_codec().encode, batch["text"].to_pylist()))
            yield pa.record_batch(build_columns(batch["id"], encoded))

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            encoded = map(get_codec().encode, batch["text"].to_pylist())
            yield batch.append_column("token_ids", _pack(encoded))

    def merge_segments(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        encoded_segments = list(
            zip(group["text"].to_pylist(), _unpack(group["token_ids"]))
        )
        _, encoded = get_codec().concatenate(encoded_segments)
        return pa.table(
            build_columns(group["id"][:1], [encoded]) | {"count": group["count"][:1]}
        )

    is_long = F.length("text") > leaf_chars
    segments = _explode_segments(texts.filter(is_long), leaf_chars)
    encoded_long = (
        segments.mapInArrow(
            encode_segments, segments.withColumn("token_ids", F.lit(b"")).schema
        )
        .groupBy("id", "text_hash")
        .applyInArrow(merge_segments, f"{schema}, count bigint")
        .withColumn("count", F.explode(F.sequence(F.lit(1), "count")))
    )
    encoded_short = texts.filter(~is_long).mapInArrow(encode_short_texts, schema)
    return encoded_short.unionByName(encoded_long.drop("count")).withColumnRenamed(
        "id", id_col
    )


def decode_texts(
    encoded: DataFrame,
    tokenizer_file: str,
    *,
    ids_col: str = "token_ids",
    name: str = "decoded",
) -> DataFrame:
    """Add or replace column ``name`` with the decoded text. Null ids decode to an empty string."""
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)

    def decode(packed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [get_codec().decode(_unpack(ids)) for ids in _split_batches([packed])]
        )

    return encoded.withColumn(name, F.arrow_udf(decode, "string")(ids_col))


def _explode_segments(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Return one row per segment, shuffled across the cluster, with a ``count`` of source rows."""
    segments = texts.select(
        "id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(_split_into_segments(F.col("text"), leaf_chars)).alias(
            "position", "text"
        ),
    )
    return segments.groupBy(*segments.columns).count()


def _split_into_segments(text: Column, leaf_chars: int) -> Column:
    """Split text in one regex pass; ``substring`` would rescan from the start for each segment."""
    depth = F.ceil(F.log2(F.length(text) / leaf_chars))
    length = F.ceil(F.length(text) / F.pow(2, depth))
    return F.regexp_extract_all(text, F.format_string("(?s).{1,%d}+", length), 0)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _BATCH_ROWS)
            for start in range(0, len(batch), _BATCH_ROWS)
        )


def _pack(encoded: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([ids.tobytes() for ids in encoded], pa.binary())


def _unpack(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(ids or b"", TOKEN_ID) for ids in packed.to_pylist()]
