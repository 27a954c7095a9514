"""Removing lines that recur across documents, with built-in functions only.

Lines are counted as 128-bit hashes. The texts themselves move at most once, to meet the positions
that they lose, and not at all if those positions are few enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.reuse import bind
from rowloom.llm.columns import (
    ascii_lower,
    null_to_empty,
    row_key,
    split_lines,
    strip_whitespace,
    unpack_row,
    pack_row,
)
from rowloom.operators.joins import join_materialized_dimension
from rowloom.session import get_shuffle_partitions
from rowloom.sources.scratch import materialize, materialize_steps

_HASH = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame,
    *,
    min_docs: int = 3,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each line that ``min_docs`` documents hold from all but the one with the largest id.

    Lines are compared without surrounding white space and with A to Z in lower case, and those that
    are then shorter than ``min_chars`` always stay. Every row comes back with its text replaced,
    with ``n_lines`` as it came and with ``n_dropped``.

    A null or empty text is one empty line and comes back empty, like a text that loses every line.
    The work is linear in the length of a text. Rows with the same id count as one document, so
    repeating a row changes nothing but the number of rows; null is the smallest id. Other columns
    pass through unless a result has their name.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("key"), pack_row())
    text = null_to_empty(F.col("row")[text_col])

    def find_positions() -> DataFrame:
        lines = _hash_lines(keyed, F.col("row")[id_col], text, min_chars)
        return _positions_to_drop(materialize(lines, "lines"), min_docs)

    positions = materialize_steps(docs.sparkSession, find_positions, "dropped-lines")
    dropped = F.col("dropped")
    remaining = bind(split_lines(text), lambda lines: _remove_lines(lines, dropped))
    n_breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unpack_row(
        join_materialized_dimension(keyed, positions, "key", "left"),
        **{text_col: F.when(dropped.isNull(), text).otherwise(remaining)},
        n_lines=n_breaks.cast("bigint") + 1,
        n_dropped=F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint"),
    )


def _hash_lines(
    keyed: DataFrame, doc_id: Column, text: Column, min_chars: int
) -> DataFrame:
    lines = keyed.select(
        "key",
        doc_id.alias("id"),
        F.posexplode(split_lines(text)).alias("position", "line"),
    )
    normalised = ascii_lower(strip_whitespace("line"))
    return lines.filter(F.length(strip_whitespace("line")) >= min_chars).select(
        "key",
        "id",
        "position",
        *(F.xxhash64(F.lit(half), normalised).alias(half) for half in _HASH),
    )


def _positions_to_drop(lines: DataFrame, min_docs: int) -> DataFrame:
    """``(key, dropped)`` for the documents that lose a line.

    The holders of a line are salted by their id, so a line that is everywhere is counted and
    joined in many tasks, and its counts of distinct documents per salt simply add up.
    """
    n_salts = get_shuffle_partitions(lines.sparkSession)
    salted = lines.withColumn("salt", F.pmod(F.hash("id"), F.lit(n_salts)))
    per_salt = salted.groupBy(*_HASH, "salt").agg(
        F.count_distinct("id").alias("n_ids"),
        F.max(F.isnull("id").cast("int")).alias("has_null_id"),
        F.max("id").alias("keeper"),
    )
    per_line = per_salt.groupBy(*_HASH).agg(
        F.sum(F.col("n_ids") + F.col("has_null_id")).alias("n_docs"),
        F.max("keeper").alias("keeper"),
        F.collect_list("salt").alias("salts"),
    )
    common = per_line.filter(F.col("n_docs") >= min_docs).select(
        *_HASH, "keeper", F.explode("salts").alias("salt")
    )
    lost = salted.join(common, [*_HASH, "salt"]).filter(
        ~F.col("id").eqNullSafe(F.col("keeper"))
    )
    return lost.groupBy("key").agg(F.collect_set("position").alias("dropped"))


def _remove_lines(lines: Column, positions: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")
