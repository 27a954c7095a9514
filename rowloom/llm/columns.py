"""Built-in expressions that the corpus operators share.

White space is the six ASCII characters, a word is a run of anything else, and a null text is an
empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions.reuse import evaluate_once
from rowloom.functions.text import ASCII_WHITESPACE

_WORD = r"\S++"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(_WORD), 0)


def count_words(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def split_lines(text: Column | str) -> Column:
    """The pieces between line feeds; an empty text is one empty line."""
    return F.split(null_to_empty(text), "\n")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. ``lower`` is far faster, but only right for ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )


def null_safe_key(value: Column | str) -> Column:
    """A join key under which null is a group like any other."""
    return F.to_json(F.array(value))


def row_key(id_col: str, text_col: str) -> Column:
    """A join key that tells documents apart even if their ids are null or repeated."""
    return F.concat_ws(
        ":", F.col(id_col).cast("string"), F.hex(F.xxhash64(null_to_empty(text_col)))
    )


def unique_column_name(frame: DataFrame, stem: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {name.lower() for name in frame.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def with_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields, replacing columns of the same names."""
    name = unique_column_name(frame, "fields")
    extended = frame.withColumn(name, evaluate_once(struct))
    fields = extended.schema[name].dataType.names
    return extended.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def pack_row() -> Column:
    """The caller's columns as one struct ``row``, where no working column can clash with them."""
    return F.struct("*").alias("row")


def unpack_row(frame: DataFrame, **results: Column) -> DataFrame:
    """Undo ``whole_row`` and add ``results``, which replace columns of the same names."""
    names = frame.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return frame.select(*columns.values())
