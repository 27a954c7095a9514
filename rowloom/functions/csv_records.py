"""Strict RFC 4180 parsing of single lines. Spark's CSV reader silently repairs bad quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowloom.functions.text import DECIMAL, INTEGER, matches

# Possessive quantifiers prevent backtracking and regex stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# From narrowest to widest: each type can hold every value of those before it.
VALUE_TYPES = ("int", "bigint", "double", "string")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_fields(line: Column) -> Column:
    """Parse a line into unquoted, untrimmed fields, or return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(line, f"{_FIELD}(?:,{_FIELD})*+"), F.transform(raw_fields, _unquote)
    )


def narrowest_type(value: Column) -> Column:
    """Return the index in ``VALUE_TYPES`` of the narrowest type that can hold the value."""
    integer_type_index = (
        F.when(value.try_cast("int").isNotNull(), 0)
        .when(value.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(matches(value, INTEGER), integer_type_index)
        .when(matches(value, DECIMAL), 2)
        .otherwise(3)
    )
