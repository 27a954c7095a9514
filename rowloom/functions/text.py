"""String parsing and formatting. Malformed input returns null regardless of ANSI mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches, without the trailing newline that ``$`` allows."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding ASCII whitespace; reject '30.0'."""
    return F.when(matches(text, rf"\s*+{INTEGER}\s*+"), text.try_cast("int"))


def recode(value: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map values by exact match, using ``default`` for unmatched values and nulls."""
    cases = [F.when(value == old, new) for old, new in mapping.items()]
    return F.coalesce(*cases, F.lit(default))


def join_text(first: Column, separator: str, second: Column) -> Column:
    """Concatenate two strings with a separator, returning null if either is null."""
    return F.concat(first, F.lit(separator), second)


def split_item(text: Column, pattern: str, index: int) -> Column:
    """Split on a regular expression and return the element at the zero-based ``index``."""
    return F.get(F.split(text, pattern, index + 2), index)


def fill_template(template: str, value: Column) -> Column:
    """Substitute ``value`` for ``{}``. A null value returns null, never the string 'null'."""
    prefix, suffix = template.split("{}")
    return F.concat(F.lit(prefix), value.cast("string"), F.lit(suffix))
