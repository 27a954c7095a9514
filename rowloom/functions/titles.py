"""Parse years from titles such as ``Name (2004)`` and genre lists such as ``Comedy|Drama``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowloom.functions.text import parse_int, split_item


def first_parenthesis_year(title: Column) -> Column:
    """Parse the integer after the first '(': null for 'A (B) (2005)', 12 for '(12) A (2009)'."""
    return parse_int(split_item(split_item(title, r"\(", 1), r"\)", 0))


def trailing_year(title: Column) -> Column:
    """Parse the parenthesized four-digit year at the end of the title, ignoring trailing spaces."""
    return parse_int(F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1))


def genre_list(genres: Column) -> Column:
    """Split a '|'-delimited string into distinct, non-empty genres without normalizing them."""
    return F.array_distinct(F.array_remove(F.split(genres, r"\|"), ""))
