"""Find HTML elements in stored pages by attribute or link text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.markup import (
    ATTRIBUTE_NAME,
    ATTRIBUTE_VALUE,
    HIDDEN_CONTENT,
    TAG,
    TAG_SUFFIX,
    UNCLOSED_TAG,
    decode_entities,
)
from rowloom.functions.text import ASCII_WHITESPACE

LINK_TEXT = "link_text"
# The HTML elements that have neither content nor an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_FIELDS = ("lookup", "tag", "text", "href")
_MARKUP_RE = re.compile(
    rf"(?ai)<(?:{HIDDEN_CONTENT}|(/?)([a-z][^\s/>=]*+)({TAG_SUFFIX})|{TAG}|({UNCLOSED_TAG}))"
)
_ATTRIBUTE_RE = re.compile(rf"(?a)({ATTRIBUTE_NAME})(?:\s*+=\s*+({ATTRIBUTE_VALUE}))?")
_WHITESPACE_RE = re.compile(r"(?a)\s+")


@dataclass
class _Element:
    """An HTML element whose content is the slice ``pieces[start:end]`` of the page's text nodes."""

    tag: str
    source: str
    pieces: list[str]
    start: int
    end: int

    def attribute(self, attr_name: str) -> str | None:
        for name, value in _ATTRIBUTE_RE.findall(self.source):
            if name.lower() == attr_name:
                is_quoted = (
                    len(value) > 1 and value[0] == value[-1] and value[0] in "\"'"
                )
                return decode_entities(value[1:-1] if is_quoted else value)
        return None

    def text(self) -> str:
        content = decode_entities("".join(self.pieces[self.start : self.end]))
        return _WHITESPACE_RE.sub(" ", content).strip(" ")


def _parse_elements(html: str) -> list[_Element]:
    """Parse one element per start tag, skipping empty text nodes and collapsing runs of blank ones."""
    parts = _MARKUP_RE.split(html)
    text_nodes = []
    elements = []
    open_elements = defaultdict(list)
    prev_is_blank = False
    for slash, name, raw_attrs, unclosed_tag, text in zip(
        *(parts[offset::5] for offset in range(1, 6))
    ):
        tag = (name or "").lower()
        if slash and open_elements[tag]:
            open_elements[tag].pop().end = len(text_nodes)
        elif tag and not slash:
            elements.append(
                _Element(tag, raw_attrs, text_nodes, len(text_nodes), len(text_nodes))
            )
            if tag not in VOID_ELEMENTS:
                open_elements[tag].append(elements[-1])
        text = f"<{unclosed_tag}" if unclosed_tag else text
        is_blank = not text.strip(ASCII_WHITESPACE)
        if text and not (is_blank and prev_is_blank):
            text_nodes.append(text)
            prev_is_blank = is_blank
    for element in chain.from_iterable(open_elements.values()):
        element.end = len(text_nodes)
    return elements


def _find_matches(
    elements: list[_Element], lookup: str, value: str
) -> Iterator[_Element]:
    if lookup != LINK_TEXT:
        return (element for element in elements if element.attribute(lookup) == value)
    # Unclosed links all extend to the end of the page, so build a link's text only if it has few
    # enough text nodes to match, and only once per range of nodes.
    links: dict[tuple[int, int], _Element] = {}
    for element in elements:
        if element.tag == "a" and element.end - element.start <= 2 * len(value) + 1:
            links.setdefault((element.start, element.end), element)
    return (link for link in links.values() if link.text() == value)


def _find_first_matches(
    html: str, lookups: Mapping[str, str]
) -> Iterator[tuple[str | None, ...]]:
    elements = _parse_elements(html)
    for lookup, value in lookups.items():
        if element := next(_find_matches(elements, lookup, value), None):
            yield lookup, element.tag, element.text(), element.attribute("href")


def find_elements(pages: DataFrame, lookups: Mapping[str, str]) -> DataFrame:
    """Replace ``html`` with ``(lookup, tag, text, href)`` for each lookup's first match, if any.

    ``lookups`` maps a lowercase attribute name such as 'id' or 'name', or 'link_text', to the
    exact value to match. Comments, scripts and styles are not searched.
    """
    match_type = pa.list_(pa.struct([(name, pa.string()) for name in _FIELDS]))

    def search_batch(html_batch: pa.Array) -> pa.Array:
        results = [
            list(_find_first_matches(html or "", lookups))
            for html in html_batch.to_pylist()
        ]
        return pa.array(results, match_type)

    fields_ddl = ", ".join(f"{name}: string" for name in _FIELDS)
    matches = F.arrow_udf(search_batch, f"array<struct<{fields_ddl}>>")("html")
    return pages.select("*", F.inline(matches)).drop("html")
