"""Parse HTML into a flat list of text runs, with elements stored as hashed ranges of that list.

The parser is single-pass and non-recursive, so it has no length or nesting limit, and it tolerates
malformed HTML. As in a browser, an unterminated tag, comment or script consumes the rest of the
page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import xxhash

from rowloom.functions.markup import decode_entities

# Sentinel marking a block boundary in the list of text runs.
BREAK = None

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "title",
        "textarea",
        "iframe",
        "noscript",
        "noframes",
    )
}
# Tags with optional end tags, mapped to (siblings they close, parents that limit that scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_MARKUP_RE = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >?
          | !--(?:-?>|.*?(?:--!?>|\Z))
          | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)


class Element(NamedTuple):
    """An element containing text, spanning the runs from ``start`` to ``end`` (exclusive)."""

    tag: str
    attributes: str
    start: int
    end: int
    subtree_hash: int


class PageTree:
    """A parsed HTML page.

    ``runs`` holds decoded text and ``BREAK`` sentinels. ``elements`` holds the elements containing
    text in post-order (children first), so the last one is the page root.

    A subtree's hash covers its tags and whitespace-normalized text but not its attributes, so a
    menu keeps the same hash when the current entry is highlighted.
    """

    def __init__(self, html: str):
        self.runs: list[str | None] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, str, int, list[str]]] = []
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        self._block_depths = [-1]
        self._push("", "")
        position = 0
        while markup := _MARKUP_RE.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._close_down_to(0)

    def _add_text(self, text: str) -> None:
        text = decode_entities(text) if "&" in text else text
        self.runs.append(text)
        if words := text.split():
            self._open[-1][3].append(" ".join(words))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br" and self._depths["p"][-1] >= 0:
                self._close_down_to(self._depths["p"][-1])
            if tag in _IMPLIED_END_TAGS:
                sibling_depth, parent_depth = (
                    self._innermost(tags) for tags in _IMPLIED_END_TAGS[tag]
                )
                if sibling_depth > parent_depth:
                    self._close_down_to(sibling_depth)
            self.runs.append(BREAK)
        elif tag == "a":
            self._end(tag)
        is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if tag not in _VOID_TAGS and not is_self_closing:
            self._push(tag, attributes)

    def _end(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            if depth >= 0:
                self._close_down_to(depth)
            self.runs.append(BREAK)
        elif depth > self._block_depths[-1]:
            self._close_down_to(depth)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max([self._depths[tag][-1] for tag in tags])

    def _push(self, tag: str, attributes: str) -> None:
        self._depths[tag].append(len(self._open))
        if tag in _BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append((tag, attributes, len(self.runs), []))

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, attributes, start, content = self._open.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._block_depths.pop()
            if content:
                digest = (
                    xxhash.xxh3_64_intdigest("\0".join([tag, *content]).encode()) >> 1
                )
                self.elements.append(
                    Element(tag, attributes, start, len(self.runs), digest)
                )
                if self._open:
                    self._open[-1][3].append(f"<{digest}>")
