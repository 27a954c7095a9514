"""Extract the text, title and language from possibly malformed HTML.

Markup is matched in a single left-to-right pass, so a tag inside a script or a comment inside an
attribute is never treated as markup. The patterns behave the same in Java and Python, and use
possessive quantifiers to prevent backtracking and regex stack overflows on long pages. Everything
from an unclosed tag onward is treated as text, so no span is scanned for '>' more than a few times.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowloom.functions.text import ASCII_WHITESPACE

# Elements whose tags produce a line break.
BLOCK_ELEMENTS = (
    "p",
    "div",
    "br",
    "li",
    "tr",
    "pre",
    "title",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
)

_NAME_END = r"(?=[\s/>])"
TAG_SUFFIX = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
ATTRIBUTE_NAME = r"[^\s/>=]++"
ATTRIBUTE_VALUE = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""


def _element_pattern(name: str) -> str:
    end_tag = f"/{name}{_NAME_END}"
    return rf"{name}{_NAME_END}{TAG_SUFFIX}(?:[^<]++|<(?!{end_tag}))*+(?:<{end_tag}(?:{TAG_SUFFIX}|[\s\S]*+))?"


# These patterns match after a '<'. Unclosed comments, scripts and styles extend to end of input.
_COMMENT_TEXT = "!--(?:[^-]++|-(?!->))*+"
HIDDEN_CONTENT = (
    f"{_COMMENT_TEXT}(?:-->)?|{_element_pattern('script')}|{_element_pattern('style')}"
)
TAG = f"[a-z/!]{TAG_SUFFIX}"
# Fallback when TAG finds no closing '>': match the rest of the page, up to any unclosed comment.
UNCLOSED_TAG = f"[a-z/!](?:[^<]++|<(?!!--)|<{_COMMENT_TEXT}-->)*+"

# Python rejects very long digit strings, and eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def decode_entities(text: str) -> str:
    """Decode named and numeric character entities once."""
    return html.unescape(_LONG_NUMERIC_ENTITY_RE.sub(r"&#\1", text))


def _decode_and_trim(text: Column) -> Column:
    # Spark has no decoder for the two thousand named entities; Python's standard library does.
    def decode(texts: pa.Array) -> pa.Array:
        decoded = [
            t and decode_entities(t).strip(ASCII_WHITESPACE) for t in texts.to_pylist()
        ]
        return pa.array(decoded, texts.type)

    return F.arrow_udf(decode, "string")(text)


def _before_tag_pattern(tag: str) -> str:
    return (
        f"(?:[^<]++|<(?!{tag}{_NAME_END})(?:{HIDDEN_CONTENT}|{TAG}|{UNCLOSED_TAG})?+)*+"
    )


def _extract_at_start(text: Column, pattern: str) -> Column:
    """Extract group 1 at the start of the text, returning null rather than '' on no match."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"(?i)\A{pattern}"), 1), 0)


def page_text(page: Column) -> Column:
    """Extract the visible text, replacing each block tag with a newline."""
    # First replace markup with a '<!name>' or '<!>' placeholder, which cannot occur in text.
    # Removing it directly could join the surrounding text into something that looks like a tag.
    block_tag = f"/?({'|'.join(BLOCK_ELEMENTS)}){_NAME_END}{TAG_SUFFIX}"
    marked = F.regexp_replace(
        page,
        f"(?i)<(?:{HIDDEN_CONTENT}|{block_tag}|{TAG})|(<{UNCLOSED_TAG})",
        "$2<!$1>",
    )
    return _decode_and_trim(
        F.replace(F.regexp_replace(marked, r"<!\w++>", "\n"), F.lit("<!>"))
    )


def page_title(page: Column) -> Column:
    """Extract the content of the first title element, or null if it is missing."""
    pattern = f"{_before_tag_pattern('title')}<title{TAG_SUFFIX}({_before_tag_pattern('/title')})"
    content = _extract_at_start(page, pattern)
    visible_text = F.regexp_replace(
        content, f"(?i)<(?:{HIDDEN_CONTENT})|(<(?:{TAG}|{UNCLOSED_TAG}))", "$1"
    )
    return _decode_and_trim(visible_text)


def page_language(page: Column) -> Column:
    """Extract the ``lang`` attribute of the first html tag, or null if it is missing."""
    attributes = _extract_at_start(
        page, f"{_before_tag_pattern('html')}<html({TAG_SUFFIX})"
    )
    other_attrs = rf"(?:[\s/=]|(?!lang[\s/>=]){ATTRIBUTE_NAME}(?:\s*+=\s*+(?:{ATTRIBUTE_VALUE}))?+)*+"
    value = _extract_at_start(
        attributes, rf"{other_attrs}lang(?:\s*+=\s*+({ATTRIBUTE_VALUE}))?"
    )
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")
