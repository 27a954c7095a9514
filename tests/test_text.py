"""Tests for text chunking and HTML parsing. All pages in this module are synthetic test data."""

import re
import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowloom.functions.chunks import split_text, text_chunks
from rowloom.functions.markup import decode_entities
from rowloom.operators.documents import pages_to_documents
from rowloom.operators.elements import VOID_ELEMENTS, find_elements
from rowloom.plans.pages import page_find_elements
from rowloom.plans.shared_sql import chunk_text_sql
from rowloom.recipes.retrieval import html_find_elements
from tests.support import collect_sorted_rows, run_sql

LOOKUPS = {"id": "select_all", "name": "q", "link_text": "Sign in"}
texts = st.text("ab🌰 \n\t", max_size=60)


@pytest.mark.parametrize(
    "text, size, overlap, chunks",
    [
        ("aaa bbb ccc", 7, 0, ["aaa bbb", "ccc"]),
        ("aa\n\nbb cc", 8, 0, ["aa", "bb cc"]),
        ("abcdefghij", 4, 0, ["abcd", "efgh", "ij"]),
        ("abcdefghij", 4, 1, ["abcd", "defg", "ghij"]),
        ("aa bb cc dd", 6, 3, ["aa bb", "bb cc", "cc dd"]),
        ("a b ccccccc d", 5, 2, ["a b", "cccc", "ccccc", "d"]),
        (" \n\n\t ", 2, 0, []),
        (None, 2, 0, []),
    ],
)
def test_chunks_end_at_natural_boundaries(text, size, overlap, chunks):
    assert split_text(text, size, overlap) == chunks


@given(texts, st.integers(1, 12))
def test_chunks_respect_size_limit_and_drop_only_whitespace(text, size):
    chunks = split_text(text, size)
    assert all(0 < len(chunk) <= size for chunk in chunks)
    assert "".join("".join(chunks).split()) == "".join(text.split())


@pytest.mark.parametrize("size, overlap", [(1, 0), (4, 3), (7, 0), (9, 4)])
def test_chunks_match_sql_reference(tmp_path, size, overlap):
    source_sql = """
        SELECT n, translate(md5(n::TEXT), '012345', '   ' || repeat(chr(10), 3)) AS text
        FROM range(300) t(n)
    """
    reference_rows = run_sql(
        chunk_text_sql(source_sql, size, overlap), tmp_path
    ).to_pylist()
    expected = sorted(tuple(row.values()) for row in reference_rows)
    actual = [
        (row["n"], chunk_no, chunk)
        for row in run_sql(source_sql, tmp_path).to_pylist()
        for chunk_no, chunk in enumerate(split_text(row["text"], size, overlap))
    ]
    assert actual == expected


def test_overlap_must_be_less_than_chunk_size(spark):
    with pytest.raises(ValueError):
        text_chunks(F.col("text"), 10, 10)


def test_entities_are_decoded_once_regardless_of_length():
    assert decode_entities("&amp;lt; &rarr; &#x41;") == "&lt; → A"
    assert decode_entities(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A�"


def test_large_html_is_parsed_without_truncation(spark):
    filler = "<b class='x>y'>word</b> <!-- - -- --><script>1<2</script>" * 40_000
    page = f"<html {'a=b ' * 40_000} lang=fr>{filler}<title>last</title>"
    document = pages_to_documents(
        spark.createDataFrame([(page,)], "html string")
    ).first()
    assert document == ("last", "fr", "word " * 40_000 + "\nlast")


@pytest.mark.parametrize(
    "start, piece, is_shown",
    [
        ("", "a<b ", True),
        ("", '<i x=">" ', True),
        ("", "<a> ", False),
        ("<style>", "</style ", False),
    ],
)
def test_megabyte_of_unclosed_markup_parses_within_time_limit(
    spark, start, piece, is_shown
):
    n = 1_000_000 // len(piece)
    pages = spark.createDataFrame(
        [(f"<a>x</a>{start}{piece * n}<!-- open",)], "html string"
    )
    start_time = time.perf_counter()
    assert pages_to_documents(pages).collect() == [
        (None, None, f"x{piece * n * is_shown}".strip())
    ]
    assert find_elements(pages, LOOKUPS).collect() == []
    assert time.perf_counter() - start_time < 60


@pytest.mark.parametrize(
    "page, match",
    [
        (
            "<DIV ID=select_all> a<div>\nb</div> &amp; c </div>d",
            ("id", "div", "a b & c", None),
        ),
        ("<input name='q'>text</input>", ("name", "input", "", None)),
        ('<p name="q">runs <b>on<script>x</script>', ("name", "p", "runs on", None)),
        (
            "<a>Sign in now</a><a href='?a&amp;b'> <b>Sign</b>\tin</a>",
            ("link_text", "a", "Sign in", "?a&b"),
        ),
        ("<a href>Si<!-- x -->gn&#32;in", ("link_text", "a", "Sign in", "")),
        ("<a>x" * 30_000 + "<a>Sign in", ("link_text", "a", "Sign in", None)),
        (
            "<i data-id=select_all title='id=select_all' id=Select_all name=qq>Sign in</i>",
            None,
        ),
        ("<!-- <a>Sign in</a> --><style><b name=q></style><a>Sign&nbsp;in</a>", None),
        (None, None),
    ],
    ids=lambda value: str(value)[:30],
)
def test_find_elements_returns_first_match(spark, page, match):
    matches_df = find_elements(spark.createDataFrame([(page,)], "html string"), LOOKUPS)
    assert collect_sorted_rows(matches_df) == ([match] if match else [])


class ElementLister(HTMLParser):
    """Reference implementation of element lookups using the standard library's HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.elements, self.unclosed = [], []
        self.feed(page or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.elements.append((tag, dict(attrs), []))
        if tag not in VOID_ELEMENTS:
            self.unclosed.append(self.elements[-1])

    def handle_endtag(self, tag):
        if indices := [
            i for i, element in enumerate(self.unclosed) if element[0] == tag
        ]:
            del self.unclosed[indices[-1]]

    def handle_data(self, data):
        for _, _, text_parts in (
            self.unclosed if self.cdata_elem not in ("script", "style") else ()
        ):
            text_parts.append(data)

    def first_matches(self, lookups):
        for lookup, value in lookups.items():
            for tag, attributes, text_parts in self.elements:
                text = re.sub(r"(?a)\s+", " ", "".join(text_parts)).strip(" ")
                if (attributes | {"link_text": tag == "a" and text}).get(
                    lookup
                ) == value:
                    yield lookup, tag, text, attributes.get("href")
                    break


@pytest.mark.parametrize(
    "job, table, key, lookups",
    [
        (page_find_elements, "web_pages", "fetch_id", LOOKUPS),
        (html_find_elements, "pages", "page_id", {"link_text": "the"}),
    ],
)
def test_lookups_match_stdlib_parser(spark, sample_dir, job, table, key, lookups):
    expected = [
        (page[key], *match)
        for page in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        for match in ElementLister(page["html"]).first_matches(lookups)
    ]
    assert expected and collect_sorted_rows(
        job(spark, sample_dir).drop("url")
    ) == sorted(expected)
