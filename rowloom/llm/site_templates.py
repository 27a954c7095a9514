"""Extract the main text of web pages by removing site boilerplate.

The first pass hashes every element's subtree and counts the pages per host that contain each hash.
The second pass removes the recurring subtrees from each page. Frequency counts cannot detect
boilerplate that varies between pages, such as ads and reader comments, or any boilerplate on a host
with only one or two pages, so elements whose markup indicates such a role are removed as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.llm.columns import unpack_row, pack_row
from rowloom.llm.page_content import main_text
from rowloom.llm.page_tree import PageTree
from rowloom.operators.joins import join_dimension, join_materialized_dimension
from rowloom.sources.scratch import materialize, materialize_steps

_FLAGS = "template", "article_template", "frequent"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's distinct pages that must contain a template subtree.

    Articles quote each other, so stricter thresholds apply inside article markup. On a host with
    several layouts, it is possible that no block reaches the required fraction, so occurring on
    ``many_pages`` pages is sufficient by itself, except for a page's main body text.
    """

    min_pages: int = 3
    min_share: float = 0.5
    min_pages_in_article: int = 4
    min_share_in_article: float = 0.8
    many_pages: int = 10


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    pattern = r"\A\s*+(?:(?:[A-Za-z][\w+.-]*+:)?//)?+(?:[^/?#@]*+@)?+(\[[^\]]*+\]|[^/?#:\s]*+)"
    return F.nullif(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(""))


def learn_templates(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return a materialized table with one row per ``host`` and recurring ``subtree`` hash.

    The ``template``, ``article_template`` and ``frequent`` flags indicate which thresholds are met.
    Pages with duplicate content count once. Counts are partially aggregated before each shuffle,
    so the work for a large host is distributed across all tasks.
    """

    def build_templates() -> DataFrame:
        return _find_recurring_subtrees(
            _hash_pages(pages, url_col, html_col), thresholds
        )

    return materialize_steps(pages.sparkSession, build_templates, "templates")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``: its blocks in order, one per line, with whitespace collapsed.

    ``templates`` is a materialized result of ``learn_templates``, learned from ``pages`` by default.
    It is joined on host and subtree, so each page receives only its own matches, however many its
    host has. Both joins broadcast when the measured size allows it and salt hot keys otherwise.

    Null or empty HTML produces empty text, and long pages are never truncated. A page without a
    host has no template and is cleaned using its markup alone. Thresholds are inclusive. Duplicate
    rows each get the same text. Other columns pass through, but an existing ``text`` column is
    overwritten.
    """

    def build_matches() -> DataFrame:
        hashed = materialize(_hash_pages(pages, url_col, html_col), "hashed")
        site_templates = (
            _find_recurring_subtrees(hashed, TemplateThresholds())
            if templates is None
            else templates
        )
        return _matches_per_page(hashed, site_templates)

    def extract_texts(html: pa.Array, matches: pa.Array) -> pa.Array:
        texts = (
            main_text(PageTree(page.as_py() or ""), *(page_matches.as_py() or ((), ())))
            for page, page_matches in zip(html, matches)
        )
        return pa.array(texts, pa.string(), size=len(html))

    matches = materialize_steps(pages.sparkSession, build_matches, "matches")
    keyed_pages = pages.select(_page_key(url_col, html_col), pack_row())
    text = F.arrow_udf(extract_texts, "string")(F.col("row")[html_col], "matches")
    return unpack_row(
        join_materialized_dimension(keyed_pages, matches, "page", "left"), text=text
    )


def _page_key(url_col: str, html_col: str) -> Column:
    """Hash the host and HTML into a join key, which is null if either is missing."""
    return F.md5(F.concat(extract_host(url_col), F.lit(" "), html_col)).alias("page")


def _hash_pages(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    keyed_pages = pages.select(
        extract_host(url_col).alias("host"),
        _page_key(url_col, html_col),
        F.col(html_col).alias("html"),
    )
    schema = "host string, page string, subtrees array<bigint>"
    return keyed_pages.dropna(subset=["host", "html"]).mapInArrow(
        _hash_subtrees, schema
    )


def _hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = (PageTree(html.as_py()) for html in batch["html"])
        hashes = [
            sorted({element.subtree_hash for element in tree.elements})
            for tree in trees
        ]
        subtrees = pa.array(hashes, pa.list_(pa.int64()))
        yield pa.record_batch(
            {"host": batch["host"], "page": batch["page"], "subtrees": subtrees}
        )


def _find_recurring_subtrees(
    hashed: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    non_empty_pages = hashed.drop("page").filter(F.size("subtrees") > 0)
    distinct_pages = materialize(non_empty_pages.distinct(), "subtrees")
    counts = distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
    counts = counts.groupBy("host", "subtree").count()
    host_totals = distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    count = F.col("count")
    share = F.col("count") / F.col("n_pages")
    is_repeated = count >= thresholds.min_pages
    is_frequent = count >= thresholds.many_pages
    is_template = is_repeated & (share >= thresholds.min_share)
    meets_article_thresholds = (count >= thresholds.min_pages_in_article) & (
        share >= thresholds.min_share_in_article
    )
    candidates = join_dimension(
        counts.filter(is_repeated | is_frequent), host_totals, "host"
    )
    flagged = candidates.withColumns(
        dict(
            zip(
                _FLAGS,
                (is_template, is_template & meets_article_thresholds, is_frequent),
            )
        )
    )
    return flagged.filter(is_template | is_frequent).select("host", "subtree", *_FLAGS)


def _matches_per_page(hashed: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``(page, matches)``, with one array of the page's matching subtree hashes per flag."""
    join_key = F.xxhash64("host", "subtree").alias("key")
    page_subtrees = hashed.select(
        "host", "page", F.explode("subtrees").alias("subtree")
    ).select("page", join_key)
    matched = join_dimension(
        page_subtrees, templates.select(join_key, "subtree", *_FLAGS), "key"
    )
    subtrees_per_flag = (
        F.collect_set(F.when(F.col(flag), F.col("subtree"))) for flag in _FLAGS
    )
    return matched.groupBy("page").agg(F.array(*subtrees_per_flag).alias("matches"))
