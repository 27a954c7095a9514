"""Tests for site template removal. All pages are synthetic."""

import html
import re
import time

import pytest

from rowloom.llm.page_content import main_text
from rowloom.llm.page_tree import PageTree
from rowloom.llm.queries import page_main_text
from rowloom.llm.site_templates import extract_main_text, extract_host, learn_templates
from rowloom.sources.tables import load_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_sentence,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"


def make_page_without_template_hints(content, page_number=0):
    """Build a page whose template can only be detected by its repetition across pages."""
    header = f'<div data-page="{page_number}"><b>The Daily Example</b> {" " * page_number} since 1901</div>'
    return (
        f"{header}<div><div>{content}</div><div>Printed on recycled pixels.</div></div>"
    )


def extract_page_texts(spark, pages):
    rows = [(n, url, page) for n, (url, page) in enumerate(pages)]
    extracted_df = extract_main_text(table(spark, rows, SCHEMA)).select(
        "page_id", "text"
    )
    return [text for _, text in collect_sorted_rows(extracted_df)]


def test_template_removal_is_scoped_to_host(spark, either_strategy):
    articles = [random_sentence(10, n) for n in range(30)]
    pages = [
        (f"https://Big.example:80/{n}", make_page_without_template_hints(article, n))
        for n, article in enumerate(articles)
    ]
    pages += [
        (f"https://small.example/{n}", make_page_without_template_hints(articles[n]))
        for n in range(2)
    ]
    full_text = "The Daily Example since 1901\n{}\nPrinted on recycled pixels."
    assert extract_page_texts(spark, pages) == articles + [
        full_text.format(article) for article in articles[:2]
    ]


def test_removes_multiple_layouts_and_preserves_quotes_and_duplicate_articles(
    spark, either_strategy
):
    templates_by_host = {
        "boxes.example": "<p>Desk {0}</p><div>{1}</div><div>Printed in hall {0}.</div>",
        "flat.example": "<p>Desk {0}</p>{1}<p>Printed in hall {0}.</p>",
        "marked.example": "<main><div>Desk {0}</div>{1}<div>Printed in hall {0}.</div></main>",
    }
    pages, expected = [], []
    for host, template in templates_by_host.items():
        for n in range(30):
            lines = [
                f"Title {n}",
                *["Often quoted."] * (n < 12),
                random_sentence(20, n),
            ]
            article = f"<h1>{lines[0]}</h1>" + "".join(
                f"<p>{line}</p>" for line in lines[1:]
            )
            pages.append((host, template.format(n % 3, article)))
            expected.append("\n".join(lines))
        for n in range(10):
            pages.append(
                (host, f"<h1>Copy {n}</h1><div>{random_sentence(30, 99)}</div>")
            )
            expected.append(f"Copy {n}\n{random_sentence(30, 99)}")
    pages.append(("other.example", "<p>Desk 0</p><p>Alone.</p>"))
    assert extract_page_texts(spark, pages) == [*expected, "Desk 0\nAlone."]


def test_duplicate_pages_are_counted_once(spark):
    articles = [random_sentence(10, n) for n in (0,) * 20 + (1, 2)]
    assert (
        extract_page_texts(
            spark,
            [
                ("http://a.example", make_page_without_template_hints(article))
                for article in articles
            ],
        )
        == articles
    )


@pytest.mark.parametrize("n_pages, first_text", [(6, "0"), (7, "0\nshared")])
def test_subtree_on_exactly_half_of_pages_counts_as_template(
    spark, n_pages, first_text
):
    pages = [("a.example/", f"<p>{n}" + "<p>shared" * (n < 3)) for n in range(n_pages)]
    assert extract_page_texts(spark, pages)[0] == first_text


def test_removes_article_blocks_only_when_shared_by_nearly_all_articles(spark):
    def make_page(n):
        quote = "<p>Often quoted." * (n < 6)
        return f"<article><h1>Title {n}</h1>{quote}<p>Please support our work today.</article>"

    expected = [f"Title {n}" + "\nOften quoted." * (n < 6) for n in range(10)]
    assert (
        extract_page_texts(spark, [("//a.example", make_page(n)) for n in range(10)])
        == expected
    )


def test_preserves_article_repeated_across_pages(spark):
    article = f"<article><h1>Title</h1><p>{random_sentence(30, 1)}</article>"
    pages = [
        ("http://a.example", f"<div>visitor {n}</div>{article}") for n in range(10)
    ]
    assert extract_page_texts(spark, pages) == [f"Title\n{random_sentence(30, 1)}"] * 10


def test_learned_templates_apply_to_unseen_pages(spark):
    pages_df = table(
        spark,
        [
            (n, "a.example", make_page_without_template_hints(random_sentence(9, n)))
            for n in range(5)
        ],
        SCHEMA,
    )
    extracted_df = extract_main_text(
        pages_df.filter("page_id = 0"), learn_templates(pages_df.filter("page_id > 0"))
    )
    assert extracted_df.first().text == random_sentence(9, 0)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<P>a\n\t b<B>c</B> <i>d<p>e&amp;lt; &#x41;&eacute;<br>f",
            "a bc d\ne&lt; Aé\nf",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y -->z",
            "z",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>e",
            "a",
        ),
        (
            "<div class='top-ad'>x</div><div id=userComments>y</div><div class=shadow>a</div>",
            "a",
        ),
        (
            "<p hidden>x<p style='display: none'>y<p role=alert>z<p title='a>b ad'>a",
            "a",
        ),
        ("out<main>m<article>a<div class=share>s</div>b</article></main>", "a\nb"),
        (
            "out<div role=main>m<section class=comments><article>c</article></section></div>",
            "m",
        ),
        (
            "<article><header><h1>t</h1>by me</header><h2 id=cookies>u</h2><footer>f",
            "t\nu",
        ),
        (
            "<form><div class=sidebar-left><article><h1>t</h1>a</article><nav>n</nav></form>",
            "t\na",
        ),
        (
            "<header><h1>s</h1></header><form><h1>t</h1>story<nav>n</nav></form>",
            "t\nstory",
        ),
        ("<div class='post has-sidebar tag-social'>a</div>", "a"),
        ("<div><a>One</a> | <a>Two</a></div><p>see <a>this</a>", "see this"),
        (
            "<div><h2>Comments on art</h2>a</div><div> <h3>2 Comments</h3><p>b</div>",
            "Comments on art\na",
        ),
        ("<div><p>a<h2>Comments</h2><p>b</div>", "a\nComments\nb"),
        ("<article><p><a>a link alone</a></article>", "a link alone"),
        (
            "<ul><li class=ad>x<ul><li>y</ul><li>a</ul><table><td class=ad>z<td>b</table>",
            "a\nb",
        ),
        ("<b><p>a</b> b</p></div>1 < 2<svg/> c<a href='never closed", "a b\n1 < 2 c"),
    ],
)
def test_removes_boilerplate_using_markup_only(page, expected):
    assert main_text(PageTree(page), (), ()) == expected


@pytest.mark.parametrize(
    "piece", ["a<b ", "<div>a", "<li><i>a", "</p>", "<a b='", "<!--", "&#", "<"]
)
def test_processes_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    main_text(PageTree(piece * (500_000 // len(piece))), (), ())
    assert time.process_time() - start_time < 10


def test_extracts_host_from_url(spark):
    expected = {
        "HTTPS://me@A.example:8080/x?y=//b": "a.example",
        "a.example:80/x": "a.example",
        "http://[::1]/": "[::1]",
        "/relative": None,
        "": None,
    }
    urls_df = table(spark, zip(expected), "url string")
    assert dict(urls_df.select("url", extract_host("url")).collect()) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "a.example", None),
        (2, "a.example", ""),
        *[(3, "", "b")] * 2,
    ]
    pages_df = add_conflicting_columns(
        table(spark, [*rows, (4, "a.example", "<p>c" * 100_000)], SCHEMA), "text"
    )
    extracted_df = extract_main_text(pages_df)
    texts = [
        text for _, text in collect_sorted_rows(extracted_df.select("page_id", "text"))
    ]
    assert texts == ["a", "", "", "b", "b", "\n".join("c" * 100_000)]
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_main_text_returns_full_article_text(spark, sample_dir):
    def extract_article_text(page):
        content = re.search(r"(?s)<article>(.*)</article>", page)[1]
        blocks = (
            re.sub("</?b>", "", block) for block in re.split("</?(?:p|h1|br)>", content)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_rows(load_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_main_text(spark, sample_dir)) == expected
