"""Extract a page's main text by removing its site template and boilerplate identified by markup."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, compress, islice

from rowloom.llm.page_tree import BREAK, Element, PageTree

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav search select svg template".split()
)
# Tokens in a class, id or ARIA role that indicate non-article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar topnav widget".split()
)
# Modifiers indicating that a class name (e.g. has-sidebar) describes a layout or topic instead.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Headings that introduce a non-article container.
_BOILERPLATE_HEADING_RE = re.compile(
    r"(?:\d+ )?(?:(?:reader|user)s?'? )?(?:comments?|replies|responses)(?: \(\d+\))?"
    r"|leave an? \w+|related (?:articles|links|posts|stories)|most (?:popular|read)|advertisement",
    re.IGNORECASE,
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("div section td".split())
_LAYOUT_TAGS = _CONTAINER_TAGS - {"td"}
_MAX_HEADING_RUNS = 16
# Minimum ratio of linked to plain words for a block outside a marked article to count as a menu.
_MENU_LINK_RATIO = 3
_WORD_RE = re.compile(r"\w+")
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def main_text(
    tree: PageTree,
    template_hashes: Iterable[int],
    article_template_hashes: Iterable[int],
    frequent_hashes: Iterable[int] = (),
) -> str:
    """Return the page text without template or boilerplate, limited to the article if marked."""
    roles = _classify_elements(tree)
    in_boilerplate = _boilerplate_mask(tree, roles)
    in_article = _article_mask(tree, roles, in_boilerplate)
    excluded_hashes = set(article_template_hashes if in_article else template_hashes)
    in_template = _coverage_mask(
        tree, [e for e in tree.elements if e.subtree_hash in excluded_hashes]
    )
    if not in_article:
        in_link = _coverage_mask(
            tree, [element for element in tree.elements if element.tag == "a"]
        )
        content_mask = [not (a or b) for a, b in zip(in_template, in_boilerplate)]
        blocks = _drop_layout_blocks(
            tree, content_mask, set(frequent_hashes), is_article=False
        )
        return _join_blocks(
            tree, (block for block in blocks if not _is_menu(tree, block, in_link))
        )
    unique_mask = [
        inside and not common for inside, common in zip(in_article, in_template)
    ]
    if _is_republished(tree, in_article, unique_mask):
        return _join_blocks(tree, _iter_blocks(tree, in_article))
    return _join_blocks(
        tree,
        _drop_layout_blocks(tree, unique_mask, set(frequent_hashes), is_article=True),
    )


def _drop_layout_blocks(
    tree: PageTree, mask: Sequence[bool], frequent_hashes: set[int], *, is_article: bool
) -> Iterable[list[int]]:
    """Return the selected blocks, dropping those found on many (but not most) of the host's pages.

    Articles quote each other just as often, so within the article only whole layout containers are
    dropped, not paragraphs, headings or table cells. A duplicate article is left intact.
    """
    elements = [
        element for element in tree.elements if element.subtree_hash in frequent_hashes
    ]
    containers = [element for element in elements if element.tag in _LAYOUT_TAGS]
    if not any(
        compress(mask, _coverage_mask(tree, containers if is_article else elements))
    ):
        return _iter_blocks(tree, mask)
    frequent_mask = _coverage_mask(tree, elements)
    in_container = _coverage_mask(tree, containers)
    text_mask = [
        bool(selected and run and not run.isspace())
        for selected, run in zip(mask, tree.runs)
    ]
    unique_mask = [a and not b for a, b in zip(text_mask, frequent_mask)]
    if _is_duplicate_content(tree, text_mask, unique_mask, elements):
        return _iter_blocks(tree, mask)
    article_range = (
        range(len(tree.runs)) if is_article else _infer_article_range(tree, unique_mask)
    )
    keep_mask = [
        unique_mask[i] or text_mask[i] and i in article_range and not in_container[i]
        for i in range(len(unique_mask))
    ]
    return (
        block for block in _iter_blocks(tree, mask) if any(keep_mask[i] for i in block)
    )


def _find_dominant_elements(
    tree: PageTree, elements: Iterable[Element], mask: Sequence[bool]
) -> list[Element]:
    """Return the elements containing over half of the selected text, innermost first."""
    sizes = (len(run) if selected else 0 for run, selected in zip(tree.runs, mask))
    offsets = list(accumulate(sizes, initial=0))
    return [
        e for e in elements if 2 * (offsets[e.end] - offsets[e.start]) > offsets[-1]
    ]


def _infer_article_range(tree: PageTree, unique_mask: Sequence[bool]) -> range:
    """Infer an unmarked article's range from the page's unique text and its dominant container."""
    positions = list(compress(range(len(unique_mask)), unique_mask))
    start, end = positions[0], positions[-1] + 1
    for container in _find_dominant_elements(
        tree, (e for e in tree.elements if e.tag in _CONTAINER_TAGS), unique_mask
    )[:1]:
        start = min(start, container.start)
        end = max(end, container.end)
    return range(start, end)


def _is_duplicate_content(
    tree: PageTree,
    text_mask: Sequence[bool],
    unique_mask: Sequence[bool],
    frequent_elements: Sequence[Element],
) -> bool:
    """Return whether the article itself is duplicated on other pages.

    This holds if only its headings are unique, or if it appears republished and the frequent
    elements include its headline or an element containing most of its text.
    """
    in_heading = _coverage_mask(
        tree, [element for element in tree.elements if element.tag in _HEADING_TAGS]
    )
    if all(compress(in_heading, unique_mask)):
        return True
    in_headline = _coverage_mask(
        tree, [element for element in frequent_elements if element.tag == "h1"]
    )
    covers_article = any(compress(text_mask, in_headline)) or bool(
        _find_dominant_elements(tree, frequent_elements, text_mask)
    )
    return covers_article and _is_republished(tree, text_mask, unique_mask)


def _is_republished(
    tree: PageTree, in_article: Sequence[bool], unique_mask: Sequence[bool]
) -> bool:
    """Return whether all headings and most text recur, indicating a copy rather than a template."""
    if any(
        unique_mask[element.start]
        for element in tree.elements
        if element.tag in _HEADING_TAGS
    ):
        return False
    total_chars, unique_chars = (
        sum(map(len, filter(None, compress(tree.runs, mask))))
        for mask in (in_article, unique_mask)
    )
    return 2 * unique_chars < total_chars


def _classify_elements(tree: PageTree) -> list[str | None]:
    """Return each element's role, as given by ``_classify_element``.

    An unclassified container that starts with a heading such as 'Comments' counts as boilerplate.
    """
    roles = list(map(_classify_element, tree.elements))
    stack = []
    for index, element in enumerate(tree.elements):
        first_child = None
        while stack and stack[-1].start >= element.start:
            first_child = stack.pop()
        stack.append(element)
        if (
            first_child
            and first_child.tag in _HEADING_TAGS - {"h1"}
            and element.tag in _CONTAINER_TAGS
        ):
            heading_positions = islice(
                range(element.start, first_child.end), _MAX_HEADING_RUNS
            )
            if _BOILERPLATE_HEADING_RE.fullmatch(_join_runs(tree, heading_positions)):
                roles[index] = roles[index] or "furniture"
    return roles


def _classify_element(element: Element) -> str | None:
    """Classify markup as ``article``, ``main``, ``header``, ``furniture`` (boilerplate) or None."""
    tag, attributes, words = element.tag, {}, set()
    if element.attributes and tag not in ("html", "body", "main"):
        for name, *values in _ATTRIBUTE_RE.findall(element.attributes):
            attributes.setdefault(name.lower(), "".join(values))
        if "hidden" in attributes or _HIDDEN_STYLE_RE.search(
            attributes.get("style", "")
        ):
            return "furniture"
        # Ignore heading ids, which are usually generated from the heading text.
        for attribute in (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
        ):
            for name in attributes.get(attribute, "").split():
                parts = [part.lower() for part in _NAME_TOKEN_RE.findall(name)]
                if _MODIFIER_WORDS.isdisjoint(parts[:-1]):
                    words.update(_BOILERPLATE_WORDS.intersection(parts))
    if tag in _BOILERPLATE_TAGS:
        words.add(tag)
    if words:
        return "header" if words == {"header"} else "furniture"
    role = tag if tag in ("article", "main") else attributes.get("role")
    return role if role in ("article", "main") else None


def _coverage_mask(tree: PageTree, elements: Sequence[Element]) -> bytearray:
    """Return a mask of the runs inside any of ``elements``, which must be listed children first."""
    covered = bytearray(len(tree.runs))
    for element in reversed(elements):
        if not covered[element.start]:
            covered[element.start : element.end] = b"\1" * (element.end - element.start)
    return covered


def _contains_any(element: Element, starts: Sequence[int]) -> bool:
    return bisect_left(starts, element.start) < bisect_left(starts, element.end)


def _boilerplate_mask(tree: PageTree, roles: Sequence[str | None]) -> bytearray:
    """Return a mask of boilerplate runs, exempting article wrappers and the article's headline."""
    headline_starts = sorted(
        element.start for element in tree.elements if element.tag == "h1"
    )
    in_article = _coverage_mask(
        tree, [e for e, role in zip(tree.elements, roles) if role == "article"]
    )
    offsets = list(accumulate((len(run or "") for run in tree.runs), initial=0))

    def wraps_content(element: Element) -> bool:
        is_dominant = 2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
        return (
            last_landmark >= element.start
            or is_dominant
            and _contains_any(element, headline_starts)
        )

    boilerplate, article_headers, last_landmark = [], [], -1
    for element, role in zip(tree.elements, roles):
        if (
            role == "main"
            or role == "article"
            and _contains_any(element, headline_starts)
        ):
            last_landmark = element.start
        elif role == "header" and in_article[element.start]:
            article_headers.append(element)
        elif role in ("header", "furniture") and not wraps_content(element):
            boilerplate.append(element)
    covered = _coverage_mask(tree, boilerplate)
    if not article_headers:
        return covered
    in_header = _coverage_mask(tree, article_headers)
    in_heading = _coverage_mask(
        tree, [element for element in tree.elements if element.tag in _HEADING_TAGS]
    )
    return bytearray(
        a or (b and not c) for a, b, c in zip(covered, in_header, in_heading)
    )


def _article_mask(
    tree: PageTree, roles: Sequence[str | None], in_boilerplate: bytearray
) -> list[bool] | None:
    """Return a mask of article runs, falling back to ``main``, or None if neither has text."""
    for target_role in ("article", "main"):
        in_role = _coverage_mask(
            tree, [e for e, role in zip(tree.elements, roles) if role == target_role]
        )
        mask = [
            bool(inside and not excluded)
            for inside, excluded in zip(in_role, in_boilerplate)
        ]
        if any(
            inside and run and not run.isspace() for inside, run in zip(mask, tree.runs)
        ):
            return mask
    return None


def _join_runs(tree: PageTree, positions: Iterable[int]) -> str:
    return " ".join("".join([tree.runs[i] or "" for i in positions]).split())


def _iter_blocks(tree: PageTree, mask: Sequence[bool]) -> Iterator[list[int]]:
    """Yield the positions of the runs selected by ``mask``, grouped by block."""
    block = []
    for position, run in enumerate([*tree.runs, BREAK]):
        if run is not BREAK:
            if mask[position]:
                block.append(position)
        elif block:
            yield block
            block = []


def _is_menu(tree: PageTree, block: list[int], in_link: bytearray) -> bool:
    """Return whether a block's link density is high enough to treat it as a menu."""
    n_linked = sum(len(tree.runs[i].split()) for i in block if in_link[i])
    plain_runs = (tree.runs[i] for i in block if not in_link[i])
    return n_linked > 0 and n_linked >= _MENU_LINK_RATIO * len(
        _WORD_RE.findall(" ".join(plain_runs))
    )


def _join_blocks(tree: PageTree, blocks: Iterable[list[int]]) -> str:
    return "\n".join(filter(None, (_join_runs(tree, block) for block in blocks)))
