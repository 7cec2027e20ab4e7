"""Extract the main text of web pages by scoring their DOM trees.

Boilerplate detected by ``page_furniture`` is removed first. Each remaining paragraph is scored by
its length and comma count. That score is propagated to its ancestors, which are then penalised by
their link density. Paragraphs outside the page's landmarks, or above its headline, are
down-weighted. The highest-scoring container is selected, along with any siblings that score well
or continue its content.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from lexmast.llm.arrays import to_numpy
from lexmast.llm.columns import map_texts, struct_array, with_fields
from lexmast.llm.html_blocks import HEADINGS, Block, Element, Page
from lexmast.llm.page_furniture import (
    ARTICLE_WORDS,
    is_inline_furniture,
    mark_boilerplate,
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SHARE = 0.2
OUTLYING_SHARE = 0.2

_PARAGRAPHS = HEADINGS | {"p", "pre"}
_TEXT_PARTS = _PARAGRAPHS | set(
    "blockquote dd dl dt figcaption figure hgroup li ol ul".split()
)
_TABLE_PARTS = frozenset("tbody td tfoot th thead tr".split())
_SENTENCE_ENDS = tuple('.!?:"”»…。！？')
_FULL_LINE, _LONGEST_TEASER = 80, 500
_HEADLINE_LEVELS = 3


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages yield an empty string.
    There is no limit on page length or nesting depth. Score ties go to the first container, and
    duplicate rows get identical results. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [main_text(page) for page in to_numpy(html_batch)]
        lengths = pa.array(map(len, texts), pa.int64())
        return struct_array(text=pa.array(texts, pa.string()), n_chars=lengths)

    return with_fields(
        pages, map_texts(extract_batch, "text string, n_chars long", html_col)
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html, is_inline_furniture)
    blocks = _extract_article_blocks(page, lenient=False)
    if all(block.element.tag in HEADINGS for block in blocks):
        blocks = _extract_article_blocks(page, lenient=True)
    return "\n".join(block.text for block in blocks)


def _extract_article_blocks(page: Page, lenient: bool) -> list[Block]:
    mark_boilerplate(page, lenient)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    page.measure(blocks)
    content_region = _central_elements(page, blocks)
    for block in blocks:
        _propagate_score(
            block, 1 if block.element in content_region else OUTLYING_SHARE
        )

    top_candidate = max(page.elements, key=_score)
    selected = _with_siblings(top_candidate, page)
    for element in page.elements:
        is_text = (
            element.tag in _PARAGRAPHS
            or element.holds_title
            or not _is_link_list(element)
        )
        if is_text and element.parent in selected:
            selected.add(element)
    article = [block for block in blocks if block.element in selected]
    return _headline_above(article, top_candidate, blocks) + article


def _central_elements(page: Page, blocks: list[Block]) -> set[Element]:
    """Return the elements within landmarks, falling back to those from the first h1 onward."""
    in_landmark = set()
    for element in page.elements:
        if element.parent in in_landmark or _is_landmark(element):
            in_landmark.add(element)
    h1_index = next((block.number for block in blocks if block.element.tag == "h1"), 0)
    return in_landmark or {
        block.element for block in blocks if block.number >= h1_index
    }


def _is_landmark(element: Element) -> bool:
    """Return whether the element is marked up as main content. Linked headlines imply teasers."""
    if not element.opening or element.is_one_block:
        return False
    has_unlinked_title = element.holds_title and not element.opening.link_chars
    return element.tag == "main" or element.tag == "article" and has_unlinked_title


def _headline_above(
    article: list[Block], container: Element, blocks: list[Block]
) -> list[Block]:
    """Return the preceding headline from a nearby ancestor if the article has none."""
    if not article or article[0].element.tag in HEADINGS or container.holds_title:
        return []
    for _ in range(_HEADLINE_LEVELS):
        if not _is_nested(container):
            break
        container = container.parent
    preceding = (
        block
        for block in blocks
        if container.opening.number <= block.number < article[0].number
    )
    return [
        block
        for block in preceding
        if block.element.tag == "h1" and not block.link_chars
    ][-1:]


def _propagate_score(block: Block, weight: float) -> None:
    length = len(block.text)
    n_commas = sum(map(block.text.count, ",，、،"))
    score = min(length / 25, 1) + n_commas + min(length / 100, 3)
    score *= weight * (1 - block.link_chars / length)
    ancestor = block.element
    while ancestor.tag in _TEXT_PARTS:
        ancestor = ancestor.parent
    for share in ANCESTOR_SHARES:
        ancestor.points += share * score
        if (ancestor := ancestor.parent) is None:
            break


def _score(element: Element) -> float:
    if not element.points:
        return 0.0
    score = element.points
    if _is_teaser(element):
        score /= 2
    elif element.tag == "article":
        score = 2 * score + 25
    elif element.tag == "main" or element.names & ARTICLE_WORDS:
        score = 1.5 * score + 10
    elif element.holds_title and element.parent is not None:
        score = 1.25 * score + 2
    return score * (1 - element.link_chars / element.n_chars)


def _is_teaser(element: Element) -> bool:
    """Return whether the element is a short article that starts with a linked subheading."""
    first_block = element.opening
    if (
        element.tag != "article"
        or element.holds_title
        or element.n_chars > _LONGEST_TEASER
    ):
        return False
    return first_block.element.tag in HEADINGS and 2 * first_block.link_chars > len(
        first_block.text
    )


def _is_link_list(element: Element) -> bool:
    return (
        element.tag not in ("li", "td", "th", "tr")
        and 2 * element.link_chars > element.n_chars
    )


def _is_label(element: Element) -> bool:
    """Return whether a paragraph is a short sentence fragment, such as "Skip to content"."""
    is_short = element.tag == "p" and element.n_chars < _FULL_LINE
    return is_short and not element.opening.text.endswith(_SENTENCE_ENDS)


def _is_nested(element: Element) -> bool:
    """Return whether the element has a parent other than the page root."""
    return element.parent is not None and element.parent.parent is not None


def _are_sections(element: Element, sibling: Element) -> bool:
    """Return whether both are sections, by tag or by same-level subheadings under a headline."""
    if element.tag != sibling.tag or element.tag == "section":
        return element.tag == sibling.tag
    first_tag = element.opening.element.tag
    is_under_headline = (
        _is_nested(element) and element.parent.holds_title and not element.holds_title
    )
    return (
        is_under_headline
        and first_tag in HEADINGS
        and first_tag == sibling.opening.element.tag
    )


def _table_in_text(element: Element, page: Page) -> Element | None:
    """Return a cell or row's table if sibling paragraphs suggest it is content, not layout."""
    while element.tag in _TABLE_PARTS:
        element = element.parent
    if element.tag != "table" or not _is_nested(element):
        return None
    siblings = (other for other in page.elements if other.parent is element.parent)
    return (
        element
        if any(p.tag == "p" and p.n_chars >= _FULL_LINE for p in siblings)
        else None
    )


def _enclosing_article(element: Element | None) -> Element | None:
    """Return the nearest enclosing article element, preferring one that contains the headline."""
    articles = []
    while element is not None:
        if element.tag == "article":
            articles.append(element)
        element = element.parent
    return max(articles, key=lambda article: article.holds_title, default=None)


def _with_siblings(candidate: Element, page: Page) -> set[Element]:
    """Return the enclosing article if any, otherwise the candidate and its qualifying siblings."""
    if article := _enclosing_article(candidate):
        return {article}
    if (
        _is_link_list(candidate)
        and candidate.parent is not None
        or not _score(candidate)
    ):
        return set()

    min_score = max(10.0, SIBLING_SHARE * _score(candidate))
    candidate = _table_in_text(candidate, page) or candidate
    while (
        not _is_landmark(candidate)
        and candidate.parent
        and candidate.parent.n_chars == candidate.n_chars
    ):
        candidate = candidate.parent
    if _is_landmark(candidate):
        return {candidate}

    def should_include(sibling: Element) -> bool:
        has_same_markup = (sibling.tag, sibling.attributes) == (
            candidate.tag,
            candidate.attributes,
        )
        # Without attributes, matching tags only imply a continuation if both act as paragraphs.
        are_paragraphs = (
            candidate.is_one_block and sibling.is_one_block and _is_nested(candidate)
        )
        is_continuation = has_same_markup and (
            bool(candidate.attributes) or are_paragraphs
        )
        is_text = (
            sibling.tag in _TEXT_PARTS
            and not _is_label(sibling)
            or sibling.tag == "header"
        )
        return (
            is_continuation
            or is_text
            or _are_sections(candidate, sibling)
            or _score(sibling) >= min_score
        )

    siblings = (
        other
        for other in page.elements
        if other.parent is candidate.parent and other.n_chars
    )
    return {
        candidate,
        *(
            other
            for other in siblings
            if should_include(other) and not _is_link_list(other)
        ),
    }
