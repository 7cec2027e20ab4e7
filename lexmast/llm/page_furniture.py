"""Detect page boilerplate such as menus, sidebars, notices, adverts and comments.

A tag such as ``nav`` is conclusive. A class or id is only a hint, because sites may also name a
whole layout after its sidebar, or a section after its topic.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from lexmast.llm.html_blocks import HEADINGS, Element, Page

# Tags and class, id or role keywords that indicate boilerplate, followed by those for articles.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object option select svg "
    "template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog "
    "announcement aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion disqus feedback foot footer "
    "gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notification "
    "pager pagination paywall popup promo promotion rail recommended related replies reply respond "
    "responses search share sharing side sidebar sidenav signup social sponsor sponsored subscribe "
    "toolbar topbar topnav trending widget widgets".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Boilerplate keywords that can also denote an article's layout wrapper or page-builder widgets.
LAYOUT_WORDS = frozenset("aside rail side sidebar".split())
BUILDER_WORDS = frozenset(["widget", "widgets"])

# Patterns for comment section headings, other boilerplate headings and comment bylines.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|replies)(?: \(\d+\))?|\d+ responses?(?: to .*)?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_BOILERPLATE_HEADING = re.compile(
    rf"{_COMMENTS_HEADING.pattern}|related (?:articles|posts|stories)|you (?:may|might) also like"
    r"|most (?:popular|read)|advertisement|share this(?: \w+)?",
    re.IGNORECASE,
)
_BYLINE = re.compile(r"\b(?:says|wrote|ago)\b|\d{4}-\d\d-\d\d|\d:\d\d")
_MAX_LABEL_LENGTH = 80
_POST_TAGS = ("article", "div", "li")
_MIN_THREAD_POSTS = 3

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_DESCRIPTION = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
    r"|(?<!\S)[a-z]++[-_](?:open|closed|enabled|disabled|free)(?!\S)"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Common CSS classes that hide an element, and responsive classes that show it on wider screens.
_HIDING_CLASSES = frozenset(
    "d-none hidden screen-reader-text sr-only visually-hidden".split()
)
_RESPONSIVE_DISPLAY_CLASS = re.compile(
    r"\b(?:sm|md|lg|xl)[:-](?:block|flex|grid|inline|table)\b"
)


def mark_boilerplate(page: Page, lenient: bool = False) -> None:
    """Flag boilerplate elements and their descendants, keeping headings in an article's header.

    Args:
        lenient: Fallback for pages that otherwise yield no text. Keeps forms and layout wrappers
            around an article, widgets inside one, and elements that would be flagged only for
            their structure or position.
    """
    page.measure(page.blocks)
    root, *elements = page.elements
    for element in elements:
        is_section = element.tag == "section" or element.tag in HEADINGS
        element.names = _attribute_words(
            element.attributes, _heading(element) if is_section else ""
        )
    main_ancestors = _with_ancestors(
        element for element in elements if element.tag == "main"
    )
    article_ancestors = (
        _with_ancestors(filter(_is_plain_article, elements)) if lenient else set()
    )
    unmarked = set() if lenient else _find_unmarked_boilerplate(elements)

    in_article, in_header = set(), set()
    for element in elements:
        tag, names = element.tag, element.names
        if element.parent in in_article or tag in ARTICLE_TAGS or names & ARTICLE_WORDS:
            in_article.add(element)
        if element.parent in in_header or tag == "header" or "header" in names:
            in_header.add(element)
        hints = names & BOILERPLATE_WORDS
        if lenient and element.parent in in_article:
            hints -= BUILDER_WORDS
        is_headline = element in in_article and (element.holds_title or tag in HEADINGS)
        is_page_header = element in in_header and not is_headline
        is_likely_boilerplate = (
            tag == "form" or bool(hints) or is_page_header or element in unmarked
        )

        is_layout = (
            element.holds_title
            or element in article_ancestors
            and hints <= LAYOUT_WORDS
        )
        has_most_text = tag != "header" and 2 * element.n_chars > root.n_chars
        if element in main_ancestors or is_layout and has_most_text:
            in_header.discard(element)
            is_likely_boilerplate = False
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or "hidden" in names
            or _has_boilerplate_heading(element)
        )
        element.is_furniture = (
            element.parent.is_furniture or is_boilerplate or is_likely_boilerplate
        )


def is_inline_furniture(tag: str, attributes: str) -> bool:
    """Return whether an inline element is boilerplate to exclude from the surrounding text."""
    # On inline elements, an id is an anchor target and "comment" is a syntax highlighting class.
    names = _attribute_words(
        attributes, subject=attributes if tag in ("a", "span") else ""
    )
    has_boilerplate_name = "hidden" in names or bool(
        names & BOILERPLATE_WORDS - {"comment"}
    )
    *prefixes, suffix = tag.split("-")
    is_page_header = suffix == "header" and ARTICLE_WORDS.isdisjoint(prefixes)
    is_custom_boilerplate = bool(prefixes) and (
        suffix in BOILERPLATE_WORDS - BUILDER_WORDS or is_page_header
    )
    return tag in BOILERPLATE_TAGS or has_boilerplate_name or is_custom_boilerplate


def _attribute_words(attributes: str, subject: str) -> set[str]:
    """Extract the words in class, id, role and itemprop, adding "hidden" for hidden elements.

    An id such as "binary-search" is ignored if it only repeats words from ``subject``, since it
    then describes the topic rather than indicating boilerplate.
    """
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "id" and _matches_subject(_words(value), subject):
            continue
        if name in ("class", "id", "role", "itemprop"):
            labels = _DESCRIPTION.sub("", value.strip("\"'"))
            words |= _words(labels) - {"hidden"}
            if _HIDING_CLASSES.intersection(
                labels.split()
            ) and not _RESPONSIVE_DISPLAY_CLASS.search(labels):
                words.add("hidden")
        elif name == "hidden" or name == "aria-hidden" and "true" in value:
            words.add("hidden")
        elif name == "style" and _INVISIBLE.search(value):
            words.add("hidden")
    return words


def _words(text: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(text)))


def _matches_subject(words: set[str], subject: str) -> bool:
    return not words <= BOILERPLATE_WORDS and words <= _words(
        subject[:_MAX_LABEL_LENGTH]
    )


def _heading(element: Element) -> str:
    """Return the text of the element's first block if it is a heading, else an empty string."""
    first_block = element.opening
    return (
        first_block.text if first_block and first_block.element.tag in HEADINGS else ""
    )


def _has_boilerplate_heading(element: Element) -> bool:
    """Return whether the element's own heading, such as "3 comments", indicates boilerplate."""
    if element.holds_title or element.tag in ARTICLE_TAGS or not _heading(element):
        return False
    heading = element.opening.element
    is_own_heading = element is heading or element is heading.parent
    return is_own_heading and bool(
        _BOILERPLATE_HEADING.fullmatch(element.opening.text.rstrip(":"))
    )


def _is_plain_article(element: Element) -> bool:
    is_article = element.tag in ARTICLE_TAGS or bool(
        element.names & ARTICLE_WORDS - {"text"}
    )
    return is_article and not element.names & BOILERPLATE_WORDS


def _find_unmarked_boilerplate(elements: list[Element]) -> set[Element]:
    """Find comments, teasers and notices that cannot be identified by tag or attributes."""
    implicit_forms = filter(_is_implicit_form, elements)
    return {
        *_find_comment_posts(elements),
        *_secondary_articles(elements),
        *_trailing_comments(elements),
        *implicit_forms,
    }


def _is_implicit_form(element: Element) -> bool:
    """Return whether a div or section acts as a form: one paragraph plus a button or field."""
    is_control_container = element.has_control and element.tag in ("div", "section")
    return (
        is_control_container
        and element.is_one_block
        and element.opening.element.tag == "p"
    )


def _secondary_articles(elements: list[Element]) -> list[Element]:
    """If an article element contains the headline, return the others not clearly part of it."""
    articles = [element for element in elements if element.tag == "article"]
    if not any(
        article.holds_title and not article.is_one_block for article in articles
    ):
        return []
    untitled = (article for article in articles if not article.holds_title)
    return [
        a for a in untitled if a.parent.tag != "article" and not a.names & ARTICLE_WORDS
    ]


def _trailing_comments(elements: list[Element]) -> list[Element]:
    """Return comment headings, such as "3 comments", and their following siblings.

    A section is skipped if it is followed by another heading of the same or a higher level.
    """
    sections_by_parent = {}
    for element in elements:
        section = sections_by_parent.get(element.parent)
        if section and not (element.tag in HEADINGS and element.tag <= section[0].tag):
            section.append(element)
        elif element.tag in HEADINGS and _COMMENTS_HEADING.fullmatch(
            _heading(element).rstrip(":")
        ):
            sections_by_parent.setdefault(element.parent, []).append(element)
        elif section:
            del sections_by_parent[element.parent]
    return [
        element
        for section in sections_by_parent.values()
        if not section[0].holds_title
        for element in section
    ]


def _find_comment_posts(elements: list[Element]) -> set[Element]:
    """Find user comments: groups of siblings that each start with a short byline."""
    threads = defaultdict(list)
    for element in elements:
        byline = element.opening
        if element.tag not in _POST_TAGS or element.parent.holds_title or not byline:
            continue
        is_short = len(byline.text) < min(element.n_chars, _MAX_LABEL_LENGTH)
        if is_short and byline.link_chars and _BYLINE.search(byline.text):
            threads[element.parent, element.tag].append(element)
    return {
        post
        for posts in threads.values()
        if len(posts) >= _MIN_THREAD_POSTS
        for post in posts
    }


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element is not None and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
