"""Parse a possibly malformed HTML page into elements and text blocks in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass

# Block tags start a new text block, void tags have no content, and raw tag content is never shown.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to (tags it implicitly closes, scope boundary tags). An element stays open if a
# scope boundary was opened inside it.
_IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "main": (("aside", "footer", "header", "nav"), ()),
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_LINK_TARGET = re.compile(r"\s+(?:name|id)\s*=(?!.*href)", re.IGNORECASE | re.DOTALL)
_MAIN_ROLE = re.compile(r"""\srole\s*+=\s*+["']?main\b""", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the statistics accumulated for it during scoring."""

    tag: str
    attributes: str
    parent: Element | None
    names: Set[str] = frozenset()
    is_furniture: bool = False
    holds_title: bool = False
    has_control: bool = False
    opening: Block | None = None
    n_chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def is_one_block(self) -> bool:
        return self.opening is not None and len(self.opening.text) == self.n_chars


@dataclass(slots=True)
class Block:
    """Text between two block tags, with its innermost enclosing block element."""

    text: str
    link_chars: int
    element: Element
    number: int


class Page:
    """A page's block ``elements`` (parents first) and non-empty ``blocks``, in document order.

    An inline element's text is omitted if ``should_skip(tag, attributes)`` returns true.
    """

    def __init__(self, markup: str, should_skip):
        root = Element("body", "", None)
        self.elements, self.blocks = [root], []
        self._is_skipped = should_skip
        # Stack of open tags: (tag, block element containing its text, whether the text is skipped).
        self._open = [("", root, False)]
        self._depths = defaultdict(list)
        self._pieces, self._link_chars = [], 0

        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in ("", "html", "head", "body"):
                continue
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_ENDS and not _is_self_closing(attributes):
                position = _RAW_ENDS[tag].search(markup, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(markup[position:])
        self._end_block()

    def measure(self, blocks: list[Block]) -> None:
        """Recompute each element's character counts, first block and title flag from ``blocks``."""
        for element in self.elements:
            element.n_chars = element.link_chars = element.points = 0
            element.holds_title, element.opening = False, None
        for block in reversed(blocks):
            block.element.n_chars += len(block.text)
            block.element.link_chars += block.link_chars
            block.element.opening = block
        for element in reversed(self.elements[1:]):
            if not element.opening:
                continue
            parent = element.parent
            element.holds_title |= element.tag in ("h1", "main")
            parent.holds_title |= element.holds_title
            parent.n_chars += element.n_chars
            parent.link_chars += element.link_chars
            if not parent.opening or element.opening.number < parent.opening.number:
                parent.opening = element.opening

    def _add_text(self, text: str) -> None:
        if not text or self._open[-1][2]:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub("�", text))
        self._pieces.append(text)
        if self._depths["a"]:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            element = self._open[-1][1]
            self.blocks.append(Block(text, link_chars, element, len(self.blocks)))
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._end_implied(tag)
        elif tag == "a":
            self._end("a")
            if _LINK_TARGET.match(attributes):
                return
        elif tag in ("button", "input"):
            self._open[-1][1].has_control = True
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and _is_self_closing(attributes):
            return
        _, element, is_skipped = self._open[-1]
        if tag in BLOCK_TAGS:
            is_main = tag in ("div", "section") and _MAIN_ROLE.search(attributes)
            element = Element("main" if is_main else tag, attributes, element)
            self.elements.append(element)
        else:
            is_skipped = is_skipped or self._is_skipped(tag, attributes)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_skipped))

    def _end_implied(self, tag: str) -> None:
        parent_tag = self._open[-1][1].tag
        if (
            parent_tag == "p"
            or parent_tag in HEADINGS
            and (tag == "p" or tag in HEADINGS)
        ):
            self._close_from(self._depths[parent_tag][-1])
        if tag in _IMPLIED_ENDS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_ENDS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if depth := self._innermost(HEADINGS if tag in HEADINGS else (tag,)):
            _, element, is_skipped = self._open[depth]
            if element is self._open[-1][1] or tag in BLOCK_TAGS:
                self._close_from(depth)
            elif is_skipped or tag == "a":
                self._end_block()
                self._close_from(depth)

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith(('"/', "'/", " /"))
