"""Parse an HTML page into text blocks, each linked to its containing element."""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple, Self

from tastelab.llm.page_markup import (
    IMPLIED_END_TAGS,
    HEADINGS,
    VOID_TAGS,
    Markup,
    parse_markup,
)
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element spanning the blocks in ``[start, stop)``. ``parent`` is the enclosing block-level element.

    The fields from ``is_furniture`` onward are populated after parsing. Their counts include descendants.
    """

    tag: str
    markup: Markup
    parent: Self | None = None
    start: int = 0
    stop: int = 0
    place: int = 0
    children: int = 0
    is_unread: bool = False
    in_link: bool = False
    in_byline: bool = False
    in_article: bool = False
    in_content: bool = False
    is_furniture: bool = False
    has_h1: bool = False
    has_headline: bool = False
    prose: int = 0
    paragraphs: int = 0


class Block(NamedTuple):
    """A run of inline text. ``linked`` counts its link characters; ``is_signed`` flags author or date markup."""

    text: str
    linked: int
    is_signed: bool
    element: Element


class Page(NamedTuple):
    """A parsed page: the visible ``blocks`` and block-level ``elements`` under ``root``, both in document order."""

    title: str
    root: Element
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Unclosed elements are closed roughly where a browser would close them."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects those it does not recognize.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    root, *elements = parser.elements
    return Page(" ".join("".join(parser.title).split()), root, elements, parser.blocks)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", Markup())]
        self.blocks = []
        self.title = []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._block = self.elements[0]
        self._pieces = []
        self._linked = 0
        self._is_signed = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_unread:
                self._end_block()
            return
        in_heading = tag in HEADINGS or self._block.tag in HEADINGS
        markup = parse_markup(
            tag,
            dict(attrs),
            in_heading,
            self._open_tags["pre"] + self._open_tags["code"] > 0,
        )
        if markup.is_block and not self._open[-1].is_unread:
            self._end_block()
            while self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_innermost()
        elif tag == "a":
            self.handle_endtag(tag)

        enclosing = self._open[-1]
        element = Element(tag, markup, self._block, len(self.blocks))
        element.is_unread = (
            enclosing.is_unread
            or markup.is_hidden
            or (markup.is_furniture and not markup.is_block)
        )
        element.in_link = enclosing.in_link or markup.is_link
        element.in_byline = markup.is_byline or (
            enclosing.in_byline and not markup.is_block
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if markup.is_block and not element.is_unread:
            element.in_article = self._block.in_article or markup.is_article
            element.in_content = (
                self._block.in_content or markup.is_article or markup.is_main
            )
            self._block.children = element.place = self._block.children + 1
            self.elements.append(element)
            self._block = element

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(data)
            self._is_signed |= element.in_byline
            if element.in_link:
                self._linked += len(" ".join(data.split()))
        elif element.tag == "title" and not self._open_tags["svg"]:
            self.title.append(data)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._linked, self._is_signed, self._block))
        self._pieces, self._linked, self._is_signed = [], 0, False

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._block:
            self._end_block()
            element.stop, self._block = len(self.blocks), element.parent
        return element.tag
