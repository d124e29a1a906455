"""Extract the root-to-leaf tag path of each text block in an HTML page."""

from dataclasses import dataclass, field
from typing import NamedTuple, Self

from tastelab.llm.page_blocks import Block, Element, Page, parse_page
from tastelab.llm.page_furniture import mark_boilerplate
from tastelab.llm.page_markup import TEXT_TAGS
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(eq=False, repr=False)
class TagPath:
    """A path that extends its ``parent`` by one tag and class. Equal paths within a page share one instance.

    ``region`` is the path of the enclosing layout container; an article is a single region regardless of its contents.
    ``content_marks`` scores one point for passing through a main element and one for passing through an article.
    ``in_story`` is true if the path passes through the smallest container holding both the headline and some prose.
    """

    tag: str = ""
    parent: Self | None = None
    depth: int = 0
    in_main: bool = False
    in_article: bool = False
    in_story: bool = False
    region: Self | None = None
    steps: dict = field(default_factory=dict)

    @property
    def content_marks(self) -> int:
        return self.in_main + self.in_article

    def step(
        self,
        tag: str,
        label: tuple = (),
        is_layout: bool = True,
        is_story: bool = False,
    ) -> Self:
        """Get or create the child path. Siblings with the same tag and ``label`` share it."""
        key = tag, label, is_story
        if key not in self.steps:
            flags = (
                self.in_main or tag == "main",
                self.in_article or tag == "article",
                self.in_story or is_story,
            )
            path = self.steps[key] = TagPath(tag, self, self.depth + 1, *flags)
            path.region = (
                path
                if tag == "article" or (is_layout and not self.in_article)
                else self.region
            )
        return self.steps[key]


class TextNode(NamedTuple):
    """A text block and the tag ``path`` that leads to it."""

    text: str
    linked: int
    element: Element
    path: TagPath


def extract_text_nodes(html: str) -> list[TextNode]:
    """Return the visible text blocks in document order, excluding those the markup identifies as boilerplate."""
    page = parse_page(html)
    mark_boilerplate(page)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    for block in _find_headlines(blocks, page.title):
        block.element.has_headline = True
    for element in reversed(page.elements):
        element.parent.has_headline |= element.has_headline
    paths = _build_tag_paths(page)
    return [
        TextNode(
            text,
            link_chars,
            element,
            _leaf_path(paths[element], link_chars >= len(text)),
        )
        for text, link_chars, _, element in blocks
    ]


def _find_headlines(blocks: list[Block], title: str) -> list[Block]:
    """Return the headline blocks, preferring h1 headings inside the content.

    Otherwise, return the h1 headings absent from the page title plus the longest h1 or h2 that appears in it.
    Shorter matches are assumed to be the site name.
    """
    h1_blocks = [block for block in blocks if block.element.tag == "h1"]
    if any(block.element.in_content for block in h1_blocks):
        return [block for block in h1_blocks if block.element.in_content]
    title_matches = [
        block
        for block in blocks
        if block.element.tag in ("h1", "h2") and block.text in title
    ]
    longest_match = sorted(
        title_matches, key=lambda block: (len(block.text), block.element.tag == "h1")
    )[-1:]
    return longest_match + [block for block in h1_blocks if block.text not in title]


def _build_tag_paths(page: Page) -> dict[Element, TagPath]:
    """Map each non-boilerplate element to its tag path.

    Unnamed siblings are distinguished by whether they contain the headline and, in layout tables, by column.
    """
    article_container = _find_article_container(page)
    paths = {page.root: TagPath()}
    layout_table_elements = set()
    paths[page.root].region = paths[page.root]
    for element in (element for element in page.elements if not element.is_furniture):
        markup, parent = element.markup, element.parent
        has_most_prose = 2 * element.prose > page.root.prose
        is_article = (
            element is article_container
            and markup.is_article
            and has_most_prose
            and not paths[parent].in_article
        )
        tag = "main" if markup.is_main else "article" if is_article else element.tag
        contains_article = element.has_headline or (
            element.paragraphs > 0 and has_most_prose
        )
        is_layout_candidate = contains_article and (
            element.has_headline or not parent.has_headline or parent.tag == "body"
        )
        if is_layout_candidate if tag == "table" else parent in layout_table_elements:
            layout_table_elements.add(element)
        is_column = tag == "td" and element in layout_table_elements
        is_headline_branch = element.has_headline and (
            tag == "article" or not markup.names
        )
        is_layout = is_column or (
            tag not in TEXT_TAGS and (tag != "section" or bool(markup.names))
        )
        label = markup.names, is_headline_branch, is_column and element.place
        paths[element] = paths[parent].step(
            tag, label, is_layout, element is article_container
        )
    return paths


def _find_article_container(page: Page) -> Element | None:
    """Return the smallest container with the headline and some prose, or None if absent or it spans the whole page."""
    candidates = [
        element
        for element in page.elements
        if element.has_headline and element.prose > 0 and element.tag not in TEXT_TAGS
    ]
    return (
        candidates[-1]
        if candidates and candidates[-1].stop - candidates[-1].start < len(page.blocks)
        else None
    )


def _leaf_path(path: TagPath, is_link: bool) -> TagPath:
    """Append an ``a`` step for link-only blocks outside main and article elements.

    This distinguishes navigation menus from content lists that use the same tags.
    """
    return path.step("a") if is_link and not path.content_marks else path
