"""Detect page boilerplate, such as notices and comments, regardless of how much prose it contains."""

from bisect import bisect_left
from collections import defaultdict

from tastelab.llm.page_blocks import Block, Element, Page
from tastelab.llm.page_markup import (
    ADVERT_LABEL,
    COMMENTS_HEADING,
    HEADINGS,
    LAYOUT_TAGS,
    BYLINE_PATTERN,
)
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_BYLINE_CHARS = 80
_MAX_NAME_WORDS = 3


def mark_boilerplate(page: Page) -> None:
    """Set ``is_furniture`` on boilerplate elements, and count the prose and paragraphs remaining in the others."""
    paragraph_parents = {
        element.parent for element in page.elements if element.tag == "p"
    }
    for element in page.elements:
        is_content = element.in_content or (
            element.parent in paragraph_parents
            and element.parent.tag not in ("", "body")
        )
        element.is_furniture = element.markup.is_furniture or (
            element.markup.is_header and not is_content
        )
    _mark_labelled_boilerplate(page)
    _resolve_boilerplate(page)
    if containers := _find_comments_and_teasers(page):
        for container in containers:
            container.is_furniture = True
        _resolve_boilerplate(page)


def _mark_labelled_boilerplate(page: Page) -> None:
    """Mark containers starting with a label like "Comments" or "Advertisement", or following a comments heading."""
    comments_start_by_parent = {}
    for i, (text, _, _, element) in enumerate(page.blocks):
        is_comments_heading = (
            element.tag in HEADINGS
            and element.tag != "h1"
            and COMMENTS_HEADING.fullmatch(text)
        )
        if element.parent and (is_comments_heading or ADVERT_LABEL.fullmatch(text)):
            container = element if element.stop > i + 1 else element.parent
            if (
                container.start == i
                and container.tag in ("div", "section")
                and element.tag != "h1"
            ):
                container.is_furniture = True
            elif is_comments_heading:
                comments_start_by_parent[element.parent] = element.place
    # A heading followed by sibling paragraphs starts an article section, not a comment thread.
    for element in page.elements if comments_start_by_parent else ():
        if element.tag == "p" and element.place > comments_start_by_parent.get(
            element.parent, element.place
        ):
            del comments_start_by_parent[element.parent]
    for element in page.elements if comments_start_by_parent else ():
        element.is_furniture |= element.place >= comments_start_by_parent.get(
            element.parent, element.place + 1
        )


def _resolve_boilerplate(page: Page) -> None:
    """Propagate boilerplate flags, exempting forms and containers that wrap an h1 and most of the page's prose."""
    for element in (page.root, *page.elements):
        element.prose, element.paragraphs, element.has_h1 = (
            0,
            0,
            element.tag in ("h1", "main"),
        )
    for block in page.blocks:
        block.element.prose += (
            0 if block.element.tag == "h1" else len(block.text) - block.linked
        )
    for element in reversed(page.elements):
        if not element.is_furniture or _may_wrap_content(element):
            element.parent.prose += element.prose
            element.parent.paragraphs += element.paragraphs + (element.tag == "p")
        element.parent.has_h1 |= element.has_h1
    for element in page.elements:
        is_wrapper = (
            element.is_furniture
            and _may_wrap_content(element)
            and 2 * element.prose > page.root.prose
        )
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_wrapper
        )


def _may_wrap_content(element: Element) -> bool:
    return element.has_h1 and (element.tag == "form" or element.tag in LAYOUT_TAGS)


def _find_comments_and_teasers(page: Page) -> list[Element]:
    """Find unlabelled comments and teasers: similar siblings after the article's last paragraph, each with a byline."""
    siblings_by_signature = defaultdict(list)
    for element in page.elements:
        if (
            element.tag in ("div", "section", "article", "li")
            and element.stop > element.start + 1
        ):
            if not element.is_furniture and not element.has_h1:
                siblings_by_signature[
                    element.parent, element.tag, element.markup.names
                ].append(element)
    sibling_groups = [
        siblings for siblings in siblings_by_signature.values() if len(siblings) > 1
    ]
    if not sibling_groups:
        return []
    content_blocks = [
        (i, block)
        for i, block in enumerate(page.blocks)
        if not block.element.is_furniture
    ]
    h1_index = next((i for i, block in content_blocks if block.element.tag == "h1"), -1)
    prose_indices = [
        i for i, block in content_blocks if i > h1_index and _is_prose(block)
    ]
    matches = []
    for siblings in sibling_groups:
        start, stop = bisect_left(prose_indices, siblings[0].start), bisect_left(
            prose_indices, siblings[-1].stop
        )
        prev_prose, next_prose = (
            (
                page.blocks[prose_indices[i]].element
                if 0 <= i < len(prose_indices)
                else None
            )
            for i in (start - 1, stop)
        )
        if not prev_prose or (
            next_prose
            and next_prose.tag == prev_prose.tag
            and next_prose.parent is prev_prose.parent
        ):
            continue
        thread = siblings[0].parent
        is_outside_article = (
            not thread.in_article
            and not thread.has_h1
            and (prev_prose.parent or prev_prose).stop <= siblings[0].start
        )
        if all(
            _is_thread_entry(sibling, page.blocks, is_outside_article)
            for sibling in siblings
        ):
            is_dedicated_container = thread.start >= prev_prose.stop and not (
                next_prose and next_prose.start < thread.stop
            )
            matches += [thread] if is_dedicated_container else siblings
    return matches


def _is_thread_entry(
    container: Element, blocks: list[Block], is_outside_article: bool
) -> bool:
    """Check for a byline. A bare name counts only outside the article, where it cannot be a glossary term."""
    first = blocks[container.start]
    last = blocks[container.stop - 1]
    if any(block.is_signed and _is_label(block) for block in (first, last)):
        return True
    if container.tag == "article":
        return first.linked > 0 or _is_label(first)
    is_author_name = (
        is_outside_article
        and len(first.text.split()) <= _MAX_NAME_WORDS
        and first.text[0].isalpha()
    )
    return _is_label(first) and (
        is_author_name or bool(BYLINE_PATTERN.search(first.text))
    )


def _is_label(block: Block) -> bool:
    return (
        not _is_prose(block)
        and block.element.tag not in HEADINGS
        and any(map(str.isalpha, block.text))
    )


def _is_prose(block: Block) -> bool:
    is_sentence = len(block.text) > _MAX_BYLINE_CHARS or block.text[-1] in ".!?。！？"
    return (
        is_sentence
        and block.element.tag not in HEADINGS
        and 2 * block.linked < len(block.text)
    )
