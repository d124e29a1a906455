"""Main text extraction using tag-path ratios (based on Wu, Li, Hu and Wu, "Web news extraction via path ratios").

Article blocks share a few root-to-leaf tag paths with high text and punctuation density; menus and notices use
other paths. For each page, the ratios of each path are fused into one score, the scores are smoothed over the path
tree so that headings and lists are kept with adjacent paragraphs, and a threshold selects the content paths.
Pages are processed independently, so the job needs no shuffle.
"""

import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.llm.page_blocks import Element
from tastelab.llm.page_markup import HEADINGS, TEXT_TAGS
from tastelab.llm.tables import use_small_batches
from tastelab.llm.tag_paths import TextNode, TagPath, extract_text_nodes
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_THRESHOLD = 0.5

# Decay factor applied when a score propagates across a layout container boundary.
_BOUNDARY_DECAY = 0.3
# Score multiplier applied once for being inside a main or article element, and once for being near the headline.
_MARKUP_BONUS = 6.0
# Replaces the headline bonus for paths in a secondary container within the headline's, which may be an inset.
_ARTICLE_BONUS = 3.0
# Paths above this link density are treated as navigation, regardless of position.
_MAX_LINK_DENSITY = 0.7
_PUNCTUATION = regex.compile(r"[.,;:!?。，、；：！？،؛؟।]")


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. A path is content if its smoothed score is at least ``threshold`` times the maximum, so tied
    paths are kept or dropped together. Null html and pages without an article yield an empty string, and malformed
    markup is parsed roughly as a browser would. All rows and other columns are preserved; existing ``text`` and
    ``n_chars`` columns are overwritten.
    """
    use_small_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "", threshold) for html in html_batch],
            pa.string(),
        )

    extracted = pages.withColumn("text", extract(F.make_valid_utf8("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(html: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    blocks = extract_text_nodes(html)
    nodes_by_path = defaultdict(list)
    for block in blocks:
        nodes_by_path[block.path].append(block)
    headline_regions = _headline_regions(blocks)
    fused_scores = {
        path: _fused_density_score(nodes) * _score_multiplier(path, headline_regions)
        for path, nodes in nodes_by_path.items()
        if not _is_navigation(path, nodes)
    }
    smoothed_scores = _smooth_scores(fused_scores)
    min_score = threshold * max(smoothed_scores.values(), default=0)
    content_paths = {
        path for path, score in smoothed_scores.items() if score >= min_score
    }
    if any(path.in_story for path in content_paths):
        content_paths |= {
            block.path
            for block in blocks
            if block.path.in_story and _is_headline(block)
        }
    content_paths |= _enclosed_paths(blocks, content_paths) & fused_scores.keys()
    return "\n".join(block.text for block in _content(blocks, content_paths))


def _headline_regions(blocks: list[TextNode]) -> set[TagPath]:
    """Return the headline's region and the region of the element with the most non-link text in its container."""
    text_lengths = Counter()
    for block in blocks:
        if block.path.in_story and block.path.tag in TEXT_TAGS:
            text_lengths[block.path.region, block.element.parent] += (
                len(block.text) - block.linked
            )
    top_regions = {region for (region, _), _ in text_lengths.most_common(1)}
    return top_regions | {block.path.region for block in blocks if _is_headline(block)}


def _score_multiplier(path: TagPath, headline_regions: set[TagPath]) -> float:
    proximity_bonus = (
        _MARKUP_BONUS
        if path.region in headline_regions
        else _ARTICLE_BONUS if path.in_story else 1
    )
    return proximity_bonus * _MARKUP_BONUS**path.content_marks


def _enclosed_paths(
    blocks: list[TextNode], content_paths: set[TagPath]
) -> set[TagPath]:
    """Smooth in document order: return paragraph, list and quote paths that occur only within the content span."""
    body_indices = [
        i
        for i, block in enumerate(blocks)
        if block.path in content_paths and block.path.tag not in HEADINGS
    ]
    if not body_indices:
        return set()
    body_ancestors = _ancestor_elements([blocks[body_indices[0]]])
    headline_indices = (
        i
        for i in range(body_indices[0])
        if _is_headline(blocks[i]) and blocks[i].element.parent in body_ancestors
    )
    start = next(
        (i for i in headline_indices if blocks[i].path.in_story), body_indices[0]
    )
    outside_paths = {
        block.path for block in blocks[:start] + blocks[body_indices[-1] :]
    }
    return {
        block.path
        for block in blocks[start : body_indices[-1]]
        if block.path.tag in TEXT_TAGS
    } - outside_paths


def _content(blocks: list[TextNode], content_paths: set[TagPath]) -> list[TextNode]:
    """Return the blocks on content paths, excluding headings of containers whose other blocks are all dropped."""
    selected = [block for block in blocks if block.path in content_paths]
    content_ancestors = _ancestor_elements(
        block
        for block in selected
        if block.path.tag not in HEADINGS or _is_headline(block)
    )
    dropped_containers = (
        _ancestor_elements(block for block in blocks if block.path not in content_paths)
        - content_ancestors
    )
    return [
        block
        for block in selected
        if not content_ancestors or block.element.parent not in dropped_containers
    ]


def _ancestor_elements(blocks: Iterable[TextNode]) -> set[Element]:
    elements = set()
    for block in blocks:
        element = block.element
        while element and element not in elements:
            elements.add(element)
            element = element.parent
    return elements


def _is_headline(block: TextNode) -> bool:
    return block.path.tag in HEADINGS and block.element.has_headline


def _is_navigation(path: TagPath, nodes: list[TextNode]) -> bool:
    is_content_heading = path.tag in HEADINGS and path.content_marks > 0
    link_chars = sum(node.linked for node in nodes)
    total_chars = sum(len(node.text) for node in nodes)
    return link_chars > _MAX_LINK_DENSITY * total_chars and not is_content_heading


def _fused_density_score(nodes: list[TextNode]) -> float:
    """Return the geometric mean of a path's text and punctuation densities, both per node and per container.

    An article's paragraphs share one container, whereas every comment, teaser or list item has its own.
    """
    text_length = 1 + sum(max(len(node.text) - node.linked, 0) for node in nodes)
    punctuation_count = 1 + sum(len(_PUNCTUATION.findall(node.text)) for node in nodes)
    counts = len(nodes), len(
        {
            node.element if node.path.tag == "li" else node.element.parent
            for node in nodes
        }
    )
    return statistics.geometric_mean(
        total / count for total in (text_length, punctuation_count) for count in counts
    )


def _smooth_scores(fused_scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Assign each path the highest score propagated to it, decayed at every container boundary crossed.

    A heading also applies to its sibling containers, so their boundaries cause no decay for the heading.
    """
    region_scores = {}
    for path, score in fused_scores.items():
        region = path.region
        while region and score > region_scores.get(region, -1):
            region_scores[region] = score
            region, score = (
                region.parent and region.parent.region,
                score * _BOUNDARY_DECAY,
            )
    max_score = max(fused_scores.values(), default=0)
    heading_scores = {
        path: min(region_scores[path.region] / _BOUNDARY_DECAY, max_score)
        for path in fused_scores
        if path.tag in HEADINGS
    }
    for region in sorted(region_scores, key=lambda region: region.depth)[1:]:
        region_scores[region] = max(
            region_scores[region], region_scores[region.parent.region] * _BOUNDARY_DECAY
        )
    return {
        path: max(region_scores[path.region], heading_scores.get(path, 0))
        for path in fused_scores
    }
