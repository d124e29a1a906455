"""Classify an HTML element's role on a page from its tag, attributes and common phrases."""

import re
from typing import NamedTuple

from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by role. Unlisted tags are inline, unless their name contains a hyphen.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup header ul ol li dl dt dd blockquote pre figure figcaption address details summary "
    "table caption thead tbody tfoot tr td th".split()
)
LAYOUT_TAGS = frozenset("body main article section div center".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog fieldset".split())
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio button select textarea".split()
)
# Open elements that a start tag implicitly closes, as in lists and tables without end tags. Any block closes a <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Class, id or role keywords that indicate boilerplate, optionally with a position prefix or a container suffix.
_BOILERPLATE_WORDS = (
    "nav navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead topbar banner footer "
    "contentinfo copyright sidebar aside complementary widget related recommended trending share sharing social "
    "notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login search "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies respond discussion"
).split()
_BOILERPLATE_NAME = re.compile(
    f"(top|main|site|sub|side|page)?({'|'.join(_BOILERPLATE_WORDS)})(area|bar|block|box|form|links|list|slot|unit|wrap)?"
)
# Keywords that indicate an article, and keywords that indicate a byline (author or date).
_ARTICLE_WORDS = frozenset("article post entry story".split())
_BYLINE_WORDS = frozenset("author byline user username date".split())
# Class names with these prefixes describe an element's state or topic, e.g. has-sidebar or tag-social.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S+")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Common English, German, French and Spanish phrases for comment headings, advert labels and comment bylines.
COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader |user )?comments|(leser)?kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)
ADVERT_LABEL = re.compile(
    r"(advertisement|sponsored|anzeige|werbung|publicité|publicidad):?", re.IGNORECASE
)
BYLINE_PATTERN = re.compile(
    r"\w (says|said|wrote|sagt|schrieb|dit|écrit|dice|dijo) ?:$|\d \w+ ago\b"
    r"|(?<![\d.])\d{1,4}([-./])\d\d?\2\d{2,4}(?!\S)"
)


class Markup(NamedTuple):
    """Element properties derived from a start tag. Siblings with the same tag and ``names`` are considered similar."""

    names: tuple[str, ...] = ()
    is_block: bool = True
    is_main: bool = False
    is_article: bool = False
    is_header: bool = False
    is_furniture: bool = False
    is_hidden: bool = False
    is_link: bool = False
    is_byline: bool = False


def parse_markup(
    tag: str, attributes: dict[str, str | None], in_heading: bool, in_code_block: bool
) -> Markup:
    """Classify an element from its start tag.

    Ids in headings are ignored because they only repeat the heading text. In code blocks, names such as "comment"
    are used for syntax highlighting and do not indicate boilerplate.
    """
    is_block = (
        tag in TEXT_TAGS or tag in LAYOUT_TAGS or tag in _BOILERPLATE_TAGS or "-" in tag
    )
    if not attributes:
        flags = (
            tag == "main",
            tag == "article",
            tag == "header",
            tag in _BOILERPLATE_TAGS,
            tag in _SKIPPED_TAGS,
        )
        return Markup((), is_block, *flags, is_byline=tag in ("time", "cite"))
    label_attrs = (
        ("class", "role", "itemprop")
        if in_heading
        else ("class", "id", "role", "itemprop")
    )
    labels = " ".join(attributes.get(name) or "" for name in label_attrs)
    words = tuple(
        word.lower() for word in _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", labels))
    )
    has_boilerplate_label = any(
        map(_BOILERPLATE_NAME.fullmatch, words)
    ) or ADVERT_LABEL.fullmatch(attributes.get("aria-label") or "")
    is_exempt = in_code_block or tag in ("html", "body", "main")
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    return Markup(
        # Digits are significant in class names (col-8 vs. col-4), but in an id they are just a sequence number.
        names=words + tuple((attributes.get("class") or "").split()),
        is_block=is_block,
        is_main="main" in (tag, attributes.get("role")),
        is_article=tag == "article"
        or (tag != "body" and not _ARTICLE_WORDS.isdisjoint(words)),
        is_header=tag == "header" or "header" in words,
        is_furniture=tag in _BOILERPLATE_TAGS
        or bool(has_boilerplate_label and not is_exempt),
        is_hidden=tag in _SKIPPED_TAGS
        or bool(is_hidden)
        or (is_block and attributes.get("aria-hidden") == "true"),
        is_link=tag == "a" and "href" in attributes,
        is_byline=tag in ("time", "cite") or not _BYLINE_WORDS.isdisjoint(words),
    )
