"""Parse HTML into text blocks with shallow features (Kohlschütter et al. 2010).

Every non-inline tag ends a block. Malformed markup is handled as in browsers: an end tag closes all
open descendants of its element, an unmatched end tag is ignored, an omitted one is implied by the
next paragraph, item, cell or row, and an unclosed comment or script runs to the end of the input.
Time and memory are linear in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

#: `link_density` is the fraction of a block's characters inside links. `in_furniture` is 1 inside
#: boilerplate such as a menu or ad. A block's box is its nearest container with multiple blocks.
#: `in_article` is 1 inside the region the page marks as content, and -1 outside that region or
#: outside a box that has both the title and the most prose. `box_share` is the box's fraction of
#: the page's prose, and 0 in boilerplate and outside the article.
FEATURE_NAMES = (
    *("words", "link_density"),
    *("previous_words", "previous_link_density", "next_words", "next_link_density"),
    *("is_title", "in_furniture", "in_article", "box_share", "box_has_title"),
)


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by parsing behaviour.
_INLINE_TAGS = _words(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr"
)
_NON_NESTING_TAGS = _words(
    "area base body col embed head hr html input link meta param source track"
)
_NON_RENDERED_TAGS = _words(
    "iframe noembed noframes noscript script style textarea title"
)
_CONTAINER_TAGS = _words("article aside div footer form header main nav section td")
_PARAGRAPH_CLOSING_TAGS = _words(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul"
)
# Maps each start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_PARAGRAPH_CLOSING_TAGS, _words("p")),
    **dict.fromkeys(("dd", "dt"), _words("p dd dt")),
    **dict.fromkeys(("td", "th"), _words("p td th")),
    **dict.fromkeys(
        ("tbody", "tfoot"), _words("p td th tr caption colgroup thead tbody tfoot")
    ),
    "tr": _words("p td th tr caption colgroup"),
    "li": _words("p li"),
    "option": _words("option"),
}

# Tags, and tokens in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = _words(
    "aside audio button canvas dialog footer form header menu nav select svg template video"
)
_BOILERPLATE_NAMES = _words(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer gdpr header legal login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply search share "
    "sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget"
)
# Tags and tokens that indicate content, ranked by how specifically they identify the article.
_CONTENT_RANKS = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
_ARTICLE_RANK = _CONTENT_RANKS["article"]
# Content markers are trusted if they cover the title or at least this fraction of the page's prose.
# On a page without a title, a single `article` element is also trusted.
_MIN_CONTENT_SHARE = 0.25

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# The trailing slash in `<form action=/find/>` is part of the unquoted attribute value.
_SELF_CLOSING_PATTERN = re.compile(r"""[\s"']?/""")
# Skip classes such as `has-sidebar` or `tag-social`, which do not describe the element itself.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*+|([A-Z]?[a-z]++|[A-Z]++)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*+:\s*+none", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and they are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the block indices from `first` to `beyond` (exclusive)."""

    tag: str
    parent: _Element | None
    first: int
    beyond: int = 0
    is_furniture: bool = False
    rank: int = 0
    box: _Element | None = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element
    in_main: bool


def split_page(html: str) -> tuple[list[str], list[tuple]]:
    """Return the text and features (see `FEATURE_NAMES`) of each block, in document order.

    Character references are decoded, and each run of Unicode whitespace is collapsed to one space.
    """
    page = _ParsedPage(html)
    _propagate_to_children(page)
    shallow_features = [
        (0, 0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0),
    ]
    feature_groups = zip(
        shallow_features[1:],
        shallow_features,
        shallow_features[2:],
        _iter_context_features(page),
    )
    return [block.text for block in page.blocks], [
        sum(features, ()) for features in feature_groups
    ]


def _iter_context_features(page: _ParsedPage) -> Iterator[tuple]:
    """Yield each block's features that are derived from its enclosing elements."""
    block_elements = [block.element for block in page.blocks]
    prose_words = [
        0 if b.element.is_furniture else b.words * (1 - b.link_density)
        for b in page.blocks
    ]
    total_prose = sum(prose_words) or 1
    titles = [
        element
        for element in block_elements
        if element.tag == "h1" and not element.is_furniture
    ]

    prose_by_rank = _sum_by_key(
        (element.rank for element in block_elements), prose_words
    )
    trusted_ranks = (
        rank
        for rank, words in prose_by_rank.items()
        if words >= _MIN_CONTENT_SHARE * total_prose
    )
    best_rank = max([0, *trusted_ranks, *(title.rank for title in titles)])
    article_count = sum(
        element.tag == "article" and not element.is_furniture
        for element in page.elements
    )
    if article_count == 1 and prose_by_rank[_ARTICLE_RANK] and not titles:
        best_rank = _ARTICLE_RANK
    _merge_sections(page, titles, _ARTICLE_RANK if titles else best_rank)

    prose_by_box = _sum_by_key((element.box for element in block_elements), prose_words)
    title_boxes = {title.box for title in titles} - {page.elements[0]}
    largest_box = max(prose_by_box, key=prose_by_box.get, default=None)
    # If the article has no title of its own, treat the title just above it as part of it.
    external_titles = (
        titles[-1:] if all(title.rank < best_rank for title in titles) else []
    )
    for element in block_elements:
        is_outside = element.rank < best_rank or (
            largest_box in title_boxes and element.box not in title_boxes
        )
        in_article = (
            -1 if is_outside and element not in external_titles else best_rank > 0
        )
        box_share = (
            0
            if element.is_furniture or is_outside
            else prose_by_box[element.box] / total_prose
        )
        is_title = element.tag == "h1" and not (element.is_furniture and titles)
        yield is_title, element.is_furniture, in_article, box_share, element.box in title_boxes


def _merge_sections(page: _ParsedPage, titles: list[_Element], min_rank: int) -> None:
    """Merge nested boxes into an enclosing box that has a title or a content rank >= `min_rank`."""
    title_boxes = {title.box for title in titles} - {page.elements[0]}
    for element in page.elements[1:]:
        if element.parent.box in title_boxes or element.parent.box.rank >= min_rank > 0:
            element.box = element.parent.box


def _sum_by_key(keys: Iterable, values: Iterable[float]) -> Counter:
    sums = Counter()
    for key, value in zip(keys, values):
        sums[key] += value
    return sums


class _ParsedPage:
    """A page parsed into text `blocks` and `elements`, with parents ordered before children."""

    def __init__(self, html: str) -> None:
        self._current = _Element("", None, 0)
        self.blocks, self.elements = [], [self._current]
        self._open = Counter()
        self._link_in = None
        self._pieces = []
        self._linked = 0
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag and tag.lower() not in _NON_RENDERED_TAGS:
                self._start(tag.lower(), attributes)
            elif tag and not _is_self_closing(attributes):
                end_tag = re.compile(rf"</{tag.lower()}[\s/>]", re.IGNORECASE).search(
                    html, pos
                )
                pos = end_tag.start() if end_tag else len(html)
        self._add_text(html[pos:])
        self._end_block()
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._link_in:
            self._linked += sum(map(len, text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_in = self._current if "href" in attributes.lower() else None
        elif tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if tag not in _NON_NESTING_TAGS and not _is_self_closing(attributes):
                self._current = _Element(tag, self._current, len(self.blocks))
                self._current.is_furniture, self._current.rank = _classify_element(
                    tag, attributes
                )
                self.elements.append(self._current)
                self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._start(tag, "")
        elif tag not in _NON_RENDERED_TAGS:
            self._end_block()
            open_count = self._open[tag]
            while open_count and self._open[tag] == open_count:
                self._close()

    def _close(self) -> None:
        element, self._current = self._current, self._current.parent
        element.beyond = len(self.blocks)
        self._open[element.tag] -= 1
        if self._link_in is element:
            self._link_in = None

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            in_main = self._open["main"] > 0
            self.blocks.append(
                _Block(text, len(words), link_density, self._current, in_main)
            )
        self._pieces, self._linked = [], 0


def _is_self_closing(attributes: str) -> bool:
    return _SELF_CLOSING_PATTERN.fullmatch(attributes[-2:]) is not None


def _classify_element(tag: str, attributes: str) -> tuple[bool, int]:
    """Return whether an element is marked as boilerplate or hidden, and its content rank."""
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(identifiers)}
    is_hidden = (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not tokens.isdisjoint(_BOILERPLATE_NAMES)
    )
    return is_boilerplate, max(_CONTENT_RANKS.get(token, 0) for token in (tag, *tokens))


def _propagate_to_children(page: _ParsedPage) -> None:
    """Propagate boilerplate flags, content ranks and boxes from each element to its children.

    An element that wraps `main`, or the title and most of the words, is not boilerplate whatever
    its name suggests, because some sites wrap the whole page in a single form.
    """
    block_counts = [
        (block.words, block.element.tag == "h1", block.in_main) for block in page.blocks
    ]
    prefix_sums = [list(accumulate(values)) for values in zip((0, 0, 0), *block_counts)]
    page.elements[0].box = page.elements[0]
    for element in page.elements[1:]:
        parent, start, end = element.parent, element.first, element.beyond
        if element.is_furniture:
            word_share, title_share, main_share = (
                (sums[end] - sums[start]) / max(sums[-1], 1) for sums in prefix_sums
            )
            has_boilerplate_tag = (
                element.tag in _BOILERPLATE_TAGS and element.tag != "form"
            )
            element.is_furniture = main_share < 1 and (
                has_boilerplate_tag or not title_share or word_share <= 0.5
            )
        element.is_furniture |= parent.is_furniture
        element.rank = max(element.rank, parent.rank)
        is_box = element.tag in _CONTAINER_TAGS and element.beyond - element.first > 1
        element.box = element if is_box else parent.box
