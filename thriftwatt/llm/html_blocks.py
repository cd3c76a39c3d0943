"""Split an HTML page into leaf text blocks and extract features from each block's ancestors and text."""

import bisect
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements: void elements, elements whose content is ignored, and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain a body of text rather than form part of one.
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    tag: group for group in (("li",), ("dd", "dt"), ("td", "th")) for tag in group
} | {"tr": ("td", "th", "tr")}

# Block features derived from an ancestor's tag.
_TAG_FEATURES = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "aside": "aside dialog",
    "header": "header",
    "footer": "footer",
    "form": "form",
    "form_label": "label legend",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "li dd dt",
    "table": "td th caption",
    "quotation": "blockquote pre figure",
}
# Block features derived from common keywords in an ancestor's class, id or role.
_NAME_FEATURES = {
    "named_content": "article articlebody blog body content entry main post prose story text",
    "named_menu": "breadcrumb crumb menu nav navbar navigation pager pagination skip toolbar",
    "named_header": "banner byline hdr header masthead meta topbar",
    "named_footer": "colophon contentinfo copyright foot footer ftr legal tags",
    "named_sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "named_notice": "alert consent cookie disclaimer gdpr modal notice overlay paywall popup",
    "named_advert": "ad adsbygoogle adv advert advertisement advertising promo sponsor sponsored",
    "named_appeal": "cta login newsletter search share sharing signup social subscribe",
    "named_comments": "comment discussion disqus feedback remark replies reply respond response",
}
# Upper bounds of the bins for block length and link density.
_LENGTH_BINS = (15, 40, 80, 160, 320)
_LINK_DENSITY_BINS = (0.0, 0.4, 0.8)

FEATURES = (
    *_TAG_FEATURES,
    *_NAME_FEATURES,
    *(f"length_{index}" for index in range(len(_LENGTH_BINS) + 1)),
    *(f"links_{index}" for index in range(len(_LINK_DENSITY_BINS) + 1)),
    *("link", "unseen", "always", "furniture", "full_stop", "copyright"),
    *("in_core", "before_core", "after_core", "outside_marked", "article_headline"),
)
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}


def _feature_mask(*names: str) -> int:
    return sum(FEATURE_BITS[name] for name in names)


_BIT_BY_TAG = {
    tag: FEATURE_BITS[feature]
    for feature, tags in _TAG_FEATURES.items()
    for tag in tags.split()
}
_BIT_BY_TAG |= dict.fromkeys(_IGNORED_TAGS, FEATURE_BITS["unseen"])
_BIT_BY_NAME = {
    word: FEATURE_BITS[feature]
    for feature, words in _NAME_FEATURES.items()
    for word in words.split()
}
_CONTENT_MASK = _feature_mask("article", "main", "named_content")
_HEADER_MASK = _feature_mask("header", "named_header")
_BOILERPLATE_MASK = (
    _feature_mask(
        "nav", "aside", "header", "footer", "form", "form_label", *_NAME_FEATURES
    )
    - FEATURE_BITS["named_content"]
)
_WRAPPER_CANDIDATE_BITS = [
    FEATURE_BITS[name]
    for name in ("form", *_NAME_FEATURES)
    if FEATURE_BITS[name] & _BOILERPLATE_MASK
]
# A class such as `has-sidebar` or `tag-social` describes the page, not the element.
_PAGE_MODIFIER_PATTERN = re.compile(
    r"(?<![\w-])(?:has|no|with|without|tag|category)[-_]\S+"
)
# Character references too long for any code point, which may also exceed Python's integer parsing limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{40,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning block indices `[first, stop)`. `container` is its nearest container ancestor."""

    tag: str
    traits: int
    container: "_Element | None"
    first: int
    stop: int = 0


class Block(NamedTuple):
    """A span of text that contains no block boundary.

    `features` is a bitmask of the active `FEATURES` (see `FEATURE_BITS`). `is_adjacent` is true if
    the previous block is in the same container.
    """

    text: str
    features: int
    is_adjacent: bool


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed.

    Malformed markup is parsed on a best-effort basis. A line break is treated as a space.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html or ""))
    parser.close()
    core = parser.core()
    content_flags = [
        flags
        for _, flags, *_ in parser.leaves[core.start : core.stop]
        if not flags & _BOILERPLATE_MASK
    ]
    semantic_bit = next(
        (
            FEATURE_BITS[name]
            for name in ("article", "main")
            if any(flags & FEATURE_BITS[name] for flags in content_flags)
        ),
        0,
    )
    blocks, previous_container = [], None
    for index, (text, flags, container, link_chars) in enumerate(parser.leaves):
        features = flags | FEATURE_BITS["always"] | _text_features(text, link_chars)
        features |= FEATURE_BITS[
            (
                "in_core"
                if index in core
                else "before_core" if index < core.start else "after_core"
            )
        ]
        if flags & _BOILERPLATE_MASK:
            features |= FEATURE_BITS["furniture"]
        if semantic_bit and not flags & semantic_bit:
            features |= FEATURE_BITS["outside_marked"]
        blocks.append(Block(text, features, container is previous_container))
        previous_container = container
    return blocks


def _text_features(text: str, link_chars: int) -> int:
    return (
        FEATURE_BITS["length_0"] << bisect.bisect_left(_LENGTH_BINS, len(text))
        | FEATURE_BITS["links_0"]
        << bisect.bisect_left(_LINK_DENSITY_BINS, link_chars / len(text))
        | FEATURE_BITS["full_stop"] * (text[-1] in ".!?。")
        | FEATURE_BITS["copyright"] * ("©" in text)
    )


@lru_cache(maxsize=4096)
def _name_features(names: str) -> int:
    words = map(
        str.lower,
        re.findall("[A-Z]?[a-z]+|[A-Z]+", _PAGE_MODIFIER_PATTERN.sub("", names)),
    )
    return sum(
        {
            _BIT_BY_NAME.get(word) or _BIT_BY_NAME.get(word.removesuffix("s"), 0)
            for word in words
        }
    )


class _BlockParser(HTMLParser):
    """Collects `leaves`: each block's text, feature flags shared by all its text, container and link character count."""

    def __init__(self):
        super().__init__()
        self.leaves: list[tuple[str, int, _Element, int]] = []
        self._open = [_Element("html", 0, None, 0)]
        self._n_open = Counter()
        self._pieces = []
        self._traits = -1
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append(
                _Element(
                    tag, self._inherit(tag, attrs), self._container(), len(self.leaves)
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        for tag_to_close in _HEADING_TAGS if tag in _HEADING_TAGS else (tag,):
            self._close(tag_to_close)

    def handle_data(self, data):
        flags = self._open[-1].traits
        if not flags & FEATURE_BITS["unseen"]:
            self._pieces.append(data)
            if not data.isspace():
                self._traits &= flags
                self._link_chars += (
                    len(data.strip()) if flags & FEATURE_BITS["link"] else 0
                )

    def close(self):
        super().close()
        self._end_block()
        for element in self._open:
            element.stop = len(self.leaves)
        if wrapper_mask := self._wrapping():
            self.leaves = [
                (text, flags & ~wrapper_mask, *rest)
                for text, flags, *rest in self.leaves
            ]

    def parse_marked_section(self, i, report=True):
        """Parse `<![...>` as a comment, as browsers do, instead of failing like the base class."""
        return self.parse_bogus_comment(i, report)

    def core(self) -> range:
        """Return the block index range of the container with the most body text.

        Text in child containers gets partial weight. Content markup or a headline boosts the score.
        """
        weights, headline_containers = Counter(), set()
        for text, flags, container, link_chars in self.leaves:
            weight = max(len(text) - link_chars, 0) * (
                0.001
                if flags & _BOILERPLATE_MASK
                else 4 if flags & _CONTENT_MASK else 1
            )
            weights[container] += weight
            if container.container is not None:
                weights[container.container] += 0.6 * weight
            if (
                flags
                & (FEATURE_BITS["headline"] | FEATURE_BITS["link"] | _BOILERPLATE_MASK)
                == FEATURE_BITS["headline"]
            ):
                headline_containers.add(container)

        def score_container(element: _Element) -> float:
            parent = element.container
            has_headline = (
                element in headline_containers
                or parent in headline_containers
                and parent.tag not in ("body", "html")
            )
            return weights[element] * (6 if has_headline else 1)

        best = max(weights, key=score_container, default=self._open[0])
        return range(best.first, best.stop)

    def _wrapping(self) -> int:
        """Return the flags of forms or layout classes that wrap the headline and most text, so are not boilerplate."""
        headline_flags = [
            flags for _, flags, *_ in self.leaves if flags & FEATURE_BITS["headline"]
        ]
        candidate_bits = [
            bit
            for bit in _WRAPPER_CANDIDATE_BITS
            if headline_flags and headline_flags[-1] & bit
        ]
        lengths = (
            [(len(text), flags) for text, flags, *_ in self.leaves]
            if candidate_bits
            else []
        )
        return sum(
            bit
            for bit in candidate_bits
            if sum(n if flags & bit else -2 * n for n, flags in lengths) > 0
        )

    def _inherit(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        flags = self._open[-1].traits | _BIT_BY_TAG.get(tag, 0)
        if tag in ("html", "body"):
            return flags
        if tag == "main" or ("role", "main") in attrs:
            flags = flags & ~_BOILERPLATE_MASK | FEATURE_BITS["main"]
        elif tag == "article":
            flags &= ~FEATURE_BITS["form"]
        elif tag == "h1" and flags & _CONTENT_MASK:
            flags = flags & ~_HEADER_MASK | FEATURE_BITS["article_headline"]
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                flags |= _name_features(value or "")
            elif name == "href":
                flags |= FEATURE_BITS["link"]
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                flags |= FEATURE_BITS["unseen"]
        return flags

    def _container(self) -> _Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in _CONTAINER_TAGS else innermost.container

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._n_open[tag] - 1
        while 0 <= remaining < self._n_open[tag]:
            element = self._open.pop()
            element.stop = len(self.leaves)
            self._n_open[element.tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.leaves.append(
                    (text, self._traits, self._container(), self._link_chars)
                )
            self._pieces, self._traits, self._link_chars = [], -1, 0
