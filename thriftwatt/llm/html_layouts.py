"""Data augmentation for labelled pages: render the same article in a randomly generated site layout.

Automatically labelled pages all use semantic markup. A model trained only on those would not generalise
to the many pages built from `div` elements, with or without descriptive class names.
"""

import random
from collections.abc import Sequence
from html import escape

# Boilerplate type -> (semantic element, if any; common class names).
_BOILERPLATE_MARKUP = {
    "menu": ("nav", ("menu", "navbar", "main-nav", "breadcrumbs", "pagination")),
    "header": ("header", ("header", "masthead", "site-header")),
    "footer": ("footer", ("footer", "site-footer", "legal", "entry-footer")),
    "sidebar": ("aside", ("sidebar", "widget", "related-posts", "trending")),
    "notice": (None, ("cookie-banner", "notice", "consent-text")),
    "advert": (None, ("ad", "ad-slot", "sponsored-content", "promo")),
    "form": ("form", ("newsletter", "subscribe-box", "share")),
    "comments": (None, ("comments", "comment-list", "discussion")),
}
_BOILERPLATE_ABOVE = ("notice", "header", "menu", "advert", "sidebar")
_BOILERPLATE_WITHIN = ("advert", "sidebar", "form", "notice")
_BOILERPLATE_AT_END = ("form", "footer", "menu", "comments")
_BOILERPLATE_BELOW = (
    "advert",
    "comments",
    "sidebar",
    "form",
    "menu",
    "footer",
    "notice",
)

# An HTML fragment: (markup, is_main) for exactly one text block, or (markup, None) for markup without text.
type _Part = tuple[str, bool | None]


def generate_synthetic_page(article: Sequence[str], seed: int) -> tuple[str, list[int]]:
    """Build a page around the non-blank blocks of `article`; return its HTML and the main-content block indices."""
    parts = _LayoutGenerator(article, random.Random(seed)).page()
    labels = [is_main for _, is_main in parts if is_main is not None]
    return "".join(markup for markup, _ in parts), [
        index for index, is_main in enumerate(labels) if is_main
    ]


class _LayoutGenerator:
    """Random layout generator. Boilerplate reuses the article's words, so only structure and shape identify it."""

    def __init__(self, article: Sequence[str], rng: random.Random):
        self._article, self._chance = article, rng
        self._words = " ".join(article).split()
        self._style = rng.choice(("semantic", "semantic", "named", "named", "bare"))

    def page(self) -> list[_Part]:
        above, below = (
            [self._furniture(kind) for kind in kinds if self._maybe(0.6)]
            for kinds in (_BOILERPLATE_ABOVE, _BOILERPLATE_BELOW)
        )
        n_in_main_column = self._chance.randint(0, min(len(below), 2))
        main_column = sum(below[:n_in_main_column], self._story())
        if self._maybe(0.5):
            main_column = self._region(
                "main", ("main", "content", "page-body"), main_column
            )
        return _wrap_in_tag(
            "body", [*sum(above, []), *main_column, *sum(below[n_in_main_column:], [])]
        )

    def _story(self) -> list[_Part]:
        headline = _block(
            self._chance.choice(("h1", "h1", "h1", "h2")),
            escape(self._article[0]),
            True,
        )
        body = []
        has_markup_hints = self._style != "bare"
        if has_markup_hints and headline[0][0] == "<h1>" and self._maybe(0.3):
            headline = self._region(
                "header",
                ("entry-header",),
                headline + _block("p", self._text(2, 6), False),
            )
        default_tag = self._chance.choice(("p", "p", "p", "div"))
        for text in self._article[1:]:
            body += self._paragraph(text, default_tag)
            if has_markup_hints and self._maybe(0.08):
                body += self._furniture(self._chance.choice(_BOILERPLATE_WITHIN))
        article_parts = headline + (
            _wrap_in_tag("div", body) if self._maybe(0.3) else body
        )
        if has_markup_hints and self._maybe(0.3):
            article_parts += self._furniture(self._chance.choice(_BOILERPLATE_AT_END))
        element = self._chance.choice(("article", "article", "main"))
        return self._region(element, ("post", "entry-content", "story"), article_parts)

    def _paragraph(self, text: str, default_tag: str) -> list[_Part]:
        words = escape(text).split(" ")
        if len(words) > 3 and self._maybe(0.25):
            n_linked = self._chance.randint(1, min(len(words) // 2, 6))
            words[:n_linked] = [_link(" ".join(words[:n_linked]))]
        tag = (
            default_tag
            if self._maybe(0.75)
            else self._chance.choice(("h2", "li", "blockquote", "pre", "td"))
        )
        block = _block(tag, " ".join(words[:6] if tag in ("h2", "td") else words), True)
        return {
            "li": _wrap_in_tag("ul", block),
            "td": _wrap_in_tag("table", _wrap_in_tag("tr", block)),
        }.get(tag, block)

    def _furniture(self, kind: str) -> list[_Part]:
        def generate_blocks(
            tag: str,
            word_count_range: tuple[int, int],
            max_blocks: int = 1,
            link_prob: float = 0.0,
        ) -> list[_Part]:
            render = _link if self._maybe(link_prob) else str
            texts = [
                render(self._text(*word_count_range))
                for _ in range(self._chance.randint(1, max_blocks))
            ]
            return [part for text in texts for part in _block(tag, text, False)]

        prose_word_range = (4, 25) if self._style == "bare" else (4, 90)
        match kind:
            case "menu":
                parts = _wrap_in_tag(
                    "ul", generate_blocks("li", (1, 2), 6, link_prob=1)
                )
            case "header":
                parts = generate_blocks(
                    self._chance.choice(("h1", "div")), (1, 3), link_prob=0.6
                ) + generate_blocks("p", (3, 9))
            case "footer":
                parts = generate_blocks(
                    "p", prose_word_range, link_prob=0.3
                ) * self._maybe(0.5)
                parts += _block("div", f"&copy; {self._text(2, 12)}", False)
            case "sidebar":
                items = (
                    _wrap_in_tag("ul", generate_blocks("li", (3, 10), 4, link_prob=0.9))
                    if self._maybe(0.6)
                    else generate_blocks("p", prose_word_range, 2)
                )
                parts = generate_blocks("h3", (1, 3)) * self._maybe(0.7) + items
            case "form":
                parts = generate_blocks("p", (4, 14)) + _wrap_in_tag(
                    "div", generate_blocks("label", (1, 3))
                )
            case "comments":
                parts = generate_blocks("h3", (1, 2))
                for _ in range(self._chance.randint(1, 3)):
                    comment = generate_blocks(
                        "div", (1, 4), link_prob=0.4
                    ) + generate_blocks("p", prose_word_range)
                    parts += self._region(
                        self._chance.choice(("article", None)),
                        ("comment", "comment-body"),
                        comment,
                    )
            case _:
                parts = generate_blocks(
                    self._chance.choice(("p", "span")), prose_word_range, link_prob=0.3
                )
        return self._region(*_BOILERPLATE_MARKUP[kind], parts)

    def _region(
        self, element: str | None, class_names: Sequence[str], parts: list[_Part]
    ) -> list[_Part]:
        if self._style == "semantic" and element:
            return _wrap_in_tag(element, parts)
        return _wrap_in_tag(
            "div",
            parts,
            (
                ""
                if self._style == "bare"
                else f' class="{self._chance.choice(class_names)}"'
            ),
        )

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._chance.choices(
            self._words, k=self._chance.randint(min_words, max_words)
        )
        return escape(" ".join(words)) + "." * (len(words) > 3 and self._maybe(0.7))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability


def _wrap_in_tag(tag: str, parts: list[_Part], attributes: str = "") -> list[_Part]:
    return [(f"<{tag}{attributes}>", None), *parts, (f"</{tag}>", None)]


def _block(tag: str, markup: str, is_main: bool) -> list[_Part]:
    return _wrap_in_tag(tag, [(markup, is_main)])


def _link(markup: str) -> str:
    return f'<a href="#">{markup}</a>'
