"""Synthetic labelled pages, used as fallback training data for main text extraction.

Pages are generated from rules in four common layouts: semantic tags, descriptive class names, bare
containers and flat. Words are numbered placeholders, since the features depend only on word counts
and not on the words themselves.
"""

from collections.abc import Callable
from itertools import count
from random import Random

from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic tag and typical class name.
_PAGE_SECTIONS = {
    "masthead": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "footer"),
}
_LAYOUTS = (
    "semantic",
    "classes",
    "bare",
    "semantic",
    "classes",
    "bare",
    "semantic",
    "flat",
)


def generate_labelled_pages(
    spark: SparkSession, pages: int = 240, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with their `html` and expected `main_text`."""
    rng = Random(seed)
    rows = [
        _PageGenerator(rng, _LAYOUTS[index % len(_LAYOUTS)]).page()
        for index in range(pages)
    ]
    return spark.createDataFrame(rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: Random, layout: str):
        self._random, self._layout = rng, layout
        self._numbers, self._main = count(), []

    def page(self) -> tuple[str, str]:
        maybe = self._maybe
        boilerplate = self._plain
        links = self._links
        sections = [
            maybe(0.3, self._part("notice", boilerplate(8, 30, linked=2))),
            maybe(0.6, self._part("masthead", boilerplate(1, 6))),
            maybe(0.9, self._part("menu", links(3, 8, words=2))),
            maybe(
                0.5,
                self._part(
                    "advert", boilerplate(3, 20, linked=self._random.choice([0, 3]))
                ),
            ),
            self._part("article", self._article()),
            maybe(
                0.5,
                self._part("sidebar", boilerplate(1, 3, "h3") + links(2, 5, words=9)),
            ),
            maybe(
                0.4, self._part("comments", boilerplate(1, 3, "h3") + self._comments())
            ),
            maybe(
                0.9,
                self._part(
                    "footer", maybe(0.5, links(2, 4, words=3)) + boilerplate(3, 20)
                ),
            ),
        ]
        return f"<html><body>{''.join(sections)}</body></html>", "\n".join(self._main)

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_name = _PAGE_SECTIONS[section]
        if self._layout == "flat":
            return inner_html
        # Even well-structured pages leave some of their boilerplate unmarked.
        if (
            self._layout == "bare"
            or section != "article"
            and self._random.random() < 0.15
        ):
            return f"<div>{inner_html}</div>"
        if self._layout == "classes":
            return f'<div class="{class_name}">{inner_html}</div>'
        return f"<{tag}>{inner_html}</{tag}>"

    def _article(self) -> str:
        content, choice = self._own, self._random.choice
        block_factories = [
            lambda: content(20, 120),
            lambda: content(20, 120),
            lambda: content(20, 80, linked=self._random.randint(1, 6)),
            lambda: content(8, 20, linked=choice([0, 0, 2])),
            lambda: content(1, 8),
            lambda: content(1, 7, "h2") + content(15, 90),
            lambda: content(6, 40, choice(["blockquote", "pre"])),
            lambda: f"<aside>{self._plain(1, 60)}</aside>",
            lambda: f'<div class="advert">{self._plain(1, 8)}{self._plain(1, 30)}</div>',
            lambda: f"<ul>{''.join(content(1, 12, 'li') for _ in range(choice([2, 3, 4])))}</ul>",
        ]
        if self._layout == "semantic":
            # Inside an <article> element, even short or link-heavy blocks count as content.
            block_factories += [lambda: content(1, 3), lambda: content(1, 12, linked=6)]
            sections = (
                self._some(block_factories, 4)
                for _ in range(self._random.randint(1, 4))
            )
            return content(1, 12, choice(["h1", "p"])) + "".join(
                f"<div>{s}</div>" for s in sections
            )
        article_html = (
            content(2, 12, "h1") + content(12, 100) + self._some(block_factories, 8)
        )
        if self._layout == "classes":
            article_html += "".join(
                f"<div>{self._some(block_factories, 5)}</div>"
                for _ in range(choice([0, 1, 3]))
            )
        return article_html + self._maybe(0.3, self._links(2, 4, words=8))

    def _some(self, block_factories: list[Callable[[], str]], max_count: int) -> str:
        return "".join(
            self._random.choice(block_factories)()
            for _ in range(self._random.randint(1, max_count))
        )

    def _comments(self) -> str:
        return "".join(
            f"<div>{self._plain(2, 6, linked=1)}{self._plain(3, 35)}{self._links(1, 1, 1)}</div>"
            for _ in range(self._random.randint(1, 3))
        )

    def _words(self, min_words: int, max_words: int) -> list[str]:
        return [
            f"w{next(self._numbers)}"
            for _ in range(self._random.randint(min_words, max_words))
        ]

    def _own(
        self, min_words: int, max_words: int, tag: str = "p", linked: int = 0
    ) -> str:
        words = self._words(min_words, max_words)
        self._main.append(" ".join(words))
        return _block(words, tag, linked)

    def _plain(
        self, min_words: int, max_words: int, tag: str = "p", linked: int = 0
    ) -> str:
        return _block(self._words(min_words, max_words), tag, linked)

    def _links(self, min_links: int, max_links: int, words: int) -> str:
        items = range(self._random.randint(min_links, max_links))
        return f"<ul>{''.join(self._plain(1, words, 'li', words) for _ in items)}</ul>"

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""


def _block(words: list[str], tag: str, linked: int) -> str:
    link = f'<a href="/">{" ".join(words[:linked])}</a> ' if linked else ""
    return f"<{tag}>{link}{' '.join(words[linked:])}</{tag}>"
