"""Synthetic labelled pages in common web layouts, for bootstrapping main-text extraction.

Crawled pages labelled from their own markup all use semantic HTML, so they do not represent pages that lack it. The
pages generated here render the same sections with semantic tags, class names only, or no markup hints. They use filler
text because the model only considers text length and links.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tocsin.session import create_small_table

_FILLER_WORDS = "river stone market light winter garden paper signal harbour meadow of and the in with".split()
# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "article": ("article", ["content", "post", "entry-content", "story", "main"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "pagination"]),
    "header": ("header", ["header", "site-header", "masthead"]),
    "footer": ("footer", ["footer", "site-footer"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts"]),
    "notice": ("dialog", ["cookie-notice", "banner", "newsletter", "modal"]),
    "advert": ("aside", ["ad", "advert", "sponsored-content", "promo", "share"]),
    "comments": ('section id="comments"', ["comments", "comment-list", "replies"]),
    "comment": ("article", ["comment", "reply", "item", "post"]),
}


class _PageBuilder:
    """Generates one HTML page and records its main-text blocks in ``lines``."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._style = ("tags", "names", "names", "bare")[seed % 4]
        self.lines: list[str] = []

    def _sometimes(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        ).capitalize()

    def _part(self, section: str, inner_html: str, named: bool = False) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "bare" and not named:
            tag = "div"
        elif self._style != "tags" or self._sometimes(0.2):
            tag = f'{self._random.choice(["div", "div", "section"])} class="{self._random.choice(class_names)}"'
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 4))
        ]
        return (
            " | ".join(links)
            if self._sometimes(0.4)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _blurb(self) -> str:
        text = self._words(4, 25) + self._random.choice(
            ["", ' <a href="/">More</a>', " <button>Close</button>"]
        )
        return f"<p>{text}</p>" if self._sometimes(0.5) else text

    def _insert(self, named: bool) -> str:
        """Generate a random boilerplate element, such as an ad, notice, form or list of related links."""
        attribute = self._random.choice(['class="ad"', 'class="notice"', "hidden"])
        return self._random.choice(
            [
                self._part("advert", self._blurb(), named),
                self._part("notice", self._blurb(), named),
                self._part("sidebar", f"<h3>{self._words(1, 2)}</h3>{self._links(8)}"),
                f"<form>{self._blurb()}<input><button>Send</button></form>",
                f"<p {attribute}>{self._words(3, 20)}</p>",
                self._random.choice(
                    [
                        "<button>Print</button>",
                        "<select><option>One</select>",
                        "<svg>Logo</svg>",
                    ]
                ),
            ]
        )

    def _line(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link = self._words(1, 3) if tag == "p" and self._sometimes(0.25) else ""
        self.lines.append(f"{text} {link}." if link else f"{text}.")
        return (
            f'<{tag}>{text} <a href="/">{link}</a>.</{tag}>'
            if link
            else f"<{tag}>{text}.</{tag}>"
        )

    def _passage(self, depth: int) -> str:
        kind = self._random.randrange(20)
        if kind == 0:
            tag = self._random.choice(["ul", "ol"])
            return f"<{tag}>{self._line('li', 1, 12)}{self._line('li', 1, 12)}</{tag}>"
        if kind == 1:
            return f"<table><tbody><tr>{self._line('th', 1, 2)}{self._line('td', 1, 6)}</tr></tbody></table>"
        if kind == 2:
            return f"<figure><img>{self._line('figcaption', 2, 12)}</figure>"
        if kind < 6:
            return self._line(
                self._random.choice(
                    ["h2", "h3", "h4", "blockquote", "pre", "div", "div", "dd"]
                ),
                2,
                30,
            )
        if kind < 8:
            return self._insert(named=True)
        if kind == 9:
            self.lines.append(self._words(2, 9) + "!")
            return f'<p><a href="/">{self.lines[-1]}</a></p>'
        if kind == 8 and depth < 2:
            tag = self._random.choice(["div", "section", "blockquote"])
            return f"<{tag}>{self._passages(3, depth + 1)}</{tag}>"
        return self._line("p", 1, self._random.choice([4, 40, 90]))

    def _passages(self, max_passages: int, depth: int = 0) -> str:
        first_paragraph = self._line("p", 25 if self._style == "bare" else 1, 60)
        return first_paragraph + "".join(
            self._passage(depth) for _ in range(self._random.randrange(max_passages))
        )

    def _article(self) -> str:
        title = (
            self._line(self._random.choice(["h1", "h1", "h1", "h2"]), 2, 9)
            if self._sometimes(0.85)
            else ""
        )
        if title and self._style != "bare" and self._sometimes(0.15):
            title = f"<header>{title}</header>"
        body = self._passages(self._random.choice([1, 6, 12]))
        if self._sometimes(0.1):
            body = re.sub(r"<(/?)p\b", r"<\1div", body)
        article = title + (
            f'<div class="text">{body}</div>' if self._sometimes(0.2) else body
        )
        return (
            article
            if self._style != "bare" and self._sometimes(0.2)
            else self._part("article", article)
        )

    def _comments(self) -> str:
        comments = [
            self._part(
                "comment",
                f"<b>{self._words(1, 2)}</b><p>{self._words(3, self._random.choice([20, 90]))}</p>",
            )
            for _ in range(self._random.randint(1, 4))
        ]
        heading = f"<h3>{self._words(1, 2)}</h3>" * self._sometimes(0.5)
        return self._part(
            "comments", heading + "".join(comments), named=self._sometimes(0.5)
        )

    def html(self) -> str:
        menu = self._part("menu", self._links(2))
        banner = (
            f"<h1>{self._words(1, 3)}</h1>"
            if self._style != "bare" and self._sometimes(0.3)
            else self._blurb()
        )
        header = self._random.choice(
            [
                menu,
                self._part("header", banner) + menu,
                self._part("header", banner + menu),
                "",
            ]
        )
        main = self._article() if self._style == "bare" or self._sometimes(0.95) else ""
        main += self._comments() * self._sometimes(0.4) + self._insert(
            named=False
        ) * self._sometimes(0.3)
        if self._sometimes(0.4):
            main = (
                f"<main>{main}</main>"
                if self._style == "tags"
                else self._part("article", main)
            )
        sidebar = self._part(
            "sidebar", self._blurb() * self._sometimes(0.7) + self._links(6)
        ) * self._sometimes(0.5)
        cells = self._random.sample([main, sidebar], 2)
        grid = self._random.choice(
            ["{}{}", "{}{}", "<div>{}{}</div>", "<table><tr><td>{}<td>{}</table>"]
        )
        body = grid.format(*cells)
        footer = self._part(
            "footer", self._blurb() + self._links(2) * self._sometimes(0.5)
        ) * self._sometimes(0.85)
        page = header + self._insert(named=False) * self._sometimes(0.5) + body + footer
        wrapper = self._random.choices(
            ["{}", "<div>{}</div>", '<div class="with-sidebar">{}</div>'], [8, 3, 1]
        )[0]
        if "<h1>" not in main:
            wrapper = "{}"
        return f"<html><body>{wrapper.format(page)}</body></html>"


def layout_example(seed: int) -> tuple[str, str]:
    """Generate an (HTML, main text) pair, deterministic for a given ``seed``."""
    builder = _PageBuilder(seed)
    return builder.html(), "\n".join(builder.lines)


def generate_layout_examples(spark: SparkSession, count: int = 400) -> DataFrame:
    """Return a DataFrame of ``count`` synthetic labelled pages (html, text)."""
    return create_small_table(
        spark,
        [layout_example(seed) for seed in range(count)],
        "html string, text string",
    )
