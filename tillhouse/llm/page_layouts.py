"""Training data augmentation: render a page's words as an article in another common layout.

The crawled pages that can be labeled automatically all use semantic tags, so a model trained only on them would
depend on those tags. These synthetic layouts mark sections by tag, by class name or not at all, and have exact labels.
"""

from __future__ import annotations

import random
from html import escape

from tillhouse.llm.html_blocks import CONTENT, SECTION_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    CONTENT: "article",
}


class PageGenerator:
    """Generate a random page from a word list. ``page`` returns its HTML and main text."""

    def __init__(self, words: list[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._marking = self._random.choice(
            ["tags", "tags", "classes", "classes", "none"]
        )
        self._in_tables = self._marking == "none" and self._chance(0.3)
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        top = self._some(notice=0.4, header=0.7, menu=0.8, advert=0.4)
        column = (
            self._some(menu=0.2)
            + self._article()
            + self._some(advert=0.3, sidebar=0.3, comments=0.6, form=0.3)
        )
        if self._chance(0.6):
            tag = "main" if self._marking == "tags" else "div"
            column = (
                f"<{tag}>{column}</{tag}>"
                if self._chance(0.6)
                else self._part(CONTENT, column, tag)
            )
        sidebar = self._some(sidebar=0.6)
        middle = column + sidebar if self._chance(0.6) else sidebar + column
        body = (
            top
            + (f"<div>{middle}</div>" if self._chance(0.5) else middle)
            + self._some(footer=0.9, notice=0.2)
        )
        return f"<html><body>{body}</body></html>", "\n\n".join(self._main)

    def _article(self) -> str:
        title = (
            self._kept(self._random.choice(["h1", "h1", "h1", "h2"]), 1, 12)
            if self._chance(0.9)
            else ""
        )
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        body = self._kept(paragraph_tag, 3, 120)
        for _ in range(self._random.choice([0, 1, 2, 4, 6, 9, 14])):
            if self._marking != "none":
                body += self._some(advert=0.08, sidebar=0.05, form=0.02, notice=0.02)
            body += self._passage(paragraph_tag)
        if self._chance(0.3):
            body = self._part(CONTENT, body, "div")
        if self._marking != "none":
            body += self._some(footer=0.15, sidebar=0.15, comments=0.15, menu=0.05)
        return self._part(CONTENT, title + body)

    def _passage(self, paragraph_tag: str) -> str:
        kind = self._random.choices(
            ["paragraph", "heading", "list", "quote", "table"], [14, 2, 1, 1, 0.5]
        )[0]
        if kind == "heading":
            section = self._kept(
                self._random.choice(["h2", "h3", "h4"]), 1, 8
            ) + self._kept(paragraph_tag, 5, 90)
            return f"<section>{section}</section>" if self._chance(0.3) else section
        if kind == "list":
            tag = self._random.choice(["ul", "ol"])
            return (
                f"<{tag}>{''.join(self._kept('li', 1, 25) for _ in range(3))}</{tag}>"
            )
        if kind == "quote":
            return self._kept(self._random.choice(["blockquote", "pre"]), 3, 50)
        if kind == "table":
            return f"<table><tr>{''.join(self._kept('td', 1, 6) for _ in range(3))}</tr></table>"
        return self._kept(paragraph_tag, 1, self._random.choice([6, 40, 150]))

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._part(name, self._clutter(name))
            for name, p in probabilities.items()
            if self._chance(p)
        )

    def _clutter(self, section: str) -> str:
        item_range = range(self._random.randint(1, 5))
        if section == "menu":
            return self._links()
        if section == "header":
            tag = self._random.choice(["div", "h1", "h2"])
            site_name = self._random.choice([self._link(3), escape(self._text(1, 3))])
            return f"<{tag}>{site_name}</{tag}>" + self._random.choice(
                ["", self._links(), self._filler(2, 20)]
            )
        if section == "sidebar":
            teasers = "".join(
                f"<div>{self._link(8)}{self._filler(5, 40)}</div>" for _ in item_range
            )
            return f"<h3>{escape(self._text(1, 3))}</h3>" + self._random.choice(
                [self._links(), teasers]
            )
        if section == "form":
            return f"<form>{self._filler(3, 20)}<label>{escape(self._text(1, 3))}</label><input></form>"
        if section == "comments":
            tag = self._random.choice(
                ["div", "li", "article" if self._marking == "tags" else "div"]
            )
            max_words = 30 if self._marking == "none" else 120
            comments = "".join(
                f"<{tag}><div>{self._link(2)}</div>{self._filler(3, max_words)}</{tag}>"
                for _ in item_range
            )
            return f"<h3>{escape(self._text(1, 3))}</h3>{comments}"
        boilerplate = (
            self._filler(3, 40) if self._chance(0.6) else escape(self._text(3, 25))
        )
        return boilerplate + self._links() if self._chance(0.3) else boilerplate

    def _part(self, section: str, inner_html: str, tag: str | None = None) -> str:
        if (
            self._marking == "tags"
            and not tag
            and section in _SEMANTIC_TAGS
            and self._chance(0.85)
        ):
            return (
                f"<{_SEMANTIC_TAGS[section]}>{inner_html}</{_SEMANTIC_TAGS[section]}>"
            )
        if self._in_tables and not tag:
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        tag = tag or self._random.choice(["div", "div", "section"])
        class_name = (
            ""
            if self._marking == "none"
            else self._random.choice(SECTION_KEYWORDS[section].split())
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        self._main.append(self._text(min_words, max_words))
        first, space, rest = escape(self._main[-1]).partition(" ")
        first_html = (
            f'<a href="/">{first}</a>' if rest and self._chance(0.15) else first
        )
        return f"<{tag}>{first_html}{space}{rest}</{tag}>"

    def _filler(self, min_words: int, max_words: int) -> str:
        return f"<p>{escape(self._text(min_words, max_words))}</p>"

    def _links(self) -> str:
        links = [
            self._link(self._random.choice([2, 8]))
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{escape(self._text(1, max_words))}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        text = " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )
        return text + "." if max_words > 12 and self._chance(0.8) else text

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
