"""Split a web page into DOM leaf blocks and extract structural features for each block."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that delimit a text block.
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption address summary".split()
)
_CONTAINER_TAGS = frozenset(
    "html body div section article main nav aside header footer form fieldset dialog menu details figure hgroup"
    " center ul ol dl table thead tbody tfoot tr td th".split()
)
# Elements whose content is excluded from the page text, and void elements, which have no content.
_IGNORED_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Ignored elements that, like script and style, are parsed as raw text up to their end tag.
_RAW_TEXT_TAGS = frozenset("title textarea noscript iframe".split())
_MARKUP_START_PATTERN = re.compile("<[/!?A-Za-z]")
_COMMENT_PATTERN = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.DOTALL)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

CONTENT = "content"
# Page sections and the keywords that identify them in tag names, classes, IDs and ARIA roles.
SECTION_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended trending popular share social",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer paywall",
    "advert": "ad ads advert advertisement adsbygoogle sponsor sponsored promo promoted",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies responses discussion disqus",
    CONTENT: "article main content post entry story prose",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM element containing ``blocks[first:stop]``. ``context`` is populated after parsing."""

    tag: str
    parts: frozenset[str]
    parent: _Element | None
    hidden: bool
    first: int
    stop: int = 0
    context: frozenset[str] = field(default_factory=frozenset)


class Block(NamedTuple):
    text: str
    features: list[str]


class _BlockParser(HTMLParser):
    """Split text at block element boundaries, tolerating missing and unmatched end tags as a browser does."""

    def __init__(self) -> None:
        super().__init__()
        self.CDATA_CONTENT_ELEMENTS = {*self.CDATA_CONTENT_ELEMENTS, *_RAW_TEXT_TAGS}
        self.elements = [_Element("page", frozenset(), None, False, 0)]
        self.blocks: list[tuple[str, int, _Element]] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._link_parent: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_block = _is_block(tag)
        if is_block or tag == "hr" or tag == "br" and self._text[-1:] == ["\n"]:
            self._end_block()
        if is_block:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        if tag == "br":
            self._text.append("\n")
        elif tag == "a" and "href" in attributes:
            self._link_parent = self._current
        hidden = tag in _IGNORED_TAGS or bool(attrs) and _is_hidden(attributes)
        if tag not in _VOID_TAGS and (is_block or hidden or self._open[tag]):
            names = " ".join(
                filter(None, (tag, *map(attributes.get, ("class", "id", "role"))))
            )
            parent = self._current
            self._current = _Element(
                tag,
                _classify_sections(names),
                parent,
                hidden or parent.hidden,
                len(self.blocks),
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        if _is_block(tag):
            self._end_block()
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._current.hidden or data.isspace() and self._text[-1:] in ([], ["\n"]):
            return
        self._text.append(data.replace("\n", " "))
        self._linked += len(data.strip()) if self._link_parent else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse anything starting with ``<![`` as a comment, since HTML has no marked sections."""
        return self.parse_bogus_comment(start, report)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Parse a comment as a browser does: ``<!-->`` is a complete comment and ``--!>`` is a terminator."""
        comment = _COMMENT_PATTERN.match(self.rawdata, start)
        return comment.end() if comment else -1

    def close(self) -> None:
        self._end_open_markup()
        super().close()
        while self._current.hidden:
            self._leave()
        self._end_block()
        while self._current:
            self._leave()

    def _end_open_markup(self) -> None:
        """Discard any comment or tag left unterminated at the end of the page so it is not emitted as text.

        Parsing resumes after a tag that is only missing a quote, and inside a raw text element with no end tag.
        """
        while (
            self.cdata_elem in _RAW_TEXT_TAGS
            or not self.cdata_elem
            and _MARKUP_START_PATTERN.match(self.rawdata)
        ):
            if self.cdata_elem:
                self.CDATA_CONTENT_ELEMENTS.discard(self.cdata_elem)
                self.clear_cdata_mode()
            else:
                self.rawdata = (
                    ""
                    if self.rawdata.startswith("<!--")
                    else self.rawdata.partition(">")[2]
                )
            self.feed("")

    def _end_block(self) -> None:
        if self._text and not self._current.hidden:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((text, min(self._linked, len(text)), self._current))
            self._text, self._linked = [], 0

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.blocks)
        self._open[closed.tag] -= 1
        if self._link_parent is closed:
            self._link_parent = None
        return closed.tag


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    non_link_offsets = [0]
    for text, link_chars, _ in parser.blocks:
        non_link_offsets.append(non_link_offsets[-1] + len(text) - link_chars)
    headlines = [element for element in parser.elements if element.tag == "h1"]
    _propagate_context(
        parser.elements, non_link_offsets, [headline.first for headline in headlines]
    )
    title_idx = next(
        (headline.first for headline in headlines if "clutter" not in headline.context),
        -1,
    )
    densest = _find_densest_element(parser, title_idx)

    blocks = []
    for block_idx, (text, link_chars, element) in enumerate(parser.blocks):
        features = [
            *element.context,
            f"tag:{element.tag}",
            f"words:{min(text.count(' ').bit_length(), 7)}",
            f"links:{-(-3 * link_chars // len(text))}",
            f"stop:{text[-1] in '.!?。'}",
            f"core:{densest.first <= block_idx < densest.stop}",
            f"title:{'none' if title_idx < 0 else 'before' if block_idx < title_idx else 'from'}",
        ]
        blocks.append(Block(text, features))
    return blocks


def _is_block(tag: str) -> bool:
    return tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS or "-" in tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
    )


@lru_cache(maxsize=4096)
def _classify_sections(names: str) -> frozenset[str]:
    """Map ``names`` to page sections. Other sections take precedence over content, as in ``comment-content``."""
    sections = {
        _SECTION_BY_KEYWORD.get(token.lower())
        for token in _NAME_TOKEN_PATTERN.findall(names)
    } - {None}
    return frozenset(sections - {CONTENT} or sections)


def _propagate_context(
    elements: list[_Element], non_link_offsets: list[int], headline_starts: list[int]
) -> None:
    """Set each element's context to its own tag and sections plus those of its ancestors.

    A wrapper around a headline and most of the non-link text is not boilerplate, even if named ``has-sidebar``.
    """
    for element in elements[1:]:
        non_link_chars = (
            non_link_offsets[element.stop] - non_link_offsets[element.first]
        )
        has_headline = bisect_left(headline_starts, element.first) < bisect_left(
            headline_starts, element.stop - 1
        )
        has_article = has_headline and 2 * non_link_chars > non_link_offsets[-1]
        is_wrapper = (
            element.tag in ("html", "body")
            or has_article
            and element.tag in ("div", "form", "article", "main")
        )
        sections = element.parts & {CONTENT} if is_wrapper else element.parts
        features = {
            f"in:{'custom' if '-' in element.tag else element.tag}",
            *(f"part:{section}" for section in sections),
        }
        element.context = element.parent.context.union(
            features, ["clutter"] if sections - {CONTENT} else []
        )


def _find_densest_element(parser: _BlockParser, title_idx: int) -> _Element:
    """Return the element with the most non-link text in its nearest descendants, excluding boilerplate."""
    scores: Counter[_Element] = Counter({parser.elements[0]: 0})
    for text, link_chars, element in parser.blocks:
        if "clutter" not in element.context:
            container = element if element.stop - element.first > 1 else element.parent
            for weight in (1, 0.6, 0.3):
                if container:
                    scores[container] += (
                        weight
                        * (len(text) - link_chars)
                        * (1.5 if container.first == title_idx else 1)
                    )
                    container = container.parent
    return max(scores, key=scores.__getitem__)
