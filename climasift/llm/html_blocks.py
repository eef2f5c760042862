"""Parses the visible text of an HTML page into blocks, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

# Zones inferred from the markup: unclassified, main content, article, or boilerplate (FURNITURE).
UNMARKED, MAIN, ARTICLE, FURNITURE = range(4)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML element categories: non-rendered, void, inline, and those with optional end tags.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())

# Elements, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside button dialog footer form menu nav select".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog foot footer menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share side sidebar social sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = {"header", "masthead"}
# Class names such as "has-sidebar" and "tag-cookies" describe an element's content, not the element.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:^|[-_])(?:and|category|has|no|tag|with|without)[-_]"
)


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    markup: str
    """Space-separated start tags seen since the previous block."""
    zone: int
    container: int
    """Parent element id, shared by the blocks of sibling elements."""


class _Element(NamedTuple):
    tag: str
    zone: int
    number: int
    container: int


def parse_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    for text, is_end_tag, tag, attributes in _iter_tags(page):
        parser.add_text(text)
        if is_end_tag:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    return parser.blocks


def _iter_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    position, text_parts = 0, []
    while match := _MARKUP.search(page, position):
        text_parts.append(page[position : match.start()])
        position = match.end()
        if match[2]:
            tag = match[2].lower()
            yield "".join(text_parts), bool(match[1]), tag, match[3]
            text_parts = []
            if (
                tag in _HIDDEN_TAG_END_PATTERNS
                and not match[1]
                and not match[3].endswith("/")
            ):
                position = _HIDDEN_TAG_END_PATTERNS[tag].search(page, position).start()
    yield "".join(text_parts) + page[position:], False, "hr", ""


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [_Element("", UNMARKED, 0, 0)]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        self.texts: list[str] = []
        self.markup: list[str] = []
        self.unlinked = False
        self.zone_of = lru_cache(_classify_zone)

    def add_text(self, text: str) -> None:
        if text:
            self.texts.append(html.unescape(text))
            self.unlinked = self.unlinked or (
                not self.open_tags["a"] and any(map(str.isalnum, self.texts[-1]))
            )

    def open(self, tag: str, attributes: str) -> None:
        is_block_level = tag not in _INLINE_TAGS
        if (
            is_block_level
            and tag != "br"
            and self.open_tags["p"]
            and tag not in _HIDDEN_TAG_END_PATTERNS
        ):
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.stack[-1].tag == tag:
            self.close(tag)
        parent = self.stack[-1]
        zone = self.zone_of(tag, attributes, parent.zone)
        is_empty = tag in _VOID_TAGS or tag in _HIDDEN_TAG_END_PATTERNS
        if tag == "br":
            self.texts.append(" ")
        elif tag not in _HIDDEN_TAG_END_PATTERNS and (
            is_block_level or (zone != parent.zone and not is_empty)
        ):
            self._end_block()
            self.markup.append(f"<{tag}>")
        if not is_empty:
            self.elements += 1
            element_ids = (
                (self.elements, parent.number)
                if is_block_level
                else (parent.number, parent.container)
            )
            self.stack.append(_Element(tag, zone, *element_ids))
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAG_END_PATTERNS:
            self._end_block()
        is_closed = not self.open_tags[tag]
        while not is_closed:
            if self.stack[-1].zone != self.stack[-2].zone:
                self._end_block()
            element = self.stack.pop()
            self.open_tags[element.tag] -= 1
            is_closed = element.tag == tag

    def _end_block(self) -> None:
        if self.texts and (words := "".join(self.texts).split()):
            element = self.stack[-1]
            # Outside an article, treat link-only blocks as navigation boilerplate.
            zone = (
                element.zone if self.unlinked or element.zone == ARTICLE else FURNITURE
            )
            self.blocks.append(
                Block(" ".join(words), " ".join(self.markup), zone, element.container)
            )
            self.markup = []
        self.texts, self.unlinked = [], False


def _classify_zone(tag: str, attributes: str, inherited: int) -> int:
    """Return an element's zone based on its tag, its attributes and the zone inherited from its parent."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag == "main" or values.get("role") == "main":
        return MAIN
    if inherited == FURNITURE or tag in ("html", "body"):
        return inherited
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    labels = " ".join(name for name in names if not _DESCRIPTIVE_NAME.search(name))
    words = {tag, *(word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels))}
    is_hidden = "hidden" in values or re.search(
        r"display\s*:\s*none", values.get("style", "")
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or (words & _HEADER_WORDS and inherited != ARTICLE)
    ):
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or values.get("itemprop") == "articleBody"
        else inherited
    )
