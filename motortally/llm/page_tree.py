"""Parse an HTML page into a tree of block elements and a list of text blocks.

Inline markup only contributes text to its enclosing block. Scripts, styles, form controls, hidden
elements and the head produce no text. Unclosed and unmatched tags are handled much as in a browser.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

# Element roles inferred from markup. FURNITURE is boilerplate; DOUBTFUL means that a class, id or
# role mixes a boilerplate keyword with other words.
PLAIN, MAIN, ARTICLE, DOUBTFUL, FURNITURE = range(5)

# HTML tag categories: body text, layout containers, elements not rendered as text, void elements
# (no end tag) and boilerplate.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr".split()
)
LAYOUT_TAGS = frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol section summary table tbody td tfoot th thead ul""".split()
)
NON_RENDERED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Body text elements, plus the lists and figures embedded in body text.
FLOW_TAGS = TEXT_TAGS - {"tr"} | {"ul", "ol", "dl", "figure"}
# Keywords in a class, id or role that indicate boilerplate or main content, respectively.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disclaimer footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe widget""".split()
)
MAIN_CONTENT_WORDS = frozenset("article entry main post story".split())
# Keywords indicating that a class describes a state, as in "has-sidebar", not the element itself.
STATE_WORDS = frozenset("category closed has no open tag with without".split())
# Keywords that only describe boilerplate position or layout, as in "comment-list" or "left-sidebar".
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content item left links list main
    page panel post posts reader right section site slot top user wrap wrapper""".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS
_UNSTACKED_TAGS = VOID_TAGS | {"html", "head", "body"}
# Raw text elements, whose content is not parsed as markup.
_RAW_TEXT_PATTERN = "|".join(
    rf"{tag}(?=[\s/>])(?![^>]*/>).*?(?:</{tag}(?=[\s/>])[^>]*>?|\Z)"
    for tag in ("script", "style", "textarea", "title")
)
# Matches raw text elements, tags (captured), comments and declarations. Each alternative can also
# terminate at the end of the input, so malformed markup is never scanned twice.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:{_RAW_TEXT_PATTERN}
        | (/?[a-z](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | !(?=--).*?(?:--!?>|\Z)
        | [!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A character reference that may exceed Python's digit limit for string-to-int conversion.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{640,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class ElementStyle(NamedTuple):
    """A tag name with the words of its class, id and role, and the classification they imply."""

    name: str
    role: int
    is_header: bool


class Tag(NamedTuple):
    """A parsed tag. ``<svg/>`` both opens and closes. Only block tags have a style (``look``)."""

    name: str
    opens: bool
    closes: bool
    is_shown: bool
    look: ElementStyle | None


class TagCache(dict):
    """Cache of parsed tags, keyed by the text between the angle brackets. Reusable across pages."""

    def __missing__(self, text: str) -> Tag:
        (name, _), *attr_pairs = parts = _ATTRIBUTE_PATTERN.findall(text)
        name = name.lower()
        attributes = {key.lower(): value.strip("\"'") for key, value in attr_pairs}
        closes = text[0] == "/" or (text[-1] == "/" and not parts[-1][1].endswith("/"))
        is_hidden = "hidden" in attributes or _DISPLAY_NONE_PATTERN.search(
            attributes.get("style", "")
        )
        is_shown = not is_hidden and name not in NON_RENDERED_TAGS
        style = _parse_element_style(name, attributes) if name in _BLOCK_TAGS else None
        self[text] = Tag(name, text[0] != "/", closes, is_shown, style)
        return self[text]


def _parse_element_style(tag: str, attributes: dict[str, str]) -> ElementStyle:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    word_sets = [parts for parts in word_sets if not parts & STATE_WORDS]
    words = set().union(*word_sets)
    boilerplate_matches = [
        parts - LAYOUT_WORDS for parts in word_sets if parts & BOILERPLATE_WORDS
    ]
    role = (
        ARTICLE
        if tag == "article"
        else MAIN if tag == "main" or words & MAIN_CONTENT_WORDS else PLAIN
    )
    is_header = "header" in (tag, *words) and role == PLAIN
    if tag in BOILERPLATE_TAGS or any(
        parts <= BOILERPLATE_WORDS for parts in boilerplate_matches
    ):
        role = FURNITURE
    return ElementStyle(
        " ".join([tag, *sorted(words)]),
        role or DOUBTFUL * bool(boilerplate_matches),
        is_header,
    )


@dataclass
class Element:
    """A block element.

    ``node`` identifies the same tree position across all pages of a host. ``parent`` is an element
    index, or -1 for the root.
    """

    node: int
    parent: int
    tag: str
    look: ElementStyle
    children: dict[str, int]
    role: int = PLAIN


class Block(NamedTuple):
    element: int
    text: str
    linked_chars: int


class PageTree:
    """A page's ``elements`` and ``blocks``, both in document order. Element 0 is the root."""

    def __init__(self, host: str, html: str, tag_cache: TagCache | None = None):
        self.elements = [
            Element(
                hash_to_int64(host), -1, "body", ElementStyle("body", PLAIN, False), {}
            )
        ]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, index of the element that owns its text, is visible).
        self._open: list[tuple[str, int, bool]] = [("", 0, True)]
        self._depths: dict[str, int] = defaultdict(int)
        self._words: list[str] = []
        self._linked = 0
        self._read(html, TagCache() if tag_cache is None else tag_cache)
        self._end_block()
        self._settle_roles()

    def _read(self, html: str, tag_cache: TagCache) -> None:
        parts = _MARKUP_PATTERN.split(
            _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
        )
        for markup, text in zip([None, *parts[1::2]], parts[::2]):
            if markup:
                tag = tag_cache[markup]
                if tag.opens:
                    self._start(tag)
                if tag.closes:
                    self._end(tag.name)
            if text and self._open[-1][2]:
                self._words.append(unescape(text))
                self._linked += len(self._words[-1].strip()) if self._depths["a"] else 0

    def _start(self, tag: Tag) -> None:
        name, style = tag.name, tag.look
        if self._words and (style or name in ("br", "hr")):
            self._end_block()
        if name in _UNSTACKED_TAGS:
            return
        if style:
            implied_end_tags = _IMPLIED_END_TAGS.get(name, ())
            while (
                parent_tag := self.elements[self._open[-1][1]].tag
            ) == "p" or parent_tag in implied_end_tags:
                self._end(parent_tag)
        elif name == "a":
            self._end("a")

        _, element_idx, is_shown = self._open[-1]
        is_shown = is_shown and tag.is_shown
        if style and is_shown:
            element_idx = self._add_element(name, style, element_idx)
        self._open.append((name, element_idx, is_shown))
        self._depths[name] += 1

    def _end(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._words and self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1

    def _end_block(self) -> None:
        text = "".join(self._words).strip()
        # All whitespace except the plain space is unprintable, so most blocks skip normalisation.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            # A page title often links to the page itself, so don't count it as navigation links.
            element_idx = self._open[-1][1]
            linked_chars = (
                0
                if self.elements[element_idx].tag == "h1"
                else min(self._linked, len(text))
            )
            self.blocks.append(Block(element_idx, text, linked_chars))
        self._words, self._linked = [], 0

    def _add_element(self, tag: str, style: ElementStyle, parent_idx: int) -> int:
        """Append an element and return its index.

        Sibling text elements of the same style share a node id; others are keyed by position too.
        """
        parent = self.elements[parent_idx]
        position = parent.children[style.name] = parent.children.get(style.name, 0) + 1
        node_id = hash_to_int64(
            f"{parent.node} {0 if tag in TEXT_TAGS else position} {style.name}"
        )
        self.elements.append(Element(node_id, parent_idx, tag, style, {}))
        return len(self.elements) - 1

    def _settle_roles(self) -> None:
        """Assign final roles. Wrappers of ``<main>`` or an article with an ``<h1>`` are never boilerplate."""
        h1_ancestors, content_wrappers = set(), set()
        for index, element in reversed(list(enumerate(self.elements))):
            if element.tag == "h1" or index in h1_ancestors:
                h1_ancestors.add(element.parent)
            is_content = element.tag == "main" or (
                element.tag == "article" and index in h1_ancestors
            )
            if is_content or index in content_wrappers:
                content_wrappers.update((index, element.parent))
        content_elements = set()
        for index, element in enumerate(self.elements[1:], 1):
            is_page_header = (
                element.look.is_header and element.parent not in content_elements
            )
            element.role = FURNITURE if is_page_header else element.look.role
            if index in content_wrappers and element.role >= DOUBTFUL:
                element.role = {"article": ARTICLE, "main": MAIN}.get(
                    element.tag, PLAIN
                )
            if element.role in (MAIN, ARTICLE) or element.parent in content_elements:
                content_elements.add(index)


def hash_to_int64(text: str) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
