"""Split an HTML page into flat text blocks and extract the shallow features used to classify them.

The features follow Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010): the word count
and link density of a block and of its two neighbours. Two additional features come from the enclosing markup.
No DOM tree is built. Parsing is linear in the page size, even for malformed or deeply nested markup.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "placement",
)
"""``placement`` is -2 in boilerplate; otherwise 1 inside marked content, -1 outside it, or 0 if the page marks none."""

# HTML elements grouped by their effect on the text: they continue a block, have no content, or contain non-prose content.
_INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ELEMENTS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_ELEMENTS = frozenset(
    "audio button canvas datalist object rp rt select svg template video".split()
)
_HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())

# Elements, roles and class name keywords that indicate boilerplate or main content.
_BOILERPLATE_ELEMENTS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_LAYOUT_WORDS = frozenset("category has is no tag with without".split())
_CONTENT_NAME = re.compile(
    r"(?:article|content|entry|main|post|story)(?:[-_]*(?:body|content|text))?"
)
_MAIN, _ARTICLE = 1, 2

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_ELEMENTS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Context(NamedTuple):
    """Properties that text inherits from its enclosing elements."""

    element: str = ""
    in_link: bool = False
    is_heading: bool = False
    is_unseen: bool = False
    in_furniture: bool = False
    in_form: bool = False
    content_level: int = 0


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    context: Context


def text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace.

    A single ``<br>`` is treated as whitespace; two in a row end the block.
    """
    parser, position = _BlockParser(), 0
    while tag := _MARKUP.search(html, position):
        parser.add_text(html[position : tag.start()])
        position, (closing, name, attributes) = tag.end(), tag.groups()
        if not name:
            continue
        name = name.lower()
        if name == "br":
            parser.break_line()
        elif closing:
            parser.close(name)
        elif name not in _RAW_TEXT_END:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Return one row of ``FEATURES`` for each block of a page."""
    contexts = [block.context for block in blocks]
    boilerplate_mask = [context.in_furniture or context.in_form for context in contexts]
    words_by_level = Counter()
    for block, is_boilerplate in zip(blocks, boilerplate_mask, strict=True):
        words_by_level[block.context.content_level] += (
            0 if is_boilerplate else block.words * (1 - block.link_density)
        )
    level = max(+words_by_level, default=0)
    text_features = np.array(
        [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)],
        float,
    )
    placement = [
        level and (1 if context.content_level >= level else -1) for context in contexts
    ]
    markup_features = (
        [context.is_heading for context in contexts],
        np.where(boilerplate_mask, -2, placement),
    )
    return np.column_stack(
        [text_features[1:-1], text_features[:-2], text_features[2:], *markup_features]
    )


@dataclass
class _BlockParser:
    blocks: list[Block] = field(default_factory=list)
    contexts: list[Context] = field(default_factory=lambda: [Context()])
    open_elements: Counter[str] = field(default_factory=Counter)
    parts: list[str] = field(default_factory=list)
    linked_characters: int = 0
    after_break: bool = False

    def add_text(self, text: str) -> None:
        if not text or self.contexts[-1].is_unseen:
            return
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self.parts.append(text)
        self.after_break &= text.isspace()
        if self.contexts[-1].in_link:
            self.linked_characters += sum(map(len, text.split()))

    def break_line(self) -> None:
        if self.after_break:
            self.end_block()
        self.parts.append(" ")
        self.after_break = True

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            text = " ".join(words)
            link_density = self.linked_characters / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, len(words), link_density, self.contexts[-1]))
        self.parts, self.linked_characters = [], 0

    def open(self, name: str, attributes: str) -> None:
        if self._ends_block(name):
            self.close("p")
        if name in _CLOSED_BY_SIBLING and self.contexts[-1].element == name:
            self.close(name)
        if name not in _VOID_ELEMENTS and not (
            name in _HIDDEN_ELEMENTS and attributes.endswith("/")
        ):
            self.contexts.append(
                _build_child_context(self.contexts[-1], name, attributes)
            )
            self.open_elements[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost matching element and its unclosed descendants. An unmatched end tag closes no element."""
        if self._ends_block(name):
            self.end_block()
        remaining = self.open_elements[name] - 1
        while self.open_elements[name] > remaining >= 0:
            self.open_elements[self.contexts.pop().element] -= 1

    def _ends_block(self, name: str) -> bool:
        is_hidden = self.contexts[-1].is_unseen
        return (
            name not in _INLINE_ELEMENTS
            and name not in _HIDDEN_ELEMENTS
            and not (is_hidden and self.open_elements["svg"])
        )


@lru_cache(maxsize=4096)
def _build_child_context(outer: Context, name: str, attributes: str) -> Context:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    is_main = name == "main" or attrs.get("role") == "main"
    is_boilerplate = name in _BOILERPLATE_ELEMENTS or (
        not (is_main or name in ("html", "body"))
        and any(_is_boilerplate_name(part, outer) for part in [name, *names])
    )
    is_hidden = (
        name in _HIDDEN_ELEMENTS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    if name in _INLINE_ELEMENTS:
        is_link = name == "a" and "href" in attrs
        return outer._replace(
            element=name,
            in_link=outer.in_link or is_link,
            is_unseen=outer.is_unseen or is_hidden,
        )
    is_content = is_main or (
        name != "body" and any(_CONTENT_NAME.fullmatch(part.lower()) for part in names)
    )
    level = _ARTICLE if name == "article" else _MAIN if is_content else 0
    return Context(
        element=name,
        in_link=outer.in_link,
        is_heading=outer.is_heading or name in _HEADING_ELEMENTS,
        is_unseen=outer.is_unseen or is_hidden,
        in_furniture=is_boilerplate or (outer.in_furniture and not is_main),
        in_form=name == "form" or (outer.in_form and not level),
        content_level=max(outer.content_level, level),
    )


def _is_boilerplate_name(name: str, outer: Context) -> bool:
    """Check for a boilerplate name, excluding layout names such as "has-sidebar" and headers inside the content."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    is_page_header = "header" in words and not outer.content_level
    return _LAYOUT_WORDS.isdisjoint(words) and (
        is_page_header or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
