"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

TEXT_TAG = "#text"

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
# Elements that start a new block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav object ol option p pre
    search section select summary svg table tbody td template tfoot th thead tr ul video""".split()
)
_TAGS_ALLOWED_IN_PARAGRAPH = frozenset(
    "audio button canvas object option select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
# Every construct can also terminate at end of input, which avoids costly backtracking on unclosed markup.
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAGS})(?![\w-])(?:[^>]*/>|.*?(?:</\1(?![\w-])[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text block. ``names`` holds its class, id, role and itemprop tokens, plus ``hidden`` if hidden."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    tokens = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            tokens += _NAME_TOKEN_PATTERN.findall(value)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            tokens.append("hidden")
    return tuple(map(str.lower, tokens))


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", 0)]
        self._path = [0]
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0

    def add_text(self, raw: str) -> None:
        text = (
            html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw))
            if "&" in raw
            else raw
        )
        self._pieces.append(text)
        if self._link_depth:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node(
                        TEXT_TAG,
                        self._path[-1],
                        (),
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _pop(self) -> str:
        self.end_block()
        tag = self.nodes[self._path.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._path) < self._link_depth:
            self._link_depth = 0
        return tag

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if (
                tag not in _TAGS_ALLOWED_IN_PARAGRAPH
                and self.nodes[self._path[-1]].tag == "p"
            ):
                self._pop()
            while self.nodes[self._path[-1]].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if tag != "svg" or not attributes.endswith("/"):
                self._push(tag, _extract_name_tokens(attributes) if attributes else ())
        elif tag == "a":
            self._link_depth = len(self._path) if "href" in attributes.lower() else 0
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif (
            attributes
            and tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and "hidden" in (names := _extract_name_tokens(attributes))
        ):
            self._push(tag, names)

    def _push(self, tag: str, names: tuple[str, ...]) -> None:
        self.end_block()
        self.nodes.append(Node(tag, self._path[-1], names))
        self._path.append(len(self.nodes) - 1)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags.get(tag):
            while self._pop() != tag:
                continue
        elif tag == "p":
            self.end_block()


def parse_page(page: str) -> list[Node]:
    """Parse a page into nodes in document order, parents before children. Node 0 is the root and its own parent.

    Character references are decoded, and each run of whitespace within a block is collapsed to a single space.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.nodes
