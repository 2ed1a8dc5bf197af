"""Tokenize a web page into block-level elements and the text blocks between their tags.

Each token is a hash of the node's path from the root, so identical text in a menu and in an article
produces different tokens. Parsing tolerates malformed markup, runs in linear time and is iterative.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Inline HTML elements, which do not end a text block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
# Void or optional elements, which end a text block but do not produce a token.
_BREAK_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
ASIDE_TAGS = frozenset("aside button dialog footer header menu nav".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|svg|iframe|select)(?=[\s>])(?![^>]*/>)
      .*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z_-]*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar describe an element's contents, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][\w-]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden")


@dataclass
class Node:
    """An HTML element or a block of ``text``. ``parent`` is an index into the page's node list.

    ``prose`` is the number of non-link characters in a text block. ``aside`` is true if an
    element's markup identifies it as boilerplate, such as a menu, ad or form.
    """

    token: int
    parent: int
    tag: str = ""
    text: str = ""
    prose: int = 0
    aside: bool = False


def parse_html_nodes(html: str) -> list[Node]:
    """Parse a page into nodes in document order. The first node is the page root."""
    builder, offset = _PageBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            builder.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[offset:])
    builder.end_block()
    return builder.nodes


class _PageBuilder:
    """Builds a page's node list, tracking the stack of open elements and the current text block."""

    def __init__(self) -> None:
        self.nodes = [Node(0, 0, "body")]
        self._path, self._open_tags = [0], Counter()
        self._parts = []
        self._prose = 0
        self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        self._parts.append(unescape(raw_text))
        if not self._link_depth:
            self._prose += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._add(f" {text}", text=text, prose=min(self._prose, len(text)))
            self._parts, self._prose = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._link_depth = len(self._path) if "href" in attributes.lower() else 0
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while self.nodes[self._path[-1]].tag in ("p", *_CLOSED_BY.get(tag, ())):
                self._pop()
            if tag not in _BREAK_TAGS and not attributes.endswith("/"):
                name, is_aside = _declared(attributes) if attributes else ("", False)
                is_aside = is_aside or tag in ASIDE_TAGS or tag == "form"
                self._add(f"{tag}.{name}", tag=tag, aside=is_aside)
                self._path.append(len(self.nodes) - 1)
                self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while self._open_tags[tag] and self._pop() != tag:
                pass

    def _add(self, label: str, **fields) -> None:
        parent = self._path[-1]
        token = xxh3_64_intdigest(label.encode(), self.nodes[parent].token) >> 1
        self.nodes.append(Node(token, parent, **fields))

    def _pop(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._path):
            self._link_depth = 0
        return tag


def _declared(attributes: str) -> tuple[str, bool]:
    """Return an element's template name, without numeric suffixes, and its boilerplate flag."""
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    words = _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    has_aside_keyword = not _ASIDE_WORDS.isdisjoint(word.lower() for word in words)
    first_class = attrs.get("class", "").strip("\"'").split()[:1]
    name = (
        re.sub(r"[-_]\d+", "", first_class[0])
        if first_class
        else "".join(_NAME_PATTERN.findall(names))
    )
    return name, is_hidden or has_aside_keyword
