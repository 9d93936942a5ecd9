"""Parse an HTML page into text blocks and hashed element subtrees."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags grouped by how browsers render them: hidden, inline or void (no content).
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta
    nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
_VOID_TAGS = set("area base br col embed hr param track".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(r"""(?:[^=]|=\s*+(?>"[^"]*+"|'[^']*+'|\S*+))*/""")
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``names`` holds its classes and roles, and ``path`` is a hash of the tags and classes from the
    root to this element. ``digest`` hashes the tags and text of its subtree, excluding attributes.
    """

    tag: str
    names: str = ""
    id: str = ""
    path: int = 0
    hidden: bool = False
    first: int = 0
    end: int = 0
    digest: int = 0
    children: list[int] = field(default_factory=list)


@dataclass
class Block:
    text: str
    link_chars: int
    digest: int
    parent: Element


class Page:
    """A page's non-empty ``blocks`` in document order and their enclosing ``elements`` in post-order.

    Accepts any input: unclosed elements close with their parents, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes.lower())
        self._add_text(html[position:])
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._texts.append(_unescape_html(text))
            self._link_chars += self._in_link and len(self._texts[-1].strip())

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if tag in _INLINE_TAGS and not (hidden and tag in ("a", "span")):
            self._in_link |= tag == "a" and "href" in attrs
            return
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        parent = self._open[-1]
        hidden = bool(hidden or parent.hidden)
        if not hidden:
            self._end_block()
        if tag not in _VOID_TAGS and not (
            raw_attrs.endswith("/") and _SELF_CLOSING.fullmatch(raw_attrs)
        ):
            names = " ".join(
                attrs[name] for name in ("class", "role", "itemprop") if name in attrs
            )
            path = hash((parent.path, tag, attrs.get("class")))
            self._open.append(
                Element(tag, names, attrs.get("id", ""), path, hidden, len(self.blocks))
            )
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in ("a", "li", "nav"):
            self._in_link = False
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, link_chars, hash64(text), self._open[-1]))
            self._open[-1].children.append(self.blocks[-1].digest)
        self._texts, self._link_chars = [], 0

    def _close(self) -> str:
        if not self._open[-1].hidden:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.children:
            element.end = len(self.blocks)
            element.digest = hash64(f"<{element.tag}>{element.children}")
            self.elements.append(element)
            if self._open:
                self._open[-1].children.append(element.digest)
        return element.tag


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already outside the
    Unicode range, to stay within Python's integer string conversion limit.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def hash64(text: str) -> int:
    """Return a hash that fits a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode()) - (1 << 63)
