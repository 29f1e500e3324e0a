"""Parse an HTML page into lists of elements and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML tag categories: void elements, inline elements, and elements whose content is not prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture"
    " q ruby s samp script small span strike strong style sub sup svg time tt u var".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    "body": {"head"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds its class, id, role and itemprop attribute values."""

    tag: str
    parent: "Element | None" = None
    style_class: str = ""
    names: str = ""


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


def parse_outline(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first) and the visible text blocks, both in document order."""
    # Drop an unterminated tag or comment at the end of a truncated page, as browsers do.
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _OutlineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    if not parser.rawdata.startswith("<!--"):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: Element
    is_link: bool = False
    is_hidden: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._open = [_OpenElement("", self.elements[0])]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        tags_to_close = (
            () if tag in _INLINE_TAGS else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        )
        while (open_tag := self._open[-1].element.tag) in tags_to_close:
            self._close(open_tag)

        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        element = parent.element
        if tag not in _INLINE_TAGS:
            self.end_block()
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            element = Element(tag, element, attributes.get("class", ""), names.strip())
            self.elements.append(element)
        is_link = parent.is_link or tag == "a" and "href" in attributes
        is_hidden = (
            parent.is_hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        self._open.append(_OpenElement(tag, element, is_link, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].is_link
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do; the base class raises on all but a few keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(self._open[-1].element, text, link_chars))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements nested inside it."""
        closed_tag = None
        while closed_tag != tag:
            if (closed_tag := self._open[-1].tag) not in _INLINE_TAGS:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = "style" in attributes and bool(
        _HIDDEN_STYLE.search(attributes["style"])
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
