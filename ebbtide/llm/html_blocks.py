"""A lenient single-pass HTML parser that extracts block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# The HTML elements that begin a new block of text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS).union(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup legend li menu nav ol p pre summary tfoot th thead ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# When unnamed, these elements can only be distinguished from their siblings by position.
_LAYOUT_TAGS = frozenset("div table td tr".split())
_MAX_LAYOUT_POSITIONS = 8

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    |[!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """A block element. ``path`` hashes the tags and names from the root down to it."""

    tag: str
    path: int
    parent: "Element | None"
    is_marked: bool = False
    in_article: bool = False
    is_furniture: bool = False


class Block(NamedTuple):
    """A text block. ``token`` hashes its text and path; ``link_chars`` is its link text length."""

    element: Element
    text: str
    token: int
    link_chars: int


def parse_page(html: str) -> list[Element | Block]:
    """Parse a page into elements and text blocks in document order, starting with the root."""
    parser = _PageParser()
    position = 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    _propagate_boilerplate_flags(parser.items)
    return parser.items


def _hash_with_path(text: str, path: int) -> int:
    return xxh3_64_intdigest(text.encode(), path) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name without digits and whether it is hidden or marked as boilerplate."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    words_per_name = [
        [word.lower() for word in _WORD_RE.findall(name)] for name in names
    ]
    is_marked = (
        any(_BOILERPLATE_KEYWORDS.intersection(words) for words in words_per_name)
        or "hidden" in values
        or _DISPLAY_NONE_RE.search(values.get("style", "")) is not None
    )
    return "-".join(words_per_name[0]) if words_per_name else "", is_marked


class _PageParser:
    def __init__(self):
        self._top = Element("body", _hash_with_path("<body", 0), None)
        self.items: list[Element | Block] = [self._top]
        self._open, self._siblings = Counter(), Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        # Tag, nesting depth and enclosing block of the inline boilerplate being skipped.
        self._muted_tag, self._muted_depth, self._muted_in = "", 0, self._top

    def text(self, raw_text: str) -> None:
        if not self._muted_depth:
            self._parts.append(text := unescape(raw_text))
            self._link_chars += len(text) * self._in_link
            self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._void(tag)
            return
        name, is_marked = _parse_attributes(attributes) if attributes else ("", False)
        is_marked |= tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self._top.in_article
        )
        if tag in _BLOCK_TAGS:
            self._open_block(tag, name, is_marked)
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif is_marked and tag not in ("html", "body") and not attributes.endswith("/"):
            self._muted_tag, self._muted_depth, self._muted_in = tag, 1, self._top
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self._open[tag]:
            self.end_block()
            while self._close() != tag:
                pass
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        elif tag == "a":
            self._in_link = False

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            token = _hash_with_path(f" {text}", self._top.path)
            self.items.append(
                Block(self._top, text, token, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _void(self, tag: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _open_block(self, tag: str, name: str, is_marked: bool) -> None:
        self.end_block()
        while self._top.tag == "p" or self._top.tag in _IMPLICITLY_CLOSED_TAGS.get(
            tag, HEADING_TAGS
        ):
            self._close()
        parent = self._top
        if not name and tag in _LAYOUT_TAGS:
            self._siblings[parent, tag] += 1
            name = str(min(self._siblings[parent, tag], _MAX_LAYOUT_POSITIONS))
        path = _hash_with_path(f"<{tag} {name}", parent.path)
        in_article = parent.in_article or tag in ("article", "main")
        self._top = Element(tag, path, parent, is_marked, in_article)
        self._open[tag] += 1
        self.items.append(self._top)

    def _close(self) -> str:
        closed, self._top = self._top, self._top.parent
        self._open[closed.tag] -= 1
        self._in_link = False
        if closed is self._muted_in:
            self._muted_depth = 0
        return closed.tag


def _propagate_boilerplate_flags(nodes: list[Element | Block]) -> None:
    """Flag marked elements and their descendants as boilerplate, except for article wrappers.

    An article wrapper contains the page's ``main`` element, or a headline and most of the text.
    """
    elements = [node for node in nodes if isinstance(node, Element)]
    char_counts, landmarks = Counter(), {}
    for node in nodes:
        if isinstance(node, Block):
            char_counts[node.element] += len(node.text)
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element.tag in ("h1", "main"):
            landmarks.setdefault(element, set()).add(element.tag)
        if element in landmarks:
            landmarks.setdefault(element.parent, set()).update(landmarks[element])
    for element in elements[1:]:
        tags = landmarks.get(element, ()) if element.tag in CONTAINER_TAGS else ()
        is_wrapper = "main" in tags or (
            "h1" in tags and 2 * char_counts[element] > char_counts[elements[0]]
        )
        element.is_furniture = element.parent.is_furniture or (
            element.is_marked and not is_wrapper
        )
