"""Lenient HTML parser that splits a page into text blocks linked to the element tree. Accepts any string."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple, Self

# HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"

# Maps a start tag to the open elements it implicitly closes.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}

# Tags and keywords (in class names, ids and ARIA roles) that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination paywall popup promo recommended related replies reply respond responses search share "
    "sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

# Values of `Element.claim`: how strongly the markup indicates main content, from weakest to strongest.
NAMED_CONTENT, MAIN, ARTICLE = 1, 2, 3
CONTENT_TAGS = {"main": MAIN, "article": ARTICLE}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_RE = re.compile(
    r"((?:[^<]++|<(?![a-z!?/]))++)"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` and `tag-cookies` do not indicate the element's own role.
_MODIFIER_NAME_RE = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Self | None
    depth: int = 0
    is_furniture: bool = False
    claim: int = 0
    is_unread: bool = False
    is_link: bool = False
    classes: str = ""
    # Index range of the blocks fully contained in this element.
    start: int = 0
    stop: int = 0

    @property
    def look(self) -> tuple:
        """Grouping key shared by siblings generated from the same template."""
        return self.parent, self.tag, self.classes


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element
    # Tree distance from the previous block.
    distance: int


class Page:
    """A parsed HTML page, with `blocks` and `elements` in document order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._open, self._open_boxes, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._parts = []
        self._link_chars = 0
        self._lowest_depth = 0

        for text, _, closing, tag, attributes in _TOKEN_RE.findall(
            html.removeprefix("\N{BYTE ORDER MARK}")
        ):
            if text:
                self._add_text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        while self._open:
            self._pop()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_unread and (self._parts or not text.isspace()):
            self._parts.append(text := unescape(text))
            self._link_chars += len(text) * element.is_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self._add_text(" ")
        is_block_level = tag not in INLINE_TAGS
        if is_block_level and not (
            self._open[-1].is_unread and self._open[-1].tag != "p"
        ):
            self._end_block()
            while self._open_boxes[-1].tag == "p" or self._open_boxes[
                -1
            ].tag in IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._pop()
        elif tag == "a" and self._open[-1].tag == "a":
            self._pop()
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and (tag in IGNORED_TAGS or self._open[-1].is_unread)
        ):
            return

        enclosing = self._open[-1]
        container = self._open_boxes[-1]
        element = Element(
            tag,
            container,
            container.depth + 1,
            tag in BOILERPLATE_TAGS,
            CONTENT_TAGS.get(tag, 0),
        )
        element.is_unread, element.is_link = (
            enclosing.is_unread or tag in IGNORED_TAGS,
            enclosing.is_link,
        )
        element.start = len(self.blocks) + bool(self._parts)
        if attributes and tag not in ("html", "body"):
            _parse_attributes(element, attributes)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block_level and not enclosing.is_unread:
            self._open_boxes.append(element)

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._add_text(" ")
        elif tag in INLINE_TAGS and tag != "a" and tag not in IGNORED_TAGS:
            # A misnested inline end tag must not close the enclosing paragraph or article.
            while self._open[-1] is not self._open_boxes[-1] and self._pop().tag != tag:
                pass
        else:
            while self._pop().tag != tag:
                pass

    def _pop(self) -> Element:
        element = self._open.pop()
        if element is self._open_boxes[-1]:
            self._end_block()
            self._open_boxes.pop()
            self._lowest_depth = min(self._lowest_depth, element.depth - 1)
        element.stop = max(len(self.blocks), element.start)
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if not self._parts:
            return
        raw_text = "".join(self._parts)
        container = self._open_boxes[-1]
        text = b" ".join(raw_text.encode().split()).decode()
        if text and not text.isspace():
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + container.depth - 2 * self._lowest_depth
            self.blocks.append(
                Block(text, self._link_chars / len(raw_text), container, distance)
            )
            self._lowest_depth = container.depth
        self._parts, self._link_chars = [], 0


def _parse_attributes(element: Element, attributes: str) -> None:
    parsed = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_RE.findall(attributes)
    }
    element.classes = parsed.get("class", "")
    element.is_link |= element.tag == "a" and "href" in parsed
    element.is_unread |= (
        "hidden" in parsed
        or "style" in parsed
        and bool(_HIDDEN_STYLE_RE.search(parsed["style"]))
    )
    if parsed.get("itemprop") == "articleBody" or parsed.get("role") == "article":
        element.claim = ARTICLE
    elif parsed.get("role") == "main":
        element.claim = max(element.claim, MAIN)

    # Ignore heading ids: they are generated from the heading text and do not indicate its role.
    names = (
        element.classes,
        parsed.get("role", ""),
        "" if element.tag[1:].isdigit() else parsed.get("id", ""),
    )
    if any(names):
        words = {
            word.lower()
            for word in _NAME_WORD_RE.findall(
                _MODIFIER_NAME_RE.sub("", " ".join(names))
            )
        }
        element.is_furniture |= not words.isdisjoint(BOILERPLATE_KEYWORDS)
        element.claim = max(
            element.claim, NAMED_CONTENT * (not words.isdisjoint(CONTENT_KEYWORDS))
        )
