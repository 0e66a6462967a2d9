"""Parse a web page into text lines, one per block, and classify each line by its markup.

Any input is accepted and parsed in linear time. Python's built-in parser raises on some malformed markup and takes
quadratic time in other cases.
"""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class LineKind(IntEnum):
    """The classification of a line according to its markup. `FURNITURE` denotes boilerplate."""

    FURNITURE = 0
    UNDECLARED = 1
    HEADLINE = 2
    IN_ARTICLE = 3
    ARTICLE_PROSE = 4


# HTML element groups: prose containers, blocks (start a new line), void elements (no end tag) and non-text elements.
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend"
    " main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Tags, roles and class keywords that always indicate boilerplate, and ambiguous ones that may also wrap a whole page.
BOILERPLATE_KEYWORDS = set(
    "aside comment comments complementary contentinfo dialog disqus footer nav navigation".split()
)
AMBIGUOUS_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies form"
    " header masthead menu modal navbar newsletter notice pagination popup promo related search share sharing sidebar"
    " social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?<!/)>(?P<body>.*?)(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits, which already exceeds the Unicode range; thousands of digits would make `int()` raise.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}


class ParsedPage(NamedTuple):
    """A page's line `texts` and their `kinds`. The `headline` combines the title and the first `h1`."""

    texts: list[str]
    kinds: list[int]
    headline: str


class _Element(NamedTuple):
    """An open element and its inherited state.

    `block` is the stack depth of the nearest block, and `doubt` is the offset of the nearest ambiguous start tag.
    """

    tag: str = ""
    block: int = 0
    doubt: int | None = None
    is_furniture: bool = False
    is_article: bool = False
    is_link: bool = False
    is_mute: bool = False


def parse_page(html: str) -> ParsedPage:
    """Parse HTML into lines, decoding entities, collapsing whitespace and ending a block at two consecutive `<br>`s.

    If an ambiguous element, such as a form or a `has-sidebar` wrapper, contains the page's heading or article and more
    text than lies outside all boilerplate, the page is parsed again with that element treated as ordinary content.
    """
    parser = _PageParser(html, set())
    wrapper_offset = max(
        parser.around_content, key=parser.sizes.__getitem__, default=None
    )
    if (
        max(parser.kinds, default=0) < LineKind.IN_ARTICLE
        and parser.sizes[wrapper_offset] > parser.sizes[None]
    ):
        wrapper_offsets = set()
        while wrapper_offset is not None:
            wrapper_offsets.add(wrapper_offset)
            wrapper_offset = parser.outer_doubts[wrapper_offset]
        parser = _PageParser(html, wrapper_offsets)
    return ParsedPage(
        parser.texts, parser.kinds, "\n".join(parser.headlines.values()).strip()
    )


class _PageParser:
    def __init__(self, html: str, wrapper_offsets: set[int]):
        self.texts = []
        self.kinds = []
        self.headlines = {}
        self.sizes = Counter()
        self.around_content = []
        self.outer_doubts = {}
        self._wrappers = wrapper_offsets
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or markup["raw"] or "").lower()
            if markup["end"]:
                self._close(tag)
            elif markup["tag"]:
                self._start(tag, markup["attributes"], markup.start())
            elif tag == "title":
                self.headlines.setdefault(tag, markup["body"])
        self._add(html[position:])
        self._end_line()

    def _add(self, text: str) -> None:
        if text and not self._open[-1].is_mute:
            text = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) * self._open[-1].is_link
            self._after_break &= text.isspace()

    def _start(self, tag: str, attributes: str, offset: int) -> None:
        if tag == "br" and not self._after_break:
            self._add(" ")
            self._after_break = True
        elif tag == "br" or tag in BLOCK_TAGS:
            self._end_line()
        while tag in BLOCK_TAGS and (
            block_tag := self._open[self._open[-1].block].tag
        ) in {"p", *_IMPLIED_END_TAGS.get(tag, ())}:
            self._close(block_tag)
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            element = self._element(tag, attributes, offset)
            if element.block == len(self._open):
                self._end_line()
            self._open.append(element)
            self._open_tags[tag] += 1

    def _element(self, tag: str, attributes: str, offset: int) -> _Element:
        parent = self._open[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        keywords = {tag, attrs.get("role", "").lower(), attrs.get("itemprop")}
        is_article = not keywords.isdisjoint(("article", "main", "articleBody"))
        # Ignore class and id on headings (derived from their text) and on inline or page-level elements (not regions).
        is_inline_prose = (
            tag not in BLOCK_TAGS and self._open[parent.block].tag in PROSE_TAGS
        )
        if (
            attrs
            and not is_inline_prose
            and not re.fullmatch(r"h\d|html|body|main", tag)
        ):
            keywords.update(
                map(
                    str.lower,
                    _WORD_PATTERN.findall(
                        f"{attrs.get('class', '')} {attrs.get('id', '')}"
                    ),
                )
            )
        if parent.is_article:
            keywords.discard("header")
        is_boilerplate = not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
        is_ambiguous = (
            not keywords.isdisjoint(AMBIGUOUS_KEYWORDS) and offset not in self._wrappers
        )
        if is_ambiguous:
            self.outer_doubts[offset] = parent.doubt
        if is_article or tag == "h1":
            self.around_content.append(offset if is_ambiguous else parent.doubt)
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        return _Element(
            tag,
            (
                len(self._open)
                if tag in BLOCK_TAGS or is_article or is_boilerplate or is_ambiguous
                else parent.block
            ),
            offset if is_ambiguous else parent.doubt,
            is_boilerplate or (parent.is_furniture and tag != "main"),
            is_article or parent.is_article,
            "href" in attrs or parent.is_link,
            is_hidden or tag in NON_TEXT_TAGS or parent.is_mute,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and its descendants. An unmatched block end tag only ends the line."""
        if tag in BLOCK_TAGS:
            self._end_line()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open[-1].block == len(self._open) - 1:
                self._end_line()
            self._open_tags[self._open.pop().tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[self._open[-1].block]
            self.texts.append(text)
            self.kinds.append(
                _classify_line(block, is_links=2 * self._linked > len(text)).value
            )
            self.sizes[block.doubt] += len(text) * (not block.is_furniture)
            if block.tag == "h1":
                self.headlines.setdefault("h1", text)
        self._pieces, self._linked = [], 0


def _classify_line(block: _Element, is_links: bool) -> LineKind:
    if block.is_furniture or block.doubt is not None:
        return LineKind.FURNITURE
    if block.is_article:
        return (
            LineKind.ARTICLE_PROSE
            if block.tag in PROSE_TAGS and not is_links
            else LineKind.IN_ARTICLE
        )
    if block.tag == "h1":
        return LineKind.HEADLINE
    return LineKind.FURNITURE if is_links else LineKind.UNDECLARED
