"""Event-based HTML parsing that splits a page into text lines with tag counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container tags group lines into a region. Block tags start and end a line.
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header html main nav section".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote br caption center dd details dialog dl dt fieldset figcaption figure
        hgroup hr legend li menu ol p pre summary table tbody td tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
IGNORED_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Boilerplate indicators: tag names, ARIA roles, and keywords in the class or id attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    related replies reply share sharing side sidebar signup social subscribe toolbar topbar
    widget""".split()
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_SPACING = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    `marked` flags boilerplate by tag or ARIA role. `named` flags it by class or id keyword, and is
    also set for forms.
    """

    tag: str
    parent: "Element | None" = None
    names: str = ""
    marked: bool = False
    named: bool = False
    is_header: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, with the tag count since the previous line and the link text length."""

    text: str
    tags: int
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[Line]]:
    """Return a page's block elements (parents first) and non-empty lines in document order."""
    parser = _LineReader()
    parser.feed(html)
    # Skip close() if the page ends in a truncated tag, which would be emitted as text.
    if not _TAG_START.match(parser.rawdata):
        parser.close()
    parser.end_line()
    return parser.elements, parser.lines


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.block = Element("")
        self.elements, self.lines = [self.block], []
        # Stack of open elements: (tag, whether its text is ignored, enclosing block).
        self.open: list[tuple[str, bool, Element]] = []
        self.open_tags = Counter()
        self.silenced = 0
        self.pieces, self.tags, self.link_chars = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            while self.block.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ) or self._ends_paragraph(tag):
                self.close_up_to(self.block.tag)
        self.tags += 1
        if tag in VOID_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        class_and_id = f"{attr_map.get('class', '')} {attr_map.get('id', '')}"
        words = {word.lower() for word in _NAME_WORDS.findall(class_and_id)}
        is_ignored = (
            tag in IGNORED_TAGS
            or "hidden" in attr_map
            or (
                tag not in ("html", "body")
                and bool(_INVISIBLE.search(attr_map.get("style", "")))
            )
            or (tag not in BLOCK_TAGS and bool(words & ADVERT_WORDS))
        )
        self.open.append((tag, is_ignored, self.block))
        self.open_tags[tag] += 1
        self.silenced += is_ignored
        if tag in BLOCK_TAGS:
            self.block = Element(
                tag,
                self.block,
                names=attr_map.get("class", ""),
                marked=tag in BOILERPLATE_TAGS
                or attr_map.get("role") in BOILERPLATE_ROLES,
                named=tag == "form" or bool(words & BOILERPLATE_WORDS),
                is_header=tag == "header" or "header" in words,
            )
            self.elements.append(self.block)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        if not self.open_tags[tag]:
            return
        if tag in BLOCK_TAGS or self.silenced or self.open[-1][0] == tag or tag == "a":
            self.close_up_to(tag)

    def handle_data(self, data: str) -> None:
        if not self.silenced:
            self.pieces.append(data)
            if self.open_tags["a"]:
                self.link_chars += len(data.strip())

    def parse_marked_section(self, pos: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(pos, report)

    def close_up_to(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_ignored, parent_block = self.open.pop()
            if parent_block is not self.block:
                self.end_line()
            self.block = parent_block
            self.open_tags[closed_tag] -= 1
            self.silenced -= is_ignored

    def end_line(self) -> None:
        if not self.pieces or self.silenced:
            return
        text = _SPACING.sub(" ", "".join(self.pieces)).strip()
        if text:
            self.lines.append(Line(text, self.tags, self.link_chars, self.block))
            self.tags = 0
        self.pieces, self.link_chars = [], 0

    def _ends_paragraph(self, tag: str) -> bool:
        return self.block.tag == "p" and tag != "br"
