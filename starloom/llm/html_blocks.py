"""Split an HTML page into blocks of visible text, annotated with features from the markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements by category: block-level, void (no end tag), non-content and boilerplate.
_BLOCK_TAGS = _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _name_set(
    "audio button canvas datalist iframe label noembed noframes noscript object option script "
    "select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "li": _name_set("li"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# ARIA roles and class/id keywords that usually indicate boilerplate or article content.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_KEYWORDS = _name_set("article entry post story")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*|[-_](?:has|no|with)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(IntEnum):
    """A page region. Headers and forms are usually boilerplate, but may also wrap the article."""

    FRAME = 0
    WRAPPER = 1
    PAGE = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A block of text. ``parent`` is the id of the block element that encloses this block's element."""

    text: str
    link_density: float
    tag: str
    zone: Zone
    parent: int


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block_tag: str
    block: int
    parent: int


def split_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, excluding those marked up as boilerplate or hidden.

    Character references are decoded and whitespace is collapsed. Malformed markup is tolerated.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    if (
        parent_zone is Zone.FRAME
        or tag in _NON_CONTENT_TAGS
        or tag in _BOILERPLATE_TAGS
    ):
        return Zone.FRAME
    role, keywords = attributes.get("role"), set()
    if attributes and tag not in ("html", "body"):
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        keywords = set(
            map(
                str.lower,
                re.findall(
                    "[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", class_and_id)
                ),
            )
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if (
            is_hidden
            or role in _BOILERPLATE_ROLES
            or (keywords & _BOILERPLATE_KEYWORDS and tag != "main")
        ):
            return Zone.FRAME
    if tag == "form" or (
        (tag == "header" or "header" in keywords) and parent_zone < Zone.MAIN
    ):
        return Zone.WRAPPER
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return Zone.ARTICLE
    if "main" in (tag, role) or (keywords & _ARTICLE_KEYWORDS and tag in _BLOCK_TAGS):
        return max(parent_zone, Zone.MAIN)
    return parent_zone


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", Zone.PAGE, "", 0, -1)]
        self._open: Counter[str] = Counter()
        self._numbered = 0
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
            while self._stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].block_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        zone = _classify_zone(tag, attributes, parent.zone)
        if tag in _BLOCK_TAGS:
            self._numbered += 1
            self._stack.append(_Element(tag, zone, tag, self._numbered, parent.block))
        elif tag != "a" or "href" in attributes:
            self._stack.append(parent._replace(tag=tag, zone=zone))
        else:
            return
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._stack[-1].zone >= Zone.PAGE:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        # Treat "<![" as the start of a comment, as browsers do. Some Python versions raise an error.
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1]
            zone = max(element.zone, Zone.PAGE)
            self.blocks.append(
                Block(
                    text,
                    self._linked / len(text),
                    element.block_tag,
                    zone,
                    element.parent,
                )
            )
        self._pieces, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1
