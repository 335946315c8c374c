"""Parse an HTML page into text blocks with word count, link density and markup features."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

BLOCKS_TYPE = (
    "array<struct<text: string, words: int, link_density: double, heading: int, in_content: int, "
    "in_furniture: int, sibling_share: double, sibling_links: double>>"
)

# Tag categories for text extraction: inline, void (no end tag) and ignored (no visible prose).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr br input script style".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video select textarea "
    "button".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure an article's text without starting a new container.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table thead tbody tr th figure figcaption".split()
)
# Maps a start tag to the open elements that it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class names that identify boilerplate and main content.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside "
    "banner breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright crumbs dialog disclaimer discussion disqus foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination paywall popup promo recommended related replies reply respond search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
# With one of these, a name like "content-sidebar" may denote a layout that also wraps the article.
LAYOUT_NAMES = frozenset("content layout main page site".split())
LAYOUT_PARTS = frozenset("header menu nav side sidebar".split())
_STATE_CLASS_PATTERN = re.compile(r"(?:^|\s)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _ContentLevel(IntEnum):
    """How strongly the markup indicates that text is main content."""

    UNMARKED = 0
    MAIN_AREA = 1
    ARTICLE = 2


class _BoilerplateKind(IntEnum):
    """Why text is flagged as boilerplate. A nested article clears WRAPPER; a heading, BYLINE."""

    NONE = 0
    WRAPPER = 1
    BYLINE = 2
    MARKED = 3


class _Element(NamedTuple):
    """Parser state for an open element: the flags for its text and its blocks' container ids."""

    tag: str = ""
    container: int = 0
    inner_container: int = 0
    block_depth: int = 0
    unseen: bool = False
    linked: bool = False
    heading: bool = False
    content: _ContentLevel = _ContentLevel.UNMARKED
    furniture: _BoilerplateKind = _BoilerplateKind.NONE

    def hints(self) -> tuple[int, int, int]:
        return int(self.heading), int(self.content), int(bool(self.furniture))


def extract_text_blocks(html: str) -> list[tuple]:
    """Return text blocks in document order as `BLOCKS_TYPE` tuples, tolerating malformed HTML.

    `sibling_share` is the count of non-link, non-boilerplate words in a block's container, relative
    to the highest such count on the page. `sibling_links` is the mean link density of the blocks in
    the block's container.
    """
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections, which browsers skip like comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    word_counts = Counter()
    density_sums = Counter()
    block_counts = Counter()
    for _, n_words, link_density, element in parser.blocks:
        word_counts[element.container] += (
            0 if element.furniture else n_words * (1 - link_density)
        )
        density_sums[element.container] += link_density
        block_counts[element.container] += 1
    max_words = max(word_counts.values(), default=0) or 1
    stats = {
        i: (word_counts[i] / max_words, density_sums[i] / n)
        for i, n in block_counts.items()
    }
    return [
        (*fields, *element.hints(), *stats[element.container])
        for *fields, element in parser.blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, int, float, _Element]] = []
        self.open = [_Element()]
        self.open_tags = Counter()
        self.n_elements = 0
        self.pieces = []
        self.linked_chars = 0
        self.first = None
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" and not self.after_break:
            self.pieces.append(" ")
            self.after_break = True
        elif tag == "br" or self._parts_text(tag):
            self.end_block()
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ())) if tag != "br" else ()
            while self.open[self.open[-1].block_depth].tag in tags_to_close:
                self._close_down_to(self.open[-1].block_depth)
        if tag not in VOID_TAGS:
            self.open.append(
                self._entered(tag, {name: value or "" for name, value in attrs})
            )
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            depth = next(
                i for i in reversed(range(len(self.open))) if self.open[i].tag == tag
            )
            self._close_down_to(depth)
        if self._parts_text(tag):
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.unseen:
            return
        if not data.isspace():
            if self.first and element.furniture and not self.first.furniture:
                return
            if self.first and self.first.furniture and not element.furniture:
                self.end_block()
            self.first, self.after_break = self.first or element, False
            self.linked_chars += len(" ".join(data.split())) if element.linked else 0
        self.pieces.append(data)

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            self.blocks.append(
                (text, len(words), self.linked_chars / len(text), self.first)
            )
        self.pieces, self.linked_chars, self.first, self.after_break = (
            [],
            0,
            None,
            False,
        )

    def _parts_text(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in IGNORED_TAGS
            and not self.open[-1].unseen
        )

    def _close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self.open_tags[self.open.pop().tag] -= 1

    def _entered(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self.open[-1]
        use_attrs = tag not in ("html", "body") and not self.open_tags["pre"]
        names = _extract_name_tokens(tag, attrs) if attrs and use_attrs else set()
        role = attrs.get("role") if attrs.get("role") in ("article", "main") else tag
        self.n_elements += 1
        return _Element(
            tag,
            parent.container if tag in INLINE_TAGS else parent.inner_container,
            (
                parent.inner_container
                if tag in INLINE_TAGS or tag in FLOW_TAGS
                else self.n_elements
            ),
            parent.block_depth if tag in INLINE_TAGS else len(self.open),
            parent.unseen or tag in IGNORED_TAGS or _is_hidden(attrs),
            parent.linked or (tag == "a" and "href" in attrs),
            parent.heading or tag in HEADING_TAGS,
            max(parent.content, _classify_content(role, names)),
            _classify_boilerplate(parent, role, names),
        )


def _classify_content(role: str, names: set[str]) -> _ContentLevel:
    if role == "article":
        return _ContentLevel.ARTICLE
    return (
        _ContentLevel.MAIN_AREA
        if role == "main" or names & CONTENT_NAMES
        else _ContentLevel.UNMARKED
    )


def _classify_boilerplate(
    parent: _Element, role: str, names: set[str]
) -> _BoilerplateKind:
    markers = (names & BOILERPLATE_NAMES) | ({role} & BOILERPLATE_TAGS)
    if role == "main":
        return _BoilerplateKind.NONE
    if markers == {"header"} and (
        parent.content or names & CONTENT_NAMES - LAYOUT_NAMES
    ):
        return max(parent.furniture, _BoilerplateKind.BYLINE)
    is_layout = (
        role not in BOILERPLATE_TAGS
        and markers <= LAYOUT_PARTS
        and names & LAYOUT_NAMES
    )
    if markers:
        may_wrap = is_layout or markers == {"form"}
        return max(
            parent.furniture,
            _BoilerplateKind.WRAPPER if may_wrap else _BoilerplateKind.MARKED,
        )
    cleared_by = {
        _BoilerplateKind.WRAPPER: ("article",),
        _BoilerplateKind.BYLINE: HEADING_TAGS,
    }
    return (
        _BoilerplateKind.NONE
        if role in cleared_by.get(parent.furniture, ())
        else parent.furniture
    )


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> set[str]:
    """Tokenize class, role, itemprop and id. Skip a heading's id, which only repeats its text."""
    attr_names = (
        "class",
        "role",
        "itemprop",
        *(() if tag in HEADING_TAGS else ("id",)),
    )
    attr_text = _STATE_CLASS_PATTERN.sub(
        " ", " ".join(attrs.get(name, "") for name in attr_names)
    )
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)}


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
