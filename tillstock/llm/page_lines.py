"""Parse an HTML page into text lines, each with its markup counts and enclosing block.

The page is fed to the standard library's parser in chunks. Unclosed tags, duplicate end tags and
incorrect nesting are tolerated much as browsers tolerate them.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML elements, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = frozenset(
    "article body center details div fieldset hr html main section".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/id keywords that mark the boilerplate around an article.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar "
    "navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disclaimer footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Words that mark a class or id as a state or topic, as in "has-sidebar" or "category-social".
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings, and eight digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CHARACTERS_PER_FEED = 1 << 16


@dataclass(slots=True, eq=False)
class Block:
    """A block-level element spanning the lines from ``first`` to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: "Block | None"
    first: int
    end: int = 0
    is_furniture: bool = False
    is_named_furniture: bool = False
    is_article: bool = False
    is_main: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with a count of the tags preceding or inside it."""

    text: str
    n_tags: int
    n_linked: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's non-empty lines and its blocks, with parents ordered before children."""
    html, parser, offset = _LONG_REFERENCE.sub(r"&#\1", html), _LineParser(), 0
    while offset < len(html):
        # The parser rescans an unfinished script or comment on every feed, so grow the chunk size.
        chunk_size = max(_CHARACTERS_PER_FEED, len(parser.rawdata))
        parser.feed(html[offset : offset + chunk_size])
        offset += chunk_size
    parser.close()
    return parser.lines, parser.blocks


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    )
    return any(
        words & _BOILERPLATE_WORDS and not words & _QUALIFIERS for words in word_sets
    )


def _is_hidden(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


@dataclass(slots=True)
class _OpenElement:
    """An entry on the open-element stack, with the state that applies to its text."""

    tag: str
    block: Block
    is_unread: bool
    is_link: bool


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("", "", None, 0)]
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_tags = self._n_linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and not self._in_unread_inline():
            self._end_line()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost := self._open[-1].block.tag
            ) == "p" or innermost in implied_end_tags:
                self._close_through(innermost)
        self._n_tags += 1
        if tag == "br":
            self._break_line()
        elif tag not in _VOID_TAGS:
            attributes, parent = dict(attrs), self._open[-1]
            block = (
                self._begin_block(tag, attributes)
                if tag in _BLOCK_TAGS
                else parent.block
            )
            is_skipped = (
                parent.is_unread
                or tag in _SKIPPED_TAGS
                or bool(attrs)
                and _is_hidden(attributes)
            )
            is_link = parent.is_link or tag == "a" and "href" in attributes
            self._open.append(_OpenElement(tag, block, is_skipped, is_link))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        self._n_tags += 1
        if (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if element.is_link:
                self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; HTMLParser raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Drop a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._open:
            element.block.end = len(self.lines)

    def _in_unread_inline(self) -> bool:
        """Return whether the current element is a skipped inline element.

        Blocks nested in one, such as a button or fallback content, do not split the paragraph.
        """
        return self._open[-1].is_unread and self._open[-1].tag not in _BLOCK_TAGS

    def _begin_block(self, tag: str, attributes: dict) -> Block:
        classes = attributes.get("class") or ""
        role = attributes.get("role")
        block = Block(tag, classes, self._open[-1].block, len(self.lines))
        block.is_article = tag == "article" or role == "article"
        block.is_main = (
            "main" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        block.is_furniture = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        if attributes and tag not in ("html", "body") and tag not in HEADING_TAGS:
            block.is_named_furniture = _has_boilerplate_name(
                f"{classes} {attributes.get('id') or ''}"
            )
        self.blocks.append(block)
        return block

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                if not element.is_unread:
                    self._end_line()
                element.block.end = len(self.lines)
            self._n_open[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and end the line on a second consecutive one."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._n_tags, self._n_linked, self._open[-1].block)
            )
            self._n_tags = self._n_linked = 0
        self._pieces.clear()
