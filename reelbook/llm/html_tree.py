"""A lenient HTML parser that produces a flat list of elements with parent indices, plus their text blocks.

Elements whose tag, role or name clearly identifies them as non-content are flagged as boilerplate. The
parser is non-recursive and handles each tag in constant time, so it supports any nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr legend main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Tags, ARIA roles and words in class names or ids that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
PROMOTION_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo share sharing signup sponsor sponsored "
    "subscribe".split()
)
BOILERPLATE_WORDS = PROMOTION_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr header "
    "masthead menu modal nav navigation newsletter notice pager pagination popup recommended related replies reply "
    "sidebar social submenu subnav toolbar widget".split()
)
# Aliases for boilerplate words, matched only against a whole name: "side" matches, "side-by-side" does not.
NAME_ALIASES = {
    "aside": "sidebar",
    "foot": "footer",
    "rail": "sidebar",
    "side": "sidebar",
}
# Prefixes and suffixes that form compounds with boilerplate words, as in "topnav" and "adslot".
POSITION_WORDS = "bottom global left main page right side site top user".split()
CONTAINER_WORDS = (
    "area bar block box container links list section slot unit wrap wrapper".split()
)
# Words in class names or ids that identify article content.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Leading and trailing words of names that describe a state rather than a page component.
STATE_WORDS = frozenset("category has is no tag with without".split())
STATE_SUFFIXES = frozenset("closed disabled enabled free off on open".split())

# Maps a start tag to the open tags it implicitly closes and the scope boundaries where the search for them stops.
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "li": (["li"], ["menu", "ol", "ul"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
_PAGE_TAGS = frozenset(["body", "head", "html"])
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMPOUND_BOILERPLATE_NAME = re.compile(
    f"(?:{'|'.join(POSITION_WORDS)})?({'|'.join(sorted(BOILERPLATE_WORDS))})(?:{'|'.join(CONTAINER_WORDS)})?"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Numeric character references far outside the Unicode range, which can exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Element:
    """An HTML element in the flattened tree, whose root is at index 0.

    `parent` is the index of its parent and `block` the index of the nearest block element, either itself or
    an ancestor. Ancestors always have lower indices. `is_furniture` flags boilerplate.
    """

    tag: str
    parent: int = 0
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    is_content: bool = False
    is_hidden: bool = False
    in_link: bool = False
    in_code: bool = False
    block: int = 0

    @property
    def is_header(self) -> bool:
        return self.tag == "header" or self.names & BOILERPLATE_WORDS == {"header"}


@dataclass
class Block:
    """A span of text between block boundaries. `element` is the index of the nearest enclosing block element."""

    text: str
    link_chars: int
    element: int
    outside_links: str


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements and non-empty text blocks, both in document order."""
    parser = _PageParser()
    parser.feed(
        _OVERSIZED_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    return parser.elements, parser.blocks


def _tokenize_name_attributes(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "itemprop")
    ).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(NAME_ALIASES.get(name, name))]
        for name in names
    )
    component_names = (
        words
        for words in tokenized_names
        if words and words[0] not in STATE_WORDS and words[-1] not in STATE_SUFFIXES
    )
    return frozenset(
        match[1] if (match := _COMPOUND_BOILERPLATE_NAME.fullmatch(word)) else word
        for word in chain(*component_names)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(style))
    )


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._unlinked: list[str] = []
        self._link_chars = 0
        self._at_line_start = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _PAGE_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_from(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close_from(self._depth(*tags_to_close))
        if tag == "br":
            self._break_line()
        if tag not in VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth(tag)
        if tag in BLOCK_TAGS:
            self._end_block()
        element = self.elements[self._open[depth]]
        # A misnested inline end tag such as `</b>` does not close blocks opened after its start tag.
        if (
            tag in BLOCK_TAGS
            or element.is_hidden
            or element.in_link
            or element.block == self._current().block
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        current = self._current()
        if not current.is_hidden:
            self._pieces.append(data)
            self._at_line_start &= data.isspace()
            if current.in_link:
                self._link_chars += len(" ".join(data.split()))
            elif stripped_text := data.strip():
                self._unlinked.append(stripped_text)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The standard library raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if self._pieces and not self._current().is_hidden:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    Block(
                        text, link_chars, self._current().block, "".join(self._unlinked)
                    )
                )
            self._pieces, self._unlinked, self._link_chars = [], [], 0

    def close(self) -> None:
        """Finish parsing. Unterminated markup consumes the rest of the page, as it does in browsers.

        Older standard library versions would emit it as text and rescan for its end from every `<` it contains.
        """
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._close_from(1)
        self._end_block()

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and a blank line as a paragraph boundary."""
        if self._at_line_start:
            self._end_block()
        self._pieces.append(" ")
        self._at_line_start = True

    def _current(self) -> Element:
        return self.elements[self._open[-1]]

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._current().tag in BLOCK_TAGS:
                self._end_block()
            self._depths[self._current().tag].pop()
            self._open.pop()

    def _telling_words(self, tag: str) -> frozenset[str]:
        """Return the name tokens that would flag an element opened at this position as boilerplate.

        Headings and highlighted code are exempt, since their names come from their text or syntax. A link
        that follows other text in a paragraph is treated as part of the sentence unless it is promotional.
        """
        parent = self._current()
        if tag in HEADING_TAGS or (parent.in_code and tag not in BLOCK_TAGS):
            return frozenset()
        in_sentence = (
            tag == "a"
            and self._unlinked
            and self.elements[parent.block].tag in PARAGRAPH_TAGS
        )
        return PROMOTION_WORDS if in_sentence else BOILERPLATE_WORDS

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent, idx = self._current(), len(self.elements)
        name_tokens = _tokenize_name_attributes(attributes)
        role = (attributes.get("role") or "").lower()
        has_boilerplate_name = not name_tokens.isdisjoint(self._telling_words(tag))
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or has_boilerplate_name
        )
        # Hide inline boilerplate, such as a share link, now because block-level filters cannot remove it later.
        is_hidden = (
            parent.is_hidden
            or tag in NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        element = Element(
            tag,
            parent=self._open[-1],
            names=name_tokens,
            is_furniture=is_boilerplate,
            is_content=tag in ("article", "main")
            or role in ("article", "main")
            or not name_tokens.isdisjoint(CONTENT_WORDS),
            is_hidden=is_hidden,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_code=tag in ("code", "pre")
            or (parent.in_code and tag not in BLOCK_TAGS),
            block=idx if tag in BLOCK_TAGS else parent.block,
        )
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(idx)
