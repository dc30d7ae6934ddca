"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with a
weight that decays at each level. A container's score is discounted by its link density. The top-scoring
container is selected, along with any siblings that appear to continue the same article.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import iter_python_values
from reelbook.llm.documents import to_utf8_bytes
from reelbook.llm.html_tree import (
    BLOCK_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

# Weights applied to a paragraph's score at its own container and at each successive ancestor container.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARS_PER_POINT = 100
MAX_LENGTH_SCORE = 3
# Paragraphs shorter than this get only a fraction of the base score of 1.
FULL_PARAGRAPH_CHARS = 25
# Bonus for a container marked as content by its tag, role or name.
CONTENT_BONUS = 10
# Bonus for the container of the headline, which is the page's last `h1`.
HEADLINE_BONUS = 6
# A sibling is kept if it reaches this fraction of the best container's score.
SIBLING_SCORE_RATIO = 0.2
# Above this link density, a block next to the article or a list inside it is treated as a menu.
MAX_LINK_DENSITY = 0.5
# A user comment's byline (author, date or reply link) is shorter than this.
MAX_BYLINE_CHARS = 60
# A copyright or cookie notice is shorter than this.
MAX_NOTICE_CHARS = 250

# Elements that only lay out part of an article and are never candidates for the article container.
_TABLE_ROW_TAGS = frozenset("tbody tfoot thead tr".split())
_LAYOUT_TAGS = _TABLE_ROW_TAGS | frozenset("blockquote dl figure hgroup ol ul".split())
# Words in class names or ids that identify a page-level layout wrapper.
_WRAPPER_WORDS = frozenset(
    "columns container grid layout page site wrap wrapper".split()
)

# Patterns for menu link separators, advert labels, and copyright or cookie notices.
_SEPARATORS = re.compile(r"[|·•«»‹›<>/]+")
_ADVERT_LABEL = re.compile(
    r"\W{0,3}(advert|advertisement|sponsored( content| links)?|anzeige|werbung|publicité|publicidad)\W{0,3}",
    re.IGNORECASE,
)
_NOTICE = re.compile(
    r"^(copyright )?©|^copyright (\(c\) )?\d{4}|all rights reserved|\buses? cookies\b",
    re.IGNORECASE,
)

# Headings that introduce a definite comment thread, a possible comment thread, or a possible link list.
_COMMENT_WORDS_PATTERN = (
    "(?:comments?|reply|replies|responses?|kommentare?|commentaires?|comentarios?)"
)
_BOILERPLATE_HEADING = re.compile(
    rf"(?P<thread>(?:\d+|readers?['’]?|user|(?:add|leave|post) a) {_COMMENT_WORDS_PATTERN}|(?:{_COMMENT_WORDS_PATTERN}|discussion) ?\(\d+\))"
    rf"|(?P<maybe_thread>{_COMMENT_WORDS_PATTERN})"
    r"|(?P<links>(?:more|popular|related)(?: articles| links| posts| stories)?|read (?:more|next)|see also"
    r"|you (?:may|might) also like)",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to one space. Null, empty
    and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis,
    and long pages are never truncated. Rows are processed independently, so there is no shuffle, duplicate
    rows get the same text and other columns pass through. An existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text_udf(markup: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(page.decode(errors="replace"))
                for page in iter_python_values(markup)
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(to_utf8_bytes(html_col)))


def extract_article_text(html: str) -> str:
    elements, blocks = parse_page(html)
    for block_filter in (
        _remove_boilerplate,
        _remove_boilerplate_by_heading,
        _remove_comment_threads,
        _remove_adverts,
    ):
        blocks = block_filter(elements, blocks)
    return "\n\n".join(
        block.text
        for block in _ScoredPage(elements, blocks).article()
        if not _is_row_of_links(block)
    )


def _totals(
    elements: list[Element], indexed_values: Iterator[tuple[int, int]]
) -> list[int]:
    """Sum the given (element index, value) pairs over each element's subtree, including the element itself."""
    totals = [0] * len(elements)
    for idx, value in indexed_values:
        totals[idx] += value
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals


def _propagate_to_descendants(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Return, for each element, whether it or any of its ancestors is flagged."""
    propagated = list(flags)
    for idx, element in enumerate(elements):
        propagated[idx] |= propagated[element.parent]
    return propagated


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Remove blocks inside boilerplate elements, but keep the headings in an article's own header.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. An element is
    therefore not boilerplate if it contains most of the page's prose along with its `main`, its `h1` or,
    if the page has neither, its only article. If no paragraph would otherwise remain, the elements
    returned by `_find_page_wrappers` are also exempt.
    """
    prose_chars = _totals(
        elements,
        ((block.element, len(block.text) - block.link_chars) for block in blocks),
    )
    paragraph_counts = _totals(
        elements,
        (
            (block.element, elements[block.element].tag not in HEADING_TAGS)
            for block in blocks
        ),
    )
    articles = [
        idx
        for idx, element in enumerate(elements)
        if element.tag == "article" and not element.is_furniture
    ]
    landmarks = [
        idx for idx, element in enumerate(elements) if element.tag in ("h1", "main")
    ]
    landmark_counts = _totals(
        elements,
        ((idx, 1) for idx in landmarks or (articles if len(articles) == 1 else [])),
    )
    in_content = _propagate_to_descendants(
        elements,
        [element.is_content and not element.is_furniture for element in elements],
    )
    is_article_header, is_boilerplate = [], []
    for idx, element in enumerate(elements):
        is_wrapper = (
            element.tag != "header"
            and landmark_counts[idx]
            and paragraph_counts[idx]
            and prose_chars[idx] > prose_chars[0] / 2
        )
        is_article_header.append(
            element.is_header and (element.is_content or in_content[idx])
        )
        is_boilerplate.append(
            element.is_furniture and not is_wrapper and not is_article_header[idx]
        )
    in_header, in_boilerplate = _propagate_to_descendants(
        elements, is_article_header
    ), _propagate_to_descendants(elements, is_boilerplate)
    if all(
        in_boilerplate[block.element] for block in blocks if _is_prose(elements, block)
    ):
        wrappers = _find_page_wrappers(elements, blocks, is_boilerplate)
        in_boilerplate = _propagate_to_descendants(
            elements,
            [flag and idx not in wrappers for idx, flag in enumerate(is_boilerplate)],
        )
    return [
        block
        for block in blocks
        if not in_boilerplate[block.element]
        and (
            not in_header[block.element] or elements[block.element].tag in HEADING_TAGS
        )
    ]


def _find_page_wrappers(
    elements: list[Element], blocks: list[Block], is_boilerplate: list[bool]
) -> set[int]:
    """Find forms and layout elements that contain other boilerplate and, outside it, most of the page's prose."""

    def is_wrapper_candidate(element: Element) -> bool:
        matched_words = element.names & BOILERPLATE_WORDS
        if element.tag in BOILERPLATE_TAGS:
            return element.tag == "form" and not matched_words
        return matched_words == {"sidebar"} and not element.names.isdisjoint(
            _WRAPPER_WORDS
        )

    nearest_boilerplate = [0] * len(elements)
    own_prose_chars = [0] * len(elements)
    for idx, element in enumerate(elements):
        nearest_boilerplate[idx] = (
            idx if is_boilerplate[idx] else nearest_boilerplate[element.parent]
        )
    for block in blocks:
        own_prose_chars[nearest_boilerplate[block.element]] += (
            len(block.text) - block.link_chars
        )
    candidate = own_prose_chars.index(max(own_prose_chars))
    has_boilerplate = any(
        is_boilerplate[idx] and nearest_boilerplate[element.parent] == candidate
        for idx, element in enumerate(elements)
    )
    wrappers = set()
    if has_boilerplate and own_prose_chars[candidate] > sum(own_prose_chars) / 2:
        while candidate and is_wrapper_candidate(elements[candidate]):
            wrappers.add(candidate)
            candidate = nearest_boilerplate[elements[candidate].parent]
    return wrappers


def _is_byline(elements: list[Element], block: Block) -> bool:
    """Return whether a block is short and either contains a link or is not a regular paragraph."""
    is_non_paragraph = (
        elements[block.element].tag not in PARAGRAPH_TAGS
        or elements[block.element].tag == "li"
    )
    return len(block.text) < MAX_BYLINE_CHARS and (
        is_non_paragraph or block.link_chars > 0
    )


def _is_link_heavy(block: Block) -> bool:
    return block.link_chars > MAX_LINK_DENSITY * len(block.text)


def _is_prose(elements: list[Element], block: Block) -> bool:
    return not (
        _is_link_heavy(block)
        or _is_byline(elements, block)
        or elements[block.element].tag in HEADING_TAGS
    )


def _is_row_of_links(block: Block) -> bool:
    """Return whether a block consists only of links and the separators between them."""
    is_separated = _SEPARATORS.fullmatch(block.outside_links) and _SEPARATORS.search(
        block.text[1:-1]
    )
    return bool(block.link_chars and is_separated)


def _is_notice(block: Block) -> bool:
    return len(block.text) < MAX_NOTICE_CHARS and bool(_NOTICE.search(block.text))


def _remove_adverts(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Remove advert labels, along with the rest of a label's parent element if it has no prose or headings."""
    is_label = [
        elements[block.element].tag in ("div", "p")
        and _ADVERT_LABEL.fullmatch(block.text)
        for block in blocks
    ]
    if not any(is_label):
        return blocks
    prose_counts = _totals(
        elements, ((block.element, _is_prose(elements, block)) for block in blocks)
    )
    heading_counts = _totals(
        elements,
        (
            (block.element, elements[block.element].tag in HEADING_TAGS)
            for block in blocks
        ),
    )
    label_parents = {
        elements[block.element].parent for block in compress(blocks, is_label)
    } - {0}
    in_advert = _propagate_to_descendants(
        elements,
        [
            idx in label_parents and not prose_counts[idx] + heading_counts[idx]
            for idx in range(len(elements))
        ],
    )
    return [
        block
        for block, label in zip(blocks, is_label)
        if not label and not in_advert[block.element]
    ]


def _remove_boilerplate_by_heading(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Remove comment sections and link lists that follow prose and can be identified by their heading.

    An article may have its own section titled "Comments", so that word alone only counts if the section
    is empty or starts with a byline.
    """
    first_prose_idx = next(
        (idx for idx, block in enumerate(blocks) if _is_prose(elements, block)),
        len(blocks),
    )
    heading_indices = (
        idx
        for idx in range(first_prose_idx, len(blocks))
        if elements[blocks[idx].element].tag in HEADING_TAGS
    )
    heading_matches = (
        (idx, _BOILERPLATE_HEADING.fullmatch(blocks[idx].text.rstrip(":")))
        for idx in heading_indices
    )
    section_types = {idx: match.lastgroup for idx, match in heading_matches if match}
    if not section_types:
        return blocks
    sections = _SectionIndex(elements, blocks)
    dropped_indices = set()
    for heading_idx, section_type in section_types.items():
        if heading_idx in dropped_indices:
            continue
        section = sections.under(heading_idx)
        if section_type == "links":
            boilerplate_indices = list(
                takewhile(lambda idx: _is_link_heavy(blocks[idx]), section)
            )
        else:
            starts_with_byline = bool(section) and _is_byline(
                elements, blocks[section[0]]
            )
            boilerplate_indices = (
                section if section_type == "thread" or starts_with_byline else []
            )
        if boilerplate_indices or not section:
            dropped_indices.update([heading_idx, *boilerplate_indices])
    return [block for idx, block in enumerate(blocks) if idx not in dropped_indices]


class _SectionIndex:
    """Looks up the blocks in a heading's section.

    A section ends with the nearest element containing both the heading and other text, or at the next
    heading of the same or a higher level.
    """

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements = elements
        self.blocks = blocks
        self.sizes = _totals(elements, ((idx, 1) for idx in range(len(elements))))
        self.block_counts = _totals(elements, ((block.element, 1) for block in blocks))

    def under(self, heading_idx: int) -> list[int]:
        """Return the indices of the blocks in the given heading's section."""
        section_root = self.blocks[heading_idx].element
        stop_tags = {
            tag for tag in HEADING_TAGS if tag <= self.elements[section_root].tag
        }
        while section_root and self.block_counts[section_root] == 1:
            section_root = self.elements[section_root].parent

        def is_in_section(idx: int) -> bool:
            element_idx = self.blocks[idx].element
            return (
                section_root <= element_idx < section_root + self.sizes[section_root]
                and self.elements[element_idx].tag not in stop_tags
            )

        return list(takewhile(is_in_section, range(heading_idx + 1, len(self.blocks))))


def _remove_comment_threads(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Remove comment threads by their structure, for cases where no class name or id identifies them.

    A thread follows other prose and contains only headings and two or more entries with the same tag and
    names, each with prose and a byline. An element that contains the headline or is marked as content is
    never a thread, and inside an `article` only nested `article` elements count as entries.
    """
    byline_counts = _totals(
        elements, ((block.element, _is_byline(elements, block)) for block in blocks)
    )
    prose_indices = [block.element for block in blocks if _is_prose(elements, block)]
    prose_counts = _totals(elements, ((idx, 1) for idx in prose_indices))
    entry_groups = defaultdict(list)
    headline_counts = _totals(
        elements, ((idx, element.tag == "h1") for idx, element in enumerate(elements))
    )
    in_article = _propagate_to_descendants(
        elements, [element.tag == "article" for element in elements]
    )
    for idx, element in enumerate(elements):
        can_be_entry = element.tag == "article" or (
            element.tag in ("div", "li") and not in_article[idx]
        )
        is_exempt = (
            headline_counts[element.parent] or elements[element.parent].is_content
        )
        if can_be_entry and prose_counts[idx] and byline_counts[idx] and not is_exempt:
            entry_groups[element.parent, element.tag, element.names].append(
                prose_counts[idx]
            )
    is_thread = [False] * len(elements)
    for (parent, *_), entry_sizes in entry_groups.items():
        is_thread[parent] |= (
            len(entry_sizes) > 1
            and sum(entry_sizes) == prose_counts[parent]
            and prose_indices[0] < parent
        )
    in_thread = _propagate_to_descendants(elements, is_thread)
    return [block for block in blocks if not in_thread[block.element]]


def _score_text(text: str) -> float:
    comma_count = (
        text.count(",") + text.count("，") + text.count("、") + text.count("،")
    )
    return (
        min(len(text) / FULL_PARAGRAPH_CHARS, 1)
        + min(len(text) / CHARS_PER_POINT, MAX_LENGTH_SCORE)
        + comma_count
    )


class _ScoredPage:
    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements = elements
        self.blocks = blocks
        self.chars = _totals(
            elements, ((block.element, len(block.text)) for block in blocks)
        )
        self.link_chars = _totals(
            elements, ((block.element, block.link_chars) for block in blocks)
        )
        self.block_counts = _totals(elements, ((block.element, 1) for block in blocks))
        # Index of each element's nearest container: either the element itself or an ancestor.
        self.containers = [0] * len(elements)
        for idx, element in enumerate(elements):
            self.containers[idx] = (
                idx if self._is_container(idx) else self.containers[element.parent]
            )
        self.headline = max(
            (block.element for block in blocks if elements[block.element].tag == "h1"),
            default=0,
        )
        # A headline in its own wrapper is not a signal for the container around that wrapper.
        headline_parent = elements[elements[self.headline].parent].block
        self.headed = (
            self._above(headline_parent)
            if elements[headline_parent].is_header
            else headline_parent
        )
        self.points = [0.0] * len(elements)
        for block in blocks:
            score = _score_text(block.text)
            for weight, container in zip(
                ANCESTOR_SCORE_WEIGHTS, self._containers_around(block.element)
            ):
                self.points[container] += weight * score

    def article(self) -> list[Block]:
        best_idx = self._widened(
            max(
                (idx for idx, score in enumerate(self.points) if score),
                key=self._rating,
                default=0,
            )
        )
        parent_idx = self._above(best_idx)
        is_sibling = [
            self._is_child(idx, parent_idx) and self._belongs(idx, best_idx)
            for idx in range(len(self.elements))
        ]
        is_selected = _propagate_to_descendants(
            self.elements,
            [idx == best_idx or flag for idx, flag in enumerate(is_sibling)],
        )
        is_selected[self.headline] |= parent_idx < self.headline < best_idx
        is_menu = [
            is_selected[idx] and idx != best_idx and self._is_menu(idx)
            for idx in range(len(self.elements))
        ]
        in_menu = _propagate_to_descendants(self.elements, is_menu)
        selected_blocks = (
            block
            for block in self.blocks
            if is_selected[block.element] and not in_menu[block.element]
        )
        # Only drop notices outside the best container, since the article itself may mention cookies or copyright.
        in_best = _propagate_to_descendants(
            self.elements, [idx == best_idx for idx in range(len(self.elements))]
        )
        return [
            block
            for block in selected_blocks
            if in_best[block.element] or not _is_notice(block)
        ]

    def _is_container(self, idx: int) -> bool:
        """Return whether an element is a container. A `div` or cell with one text block counts as a paragraph."""
        element = self.elements[idx]
        has_container_tag = (
            element.tag in BLOCK_TAGS
            and element.tag not in PARAGRAPH_TAGS
            and element.tag not in _LAYOUT_TAGS
        )
        return idx == 0 or (
            has_container_tag and (self.block_counts[idx] > 1 or element.is_content)
        )

    def _above(self, idx: int) -> int:
        return self.containers[self.elements[idx].parent]

    def _containers_around(self, idx: int) -> Iterator[int]:
        idx = self.containers[idx]
        while idx:
            yield idx
            idx = self._above(idx)
        yield 0

    def _is_child(self, idx: int, container_idx: int) -> bool:
        """Return whether this is a non-empty block element with no other block between it and the container.

        Cells count as a table's children, since one row of a layout table can contain both a sidebar and the article.
        """
        element = self.elements[idx]
        if (
            not (idx and self.chars[idx])
            or element.block != idx
            or element.tag in _TABLE_ROW_TAGS
        ):
            return False
        return container_idx == (
            self._above(idx)
            if element.tag in ("td", "th")
            else self.elements[element.parent].block
        )

    def _link_density(self, idx: int) -> float:
        return self.link_chars[idx] / max(self.chars[idx], 1)

    def _score(self, idx: int) -> float:
        return self.points[idx] * (1 - self._link_density(idx))

    def _rating(self, idx: int) -> float:
        score = self.points[idx] + HEADLINE_BONUS * (0 < idx == self.headed)
        return (score + CONTENT_BONUS * self.elements[idx].is_content) * (
            1 - self._link_density(idx)
        )

    def _widened(self, best_idx: int) -> int:
        """Expand the best container to the element that spans the whole article.

        Prefer an enclosing `article` element. Otherwise, expand to the headline's container if the best
        container accounts for most of its text, then include any wrappers that add no text.
        """
        ancestors = list(self._containers_around(best_idx))
        if (
            self.headed
            and self.headed in ancestors
            and self.chars[best_idx] > self.chars[self.headed] / 2
        ):
            best_idx = self.headed
        wrapper_idx = min(
            idx for idx in ancestors if self.chars[idx] == self.chars[best_idx]
        )
        return next(
            (idx for idx in ancestors if self.elements[idx].tag == "article"),
            wrapper_idx,
        )

    def _belongs(self, sibling_idx: int, best_idx: int) -> bool:
        """Return whether a sibling of the best container continues the article."""
        sibling = self.elements[sibling_idx]
        best = self.elements[best_idx]
        if self._link_density(sibling_idx) > MAX_LINK_DENSITY:
            return False
        meets_score_threshold = self._score(
            sibling_idx
        ) >= SIBLING_SCORE_RATIO * self._score(best_idx)
        if best.tag in ("article", "main"):
            # These tags delimit the article explicitly, so only a sibling with the same tag can continue it.
            return sibling.tag == best.tag and meets_score_threshold
        is_prose = (
            sibling.tag in PARAGRAPH_TAGS
            or sibling.tag in _LAYOUT_TAGS
            or sibling.tag == "table"
            or sibling.is_header
        )
        is_similar = sibling.tag == best.tag and sibling.names == best.names
        # A single-paragraph cell has no score, so use its length instead, unless it is in the article's own row.
        is_in_other_row = sibling.tag == "td" and sibling.parent != best.parent
        is_long_enough = (
            self.chars[sibling_idx] >= SIBLING_SCORE_RATIO * self.chars[best_idx]
        )
        is_section = sibling.tag == "section" or (is_in_other_row and is_long_enough)
        return (
            is_prose
            or meets_score_threshold
            or (is_similar and (is_section or bool(sibling.names)))
        )

    def _is_menu(self, idx: int) -> bool:
        element = self.elements[idx]
        return (
            element.tag in BLOCK_TAGS
            and element.tag not in PARAGRAPH_TAGS
            and self._link_density(idx) > MAX_LINK_DENSITY
        )
