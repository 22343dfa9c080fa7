"""Parse a web page into a flat sequence of text blocks and compute the features used to classify them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML tags grouped by role: body text, layout, boilerplate, invisible content and void elements.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre address figure figcaption hgroup summary "
    "table caption thead tbody tfoot tr th".split()
)
_LAYOUT_TAGS = frozenset(
    "body main article section div center details fieldset td".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _TEXT_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
# Maps a start tag to the open elements it implicitly closes, since HTML allows their end tags to be omitted.
_IMPLICITLY_CLOSED_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords that websites commonly use in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo "
    "copyright sidebar side aside complementary widget related recommended share social cookie cookies consent "
    "notice alert dialog popup modal newsletter subscribe signup login search ad ads advert adverts advertisement "
    "advertising sponsor sponsored promo comment comments reply replies discussion".split()
)
_ARTICLE_NAMES = frozenset("article post entry story".split())
_MAIN_NAMES = frozenset("main content".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

FEATURES = (
    "in_furniture",
    "levels_outside_article",
    "article_level",
    "link_density",
    "previous_link_density",
    "next_link_density",
    "is_headline",
    "under_headline",
    "in_bulk",
    "words",
    "previous_words",
    "next_words",
)


@dataclass
class _Element:
    """An HTML element spanning the block index range `[first, end)`."""

    tag: str
    names: frozenset[str]
    invisible: bool
    first: int
    end: int = 0


class Block(NamedTuple):
    """The text between two block-level tags, with its total word count and its word count inside links."""

    text: str
    words: int
    linked: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.closed: list[_Element] = []
        self._open = [_Element("", frozenset(), False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._link_depth = 0
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        invisible = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, "").split(),
            ):
                self._pop()
        elif not invisible and not self._open[-1].invisible:
            return
        raw_names = (
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            if attributes
            else ""
        )
        names = frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(raw_names)))
        self._open.append(
            _Element(
                tag, names, invisible or self._open[-1].invisible, len(self.blocks)
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].invisible:
            self._text.append(data)
            self._linked += len(data.split()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._pop()

    def _pop(self) -> _Element:
        element = self._open.pop()
        if element.tag in _BLOCK_TAGS:
            self._end_block()
        if self._link_depth > len(self._open):
            self._link_depth = 0
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        if element.end > element.first:
            self.closed.append(element)
        return element

    def _end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            self.blocks.append(
                Block(" ".join(words), len(words), min(self._linked, len(words)))
            )
        self._text, self._linked = [], 0


def _coverage_mask(elements: list[_Element], num_blocks: int) -> np.ndarray:
    """Return a boolean mask of the blocks contained in any of `elements`."""
    depth_deltas = np.zeros(num_blocks + 1, int)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _furniture(elements: list[_Element], word_counts: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the blocks that the markup identifies as boilerplate.

    A `form` tag or a name such as `with-sidebar` is ignored if the element wraps the headline and most of the words.
    The name `header` is ignored on text elements, where it denotes a heading.
    """
    word_offsets = np.append(0, word_counts.cumsum())
    # For each block, the earliest end index of any `h1` or `main` element that starts at or after it.
    title_ends = np.full(len(word_counts) + 1, len(word_counts) + 1)
    for title in (
        element for element in reversed(elements) if element.tag in ("h1", "main")
    ):
        title_ends[title.first] = title.end
    title_ends = np.minimum.accumulate(title_ends[::-1])[::-1]

    def is_boilerplate(element: _Element) -> bool:
        if element.tag in _BOILERPLATE_TAGS and element.tag != "form":
            return True
        names = (
            element.names - {"header"} if element.tag in _TEXT_TAGS else element.names
        )
        if element.tag == "body" or not (
            element.tag == "form" or names & _BOILERPLATE_NAMES
        ):
            return False
        has_most_words = (
            2 * (word_offsets[element.end] - word_offsets[element.first])
            > word_offsets[-1]
        )
        return not (has_most_words and title_ends[element.first] <= element.end)

    return _coverage_mask(list(filter(is_boilerplate, elements)), len(word_counts))


def _max_direct_word_count(containers: list[_Element], word_counts: np.ndarray) -> int:
    """Return the largest word count of any container, excluding nested ones. Children must precede their parents."""
    remaining_counts = word_counts.copy()
    max_count = 0
    for container in containers:
        direct_counts = remaining_counts[container.first : container.end]
        max_count, direct_counts[:] = max(max_count, direct_counts.sum()), 0
    return max_count


def _innermost_container_mask(
    containers: list[_Element],
    word_counts: np.ndarray,
    word_threshold: float,
    required_block: int | None = None,
) -> np.ndarray:
    """Return the block mask of the innermost multi-block container with more than `word_threshold` words.

    The container must include `required_block`, if given. If no container qualifies, all blocks are selected.
    """
    word_offsets = np.append(0, word_counts.cumsum())
    for container in containers:
        first, end = container.first, container.end
        if end - first > 1 and word_offsets[end] - word_offsets[first] > word_threshold:
            if required_block is None or first <= required_block < end:
                return _coverage_mask([container], len(word_counts))
    return np.ones(len(word_counts), bool)


def flatten(html: str) -> tuple[list[Block], np.ndarray]:
    """Return a page's visible blocks in order, with one row of `FEATURES` per block. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    elements = parser.closed
    num_blocks = len(parser.blocks)
    word_counts, link_word_counts = np.array(
        [(0, 0), *(block[1:] for block in blocks), (0, 0)]
    ).T
    link_density = link_word_counts / np.maximum(word_counts, 1)

    is_boilerplate = _furniture(elements, (word_counts - link_word_counts)[1:-1])
    content_counts = (word_counts - link_word_counts)[1:-1] * ~is_boilerplate
    in_main, in_article = (
        _coverage_mask(
            [
                element
                for element in elements
                if element.tag == tag or element.tag != "body" and element.names & names
            ],
            num_blocks,
        )
        for tag, names in (("main", _MAIN_NAMES), ("article", _ARTICLE_NAMES))
    )
    article_level = np.maximum(in_main, 2 * in_article)
    is_headline = _coverage_mask(
        [element for element in elements if element.tag == "h1"], num_blocks
    )
    containers = [
        element
        for element in elements
        if element.tag not in _TEXT_TAGS and element.tag != "section"
    ]
    in_majority_container = under_headline = _innermost_container_mask(
        containers, content_counts, content_counts.sum() / 2
    )
    headline_indices = np.flatnonzero(is_headline & (content_counts > 0))
    if len(headline_indices):
        under_headline = _innermost_container_mask(
            containers,
            content_counts,
            _max_direct_word_count(containers, content_counts) / 3,
            headline_indices[0],
        )
    features = {
        "in_furniture": is_boilerplate,
        "levels_outside_article": np.maximum(
            article_level[content_counts > 0].max(initial=0) - article_level, 0
        ),
        "article_level": article_level,
        "is_headline": is_headline,
        "under_headline": under_headline,
        "in_bulk": in_majority_container,
    }
    for name, values in (("words", word_counts), ("link_density", link_density)):
        features |= {
            f"previous_{name}": values[:-2],
            name: values[1:-1],
            f"next_{name}": values[2:],
        }
    return blocks, np.array([features[name] for name in FEATURES], float).T
