"""Parse an HTML page into text blocks annotated with features of the surrounding markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

# Markup hints for a block, ordered from most likely boilerplate to most likely content.
FURNITURE, BESIDE_CONTENT, UNMARKED, IN_CONTENT, IN_ARTICLE = range(-2, 3)

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd "
    "label mark nobr noscript picture q rp rt ruby s samp select source span small strike strong "
    "sub sup svg template time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
# An opening tag implicitly closes an open sibling from the same group.
_SIBLING_TAG_GROUPS = ({"li"}, {"dd", "dt"}, {"td", "th"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Keywords in class, id or role attributes that indicate boilerplate and content, respectively.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply search share side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|\S*+))?")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class _Region:
    """The range of block indices an element spans. `end` is None while the element is open."""

    first: int
    is_certain: bool = False
    is_header: bool = False
    end: int | None = None

    def holds(self, index: int) -> bool:
        return self.first <= index and (self.end is None or index < self.end)


@dataclass
class _Element:
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str
    block_tag: str
    container: _Region
    furniture: _Region | None = None
    content: int = UNMARKED
    is_link: bool = False
    is_unseen: bool = False
    own: _Region | None = None


def text_blocks(html: str) -> list[dict]:
    """Parse a page into text blocks, in document order.

    Each block has `text`, `words`, `link_words`, `is_heading`, `markup` and `in_body`. The body is
    the container whose direct blocks have the most non-link words.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match[2]:
            parser.close(match[3].lower())
        elif match[3]:
            parser.open(match[3].lower(), match[4])
    parser.add_text(html[position:])
    parser.end_block()
    return _build_block_records(parser.blocks)


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[tuple[str, int, int, _Element]] = []
        self._stack = [_Element("", "", _Region(0))]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_words, self._home = 0, None

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not text or element.is_unseen:
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        self._parts.append(text)
        if element.is_link:
            self._link_words += len(text.split())
        # An inline element marks a block as boilerplate only if it contains the entire block.
        if (self._home is None or self._home.furniture) and text.strip():
            self._home = element

    def end_block(self) -> None:
        if self._home:
            words = "".join(self._parts).split()
            link_words = min(self._link_words, len(words))
            self.blocks.append((" ".join(words), len(words), link_words, self._home))
        self._parts, self._link_words, self._home = [], 0, None

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag not in _INLINE_TAGS:
            self._break()
            open_tag = self._stack[-1].block_tag
            if open_tag == "p" or any(
                {tag, open_tag} <= group for group in _SIBLING_TAG_GROUPS
            ):
                self.close(open_tag)
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            self._stack.append(
                _child(self._stack[-1], tag, attributes, len(self.blocks))
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._break()
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.own:
                element.own.end = len(self.blocks)

    def _break(self) -> None:
        if not self._stack[-1].is_unseen:
            self.end_block()


def _child(parent: _Element, tag: str, attributes: str, block_index: int) -> _Element:
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = (
        " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
        if attr_values
        else ""
    )
    keywords = (
        set()
        if tag in ("html", "body")
        else set(map(str.lower, _NAME_PART_PATTERN.findall(names)))
    )
    child = _Element(**vars(parent) | {"tag": tag, "own": None})
    child.is_link |= tag == "a" and "href" in attr_values
    child.is_unseen |= tag in _HIDDEN_TAGS or "hidden" in attr_values
    child.is_unseen |= bool(_HIDDEN_STYLE_PATTERN.search(attr_values.get("style", "")))
    if tag not in _INLINE_TAGS or tag in _HIDDEN_TAGS:
        child.block_tag = tag
    if tag == "article":
        child.content = IN_ARTICLE
    elif tag == "main" or keywords & _CONTENT_WORDS:
        child.content = max(child.content, IN_CONTENT)
    if tag in _CONTAINER_TAGS:
        child.own = child.container = _Region(block_index)
    if boilerplate_matches := keywords & _BOILERPLATE_WORDS | {tag} & (
        _BOILERPLATE_TAGS | {"form"}
    ):
        child.own = child.furniture = child.own or _Region(block_index)
        child.own.is_certain = tag in _BOILERPLATE_TAGS
        child.own.is_header = boilerplate_matches == {"header"} and not parent.furniture
    if tag == "main":
        child.furniture = None
    return child


def _build_block_records(blocks: list[tuple[str, int, int, _Element]]) -> list[dict]:
    elements = [element for *_, element in blocks]
    non_link_words = [words - link_words for _, words, link_words, _ in blocks]
    hints = _compute_markup_hints(elements, non_link_words)
    words_by_container = Counter()
    for element, words, hint in zip(elements, non_link_words, hints):
        words_by_container[element.container] += words * (hint >= UNMARKED)
    body = max(words_by_container, key=words_by_container.get, default=None)
    return [
        {
            "text": text,
            "words": words,
            "link_words": link_words,
            "is_heading": element.block_tag in _HEADING_TAGS,
            "markup": hints[index],
            "in_body": body.holds(index),
        }
        for index, (text, words, link_words, element) in enumerate(blocks)
    ]


def _compute_markup_hints(
    elements: list[_Element], non_link_words: list[int]
) -> list[int]:
    """Return each block's markup hint, ignoring hints contradicted by the page as a whole."""
    prefix_sums = [0, *accumulate(non_link_words)]
    content_indices = (
        index
        for index, element in enumerate(elements)
        if (element.content or element.block_tag == "h1")
        and not (element.furniture and element.furniture.is_certain)
    )
    content_start = next(content_indices, -1)

    def is_boilerplate(element: _Element) -> bool:
        if not (region := element.furniture):
            return False
        if region.is_header and element.content and element.block_tag in _HEADING_TAGS:
            return False
        # Some sites wrap the whole page in a form, or in a class such as "has-sidebar".
        words = (
            prefix_sums[-1 if region.end is None else region.end]
            - prefix_sums[region.first]
        )
        return region.is_certain or not (
            region.holds(content_start) and 2 * words > prefix_sums[-1]
        )

    hints = [
        FURNITURE if is_boilerplate(element) else element.content
        for element in elements
    ]
    words_by_hint, headline_hints = Counter(), set()
    for element, words, hint in zip(elements, non_link_words, hints):
        words_by_hint[hint] += words * (hint != FURNITURE)
        if element.block_tag == "h1":
            headline_hints.add(hint)
    # Teasers also use article markup, so trust a hint only if it covers the headline or more
    # than a third of the non-boilerplate text.
    for level in (IN_ARTICLE, IN_CONTENT):
        if level in headline_hints or 3 * words_by_hint[level] > words_by_hint.total():
            return [
                BESIDE_CONTENT if FURNITURE < hint < level else hint for hint in hints
            ]
    return [min(hint, UNMARKED) for hint in hints]
