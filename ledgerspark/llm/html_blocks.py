"""Parse HTML into visible text blocks and classify each block by its markup."""

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block roles inferred from markup: boilerplate, unclassified, or declared main content.
FURNITURE, UNDECLARED, DECLARED = range(3)

# Tags grouped by how they render: inline, void, non-text, or outside the main content.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_HEADING_TAGS = {"h1", "h2", "h3"}
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that indicate main content. A header in such an element is an article header, not a site header.
_CONTENT_KEYWORDS = set("article entry post story".split())
# Ignore state or topic classes (has-sidebar, tag-social) and generated ones (c7ad21), which do not indicate a role.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*|(?<![^\W_])[A-Za-z]*+[0-9]++[A-Za-z][^\W_]*"
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate decimal references to stay within Python's int conversion limit. Eight digits already exceed any code point.
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block. ``slot`` hashes the tags and classes on its DOM path to identify its place in the site template."""

    text: str
    slot: int
    role: int


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with character references decoded and whitespace collapsed.

    Accepts any string, including malformed HTML.
    """
    parser = _BlockParser()
    parser.feed(
        _DECIMAL_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    _mark_boilerplate(parser.elements)
    main_elements = _find_main_elements(parser.blocks)
    fallback_elements = (
        set()
        if main_elements
        else _find_content_around_title(parser.elements, parser.blocks)
    )

    def classify_block(element: _Element, is_link_dense: bool) -> int:
        if element.is_furniture or (
            is_link_dense and element.article not in main_elements
        ):
            return FURNITURE
        if main_elements:
            is_title = element.tag == "h1" and element.main
            return (
                DECLARED
                if is_title or {element.article, element.main} & main_elements
                else FURNITURE
            )
        return UNDECLARED if element in fallback_elements else FURNITURE

    return [
        Block(text, element.slot, classify_block(element, is_link_dense))
        for text, element, is_link_dense in parser.blocks
    ]


@dataclass(eq=False)
class _Element:
    """A block-level element. ``article`` and ``main`` are the closest elements of each kind, including itself."""

    tag: str
    parent: "_Element | None" = None
    slot: int = 0
    names: frozenset[str] = frozenset()
    article: "_Element | None" = None
    main: "_Element | None" = None
    chars: int = 0
    has_title: bool = False
    has_main: bool = False
    is_furniture: bool = False


# A block's text, its element, and whether it has high link density.
_RawBlock = tuple[str, _Element, bool]


class _OpenTag(NamedTuple):
    """An open tag and the block-level element that contains its text."""

    tag: str
    block: _Element
    is_hidden: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[_RawBlock] = []
        self._stack = [_OpenTag("", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        if is_block:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag("a")
        _, block, is_hidden = self._stack[-1]
        if is_block and not is_hidden:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or (
                bool(attributes)
                and tag not in ("html", "body")
                and _is_hidden(attributes)
            )
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(
                tag,
                self._add_element(tag, attributes, block) if is_block else block,
                is_hidden,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag].pop()
        innermost = self._stack[-1]
        # As in a browser, a misnested inline end tag does not close block elements opened inside it.
        if (
            tag in _INLINE_TAGS
            and self._stack[depth].block is not innermost.block
            and not innermost.is_hidden
        ):
            return
        if tag not in _INLINE_TAGS and not self._stack[depth].is_hidden:
            self._end_block()
        while len(self._stack) > depth:
            depths = self._depths[self._stack.pop().tag]
            if depths and depths[-1] == len(self._stack):
                depths.pop()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing. A truncated trailing tag or comment is dropped rather than emitted as text."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()
        # If the page has a single heading, treat it as the title regardless of level.
        headings = {
            element for _, element, _ in self.blocks if element.tag in _HEADING_TAGS
        }
        if len(headings) == 1:
            headings.pop().has_title = True

    def _end_implied(self, tag: str) -> None:
        if self._stack[-1].block.tag == "p" and not any(
            map(self._depths.get, _NON_CONTENT_TAGS)
        ):
            self.handle_endtag("p")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block.tag, ()):
            self.handle_endtag(self._stack[-1].block.tag)
        if tag == "body":
            self.handle_endtag("head")

    def _add_element(
        self, tag: str, attributes: dict[str, str], parent: _Element
    ) -> _Element:
        name_tokens = (
            _extract_name_tokens(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        # Strip numeric suffixes (e.g. post-17), which vary between pages for the same template slot.
        classes = (
            re.sub(r"[-_][0-9]+\b", "", attributes["class"])
            if "class" in attributes and tag != "body"
            else ""
        )
        slot = (
            zlib.crc32(
                " ".join([tag, classes, *sorted(name_tokens)]).encode(), parent.slot
            )
            >> 1
        )
        element = _Element(tag, parent, slot, name_tokens, parent.article, parent.main)
        if (
            tag == "main"
            or attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        ):
            element.main, element.has_main = element, True
        if tag == "article":
            element.article = element
        self.elements.append(element)
        return element

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._stack[-1].block
                element.chars += len(text)
                element.has_title = element.tag == "h1"
                self.blocks.append(
                    (
                        text,
                        element,
                        self._link_chars > 0.7 * len(text) and not element.has_title,
                    )
                )
            self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or has_hidden_style
    )


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    filtered_names = _IGNORED_NAME_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(filtered_names)))


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate elements and their descendants. Parents must precede their children in ``elements``."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
    for element in descendants:
        parent = element.parent
        is_header = element.tag == "header" or "header" in element.names
        is_likely_boilerplate = (
            element.tag == "form"
            or not element.names.isdisjoint(_BOILERPLATE_KEYWORDS)
            or (
                is_header
                and not (
                    parent.article
                    or parent.main
                    or (element.names | parent.names) & _CONTENT_KEYWORDS
                )
            )
            # By HTML convention, a nested article is a user comment.
            or (
                element.tag == "article"
                and parent.article is not None
                and not element.has_title
            )
        )
        is_content_wrapper = element.has_main or (
            element.has_title and not is_header and 2 * element.chars > root.chars
        )
        element.is_furniture = parent.is_furniture or (
            (element.tag in _BOILERPLATE_TAGS and not element.has_main)
            or (is_likely_boilerplate and not is_content_wrapper)
        )


def _find_main_elements(blocks: list[_RawBlock]) -> set[_Element]:
    """Return the elements that the markup declares as main content.

    Prefers articles with a title, then all articles if they hold over a quarter of the content, then ``main``.
    """
    content = [
        (len(text), element) for text, element, _ in blocks if not element.is_furniture
    ]
    articles = {element.article for _, element in content} - {None}
    if titled_articles := {article for article in articles if article.has_title}:
        return titled_articles
    if 4 * sum(chars for chars, element in content if element.article) > sum(
        chars for chars, _ in content
    ):
        return articles
    return {element.main for _, element in content} - {None}


def _find_content_around_title(
    elements: list[_Element], blocks: list[_RawBlock]
) -> set[_Element]:
    """Return the subtree of the innermost container with a title and most of the body text, or else the whole page."""
    body_chars: Counter[_Element] = Counter()
    for text, element, is_link_dense in blocks:
        body_chars[element] += (
            0
            if is_link_dense or element.is_furniture or element.tag in _HEADING_TAGS
            else len(text)
        )
    root, *descendants = elements
    for element in reversed(descendants):
        body_chars[element.parent] += body_chars[element]
    # Skip containers that share a slot or have sibling paragraphs: they are partial, e.g. an article's first section.
    slot_counts = Counter(
        element.slot for element in descendants if body_chars[element]
    )
    paragraph_parents = {
        element.parent
        for element in descendants
        if element.tag == "p" and body_chars[element]
    }
    candidates = (
        node
        for node in descendants
        if slot_counts[node.slot] == 1 and node.parent not in paragraph_parents
    )
    containers = [
        node
        for node in candidates
        if node.has_title and 2 * body_chars[node] > body_chars[root]
    ]
    subtree = {containers[-1] if containers else root}
    for element in descendants:
        if element.parent in subtree:
            subtree.add(element)
    return subtree
