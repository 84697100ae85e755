"""Parse a web page into leaf blocks and build the features used to classify them.

A leaf block is a run of text and inline markup uninterrupted by any block-level tag.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML element categories: block-level, void, and those whose content is treated as hidden.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset("iframe noscript select svg template".split())

# Tag names, ARIA roles and class or id keywords that indicate an element's purpose.
BOILERPLATE_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toc topbar",
    "header": "banner header masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored",
    "form": "button form login newsletter search signup subscribe",
    "comment": "comment comments discussion disqus replies reply respond responses",
    "extras": "byline share sharing social tags",
}
ARTICLE_TAGS = ("article", "main")
ARTICLE_WORDS = frozenset(
    "article articlebody content entry main post prose story".split()
)

_BOILERPLATE_KIND_BY_WORD = {
    word: kind for kind, words in BOILERPLATE_KEYWORDS.items() for word in words.split()
}
_CELL_TAGS = ("td", "th")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Open elements that each start tag implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": (*_CELL_TAGS, "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(_CELL_TAGS, _CELL_TAGS) | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)
# Unterminated markup extends to the end of the page, as in a browser, so a single pass is enough.
_MARKUP = re.compile(
    r"""<(?:
        !-- (?: -?> | .*? (?:--!?>|\Z) )
        | (?:style|title) \s*+ />
        | (script|style|textarea|title)[\s/>] .*? (?:</\1[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
        | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integers with thousands of digits, and eight digits already exceed any code point.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)-\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    features: list[str]
    follows_sibling: bool
    in_article: bool
    in_furniture: bool


class _Element:
    def __init__(self, tag: str, parent: "_Element | None", attributes: dict[str, str]):
        self.tag = tag
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.in_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.in_link)
        )
        self.unseen = tag in HIDDEN_TAGS or bool(parent and parent.unseen)
        self.furniture = _BOILERPLATE_KIND_BY_WORD.get(tag)
        self.landmark = tag if tag in ARTICLE_TAGS else None
        self.chars = 0
        self.holds_headline = tag in ("h1", "main")
        self.inside: tuple[str, ...] = ()
        self.group = self
        if attributes and tag not in ("html", "body"):
            self._read(attributes)

    def _read(self, attributes: dict[str, str]) -> None:
        if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
            self.unseen = True
        for name in ("role", "itemprop", "id", "class"):
            value = (
                _MODIFIER_CLASS.sub("", attributes[name]) if name in attributes else ""
            )
            for word in map(str.lower, _NAME_WORD.findall(value)):
                self.furniture = self.furniture or _BOILERPLATE_KIND_BY_WORD.get(word)
                if word in ARTICLE_WORDS:
                    self.landmark = self.landmark or "named"


class _BlockParser:
    """Collects the text of each block, implicitly closing elements with optional end tags."""

    def __init__(self, html: str):
        self.elements = [_Element("html", None, {})]
        self.blocks: list[tuple[str, int, _Element]] = []
        self._current = self.elements[0]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._holder = 0, None

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in VOID_TAGS and not (
            tag in HIDDEN_TAGS and attributes.endswith("/")
        ):
            parsed_attributes = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            self._current = _Element(tag, self._current, parsed_attributes)
            self.elements.append(self._current)
            self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        target_open_count = self._n_open[tag] - 1
        while 0 <= target_open_count < self._n_open[tag]:
            if self._current.block is self._current:
                self._end_block()
            self._n_open[self._current.tag] -= 1
            self._current = self._current.parent

    def _add_text(self, text: str) -> None:
        element = self._current
        if element.unseen:
            return
        if "&#" in text:
            text = _DECIMAL_REFERENCE.sub(r"&#\1", text)
        self._pieces.append(unescape(text))
        if visible_text := self._pieces[-1].strip():
            self._link_chars += len(visible_text) * element.in_link
            if self._holder is None or element.depth < self._holder.depth:
                self._holder = element

    def _end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append((text, self._link_chars, self._holder))
            self._holder.chars += len(text)
        self._pieces, self._link_chars, self._holder = [], 0, None


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser(html)
    _propagate_context(parser.elements)
    landmarks = {
        element.landmark for _, _, element in parser.blocks if not element.inside
    }
    best_landmark = next(
        (name for name in (*ARTICLE_TAGS, "named") if name in landmarks), None
    )

    blocks, previous_container = [], None
    for (text, link_chars, element), position in zip(
        parser.blocks, _get_block_positions(parser)
    ):
        features = _build_block_features(
            text, link_chars, element, best_landmark, position
        )
        in_article = (
            best_landmark in ARTICLE_TAGS
            and element.landmark == best_landmark
            and position != "after"
        )
        container = _find_container(text, element)
        blocks.append(
            Block(
                text,
                features,
                container is previous_container,
                in_article,
                bool(element.inside),
            )
        )
        previous_container = container
    return blocks


def _get_block_positions(parser: _BlockParser) -> Iterator[str]:
    """Yield each block's position relative to the headline and the container with most prose."""
    prose_chars = Counter()
    headline_index = None
    headline_subtree = set()
    for index, (text, link_chars, text_element) in enumerate(parser.blocks):
        if not text_element.inside:
            prose_chars[_find_container(text, text_element)] += len(text) - link_chars
            if (
                text_element.block.tag == "h1"
                and not link_chars
                and headline_index is None
            ):
                headline_index = index
                headline_subtree = {_find_container(text, text_element)}
    densest_subtree = set(dict(prose_chars.most_common(1)))
    for element in parser.elements:
        for subtree in (headline_subtree, densest_subtree):
            if element.parent in subtree:
                subtree.add(element)
    for index, (_, _, text_element) in enumerate(parser.blocks):
        if headline_index is None:
            position = "no headline"
        else:
            position = (
                "before"
                if index < headline_index
                else "with" if text_element in headline_subtree else "after"
            )
        yield f"{position}, densest" if text_element in densest_subtree else position


def _find_container(text: str, element: _Element) -> _Element:
    """Return the element that groups a block with its sibling paragraphs."""
    return element.block.group if element.block.chars == len(text) else element.block


def _propagate_context(elements: list[_Element]) -> None:
    """Set each element's enclosing boilerplate kinds, landmark and ``group``.

    The group is the nearest ancestor that also contains other text, skipping any wrappers.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.holds_headline |= element.holds_headline
    for element in descendants:
        has_all_parent_text = element.chars == element.parent.chars
        element.group = element.parent.group if has_all_parent_text else element.parent
        # An element with the headline and most of the text is a page wrapper, as some forms are.
        has_most_text = 2 * element.chars > root.chars
        is_page_wrapper = (
            element.holds_headline and element.tag != "header" and has_most_text
        )
        element.inside = element.parent.inside
        if (
            element.furniture
            and not is_page_wrapper
            and element.furniture not in element.inside
        ):
            element.inside += (element.furniture,)
        if element.landmark != "article" and element.parent.landmark in ARTICLE_TAGS:
            element.landmark = element.parent.landmark
        element.landmark = element.landmark or element.parent.landmark
        # A headline inside an article's own header is not boilerplate.
        if element.tag == "h1" and element.landmark and element.inside == ("header",):
            element.inside = ()


def _build_block_features(
    text: str,
    link_chars: int,
    element: _Element,
    best_landmark: str | None,
    position: str,
) -> list[str]:
    block = element.block
    if element.inside:
        zone = "furniture"
    elif element.landmark == best_landmark:
        zone = best_landmark or "unmarked"
    else:
        zone = "outside"
    base_features = (
        f"tag={block.tag}",
        f"words={min((text.count(' ') + 1).bit_length(), 7)}",
        f"links={min(-(-3 * link_chars // len(text)), 3)}",
        f"sentence={text[-1] in '.!?…。'}",
        f"place={position}",
    )
    return [
        "bias",
        f"zone={zone}",
        f"parent={block.parent and block.parent.block.tag}",
        f"legal={'©' in text}",
        *(f"inside={kind}" for kind in element.inside),
        *base_features,
        *(f"{zone}:{feature}" for feature in base_features),
    ]
