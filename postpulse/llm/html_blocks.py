"""Parse a web page into text blocks and scored candidate containers."""

import re
from collections import defaultdict
from dataclasses import dataclass

from postpulse.llm.html_tokens import END, START, tokenize_html

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article center div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    BOILERPLATE_TAGS
    | CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre summary table tbody "
        "tfoot th thead tr ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, ads, forms and comments.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar""".split()
)
# Words in a class, id or role that mark the main content.
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Fraction of a container's score that propagates to its parent.
SCORE_PROPAGATION_FACTOR = 0.75
# Score multipliers for an <article>, a container with a content-like name, and a container with an <h1>.
ARTICLE_BONUS = 2.0
CONTENT_BONUS = 1.25
TITLE_BONUS = 1.5
# A wrapper flagged as boilerplate is kept if it contains an <h1> and reaches this score.
ARTICLE_SCORE = 300
# Maximum number of segments in a path, counting the container and its nearest ancestors.
MAX_PATH_DEPTH = 8

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAME = re.compile("(?:has|with|no|is|tag|category)[-_]", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class _Element:
    """An open element. `first_block` and `first_container` count the blocks and containers that precede it."""

    tag: str
    first_block: int = 0
    first_container: int = 0
    path: tuple[str, ...] = ()
    is_embedded: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    is_header: bool = False
    in_header: bool = False
    bonus: float = 1.0
    score: float = 0.0
    has_title: bool = False
    has_main: bool = False


class _PageParser:
    """Single-pass HTML parser that runs in linear time, even with deeply nested or unclosed tags."""

    def __init__(self):
        self.blocks: list[tuple[str, bool]] = []
        self.containers: list[tuple[float, str, int, int]] = []
        self._open = [_Element("page")]
        self._open_blocks = [0]
        self._depths = defaultdict(list)
        self._pieces, self._linked = [], 0

    def read(self, page: str) -> None:
        for token_type, content, attributes in tokenize_html(page):
            if token_type == START:
                self._start(content, attributes)
            elif token_type == END:
                self._end(content)
            else:
                self._text(content)
        self._close_from(1)
        self._end_block()
        self._offer(self._open[0])

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            return
        # Block tags inside an embedded element, such as <button> or <svg>, do not split the enclosing paragraph.
        is_block = tag in BLOCK_TAGS and not self._open[-1].is_embedded
        if is_block:
            self._end_block()
            while (
                open_tag := self._open[self._open_blocks[-1]].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._open_blocks[-1])
        if tag == "br":
            self._text(" ")
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            if is_block:
                self._open_blocks.append(len(self._open))
            self._open.append(self._element(tag, attributes))

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].is_embedded:
            self._end_block()
        depths = self._depths[tag]
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._open_blocks[-1]):
            self._close_from(depths[-1])

    def _text(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._depths["a"] else 0

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        element = _Element(tag, len(self.blocks), len(self.containers), parent.path)
        classes, words, is_hidden = [], set(), False
        if attributes:
            classes = [
                name
                for name in attributes.get("class", "").split()
                if not _STATE_NAME.match(name)
            ]
            # Ignore a heading's id, which repeats its text and does not indicate its role.
            names = [
                *classes,
                attributes.get("role", ""),
                "" if tag in HEADING_TAGS else attributes.get("id", ""),
            ]
            words = {word.lower() for word in _NAME_WORD.findall(" ".join(names))}
            is_hidden = "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
        in_code = self._depths["pre"] or self._depths["code"]
        element.is_header = tag == "header" or "header" in words
        element.in_header = parent.in_header or parent.is_header
        # A nested header is kept or dropped together with the enclosing header.
        if not (element.is_header and element.in_header):
            element.is_furniture = tag in BOILERPLATE_TAGS or not (
                in_code or words.isdisjoint(BOILERPLATE_WORDS)
            )
        is_inline_boilerplate = element.is_furniture and tag not in BLOCK_TAGS
        element.is_embedded = parent.is_embedded or tag in EMBEDDED_TAGS
        element.is_unseen = (
            parent.is_unseen
            or element.is_embedded
            or is_hidden
            or is_inline_boilerplate
        )
        if tag in CONTAINER_TAGS:
            normalized_classes = sorted(
                {re.sub("[0-9]+", "*", name.lower()) for name in classes}
            )
            element.path = (*parent.path, ".".join([tag, *normalized_classes]))[
                -MAX_PATH_DEPTH:
            ]
            if tag == "article":
                element.bonus = ARTICLE_BONUS
            elif tag == "main" or not words.isdisjoint(CONTENT_WORDS):
                element.bonus = CONTENT_BONUS
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block_element = self._open[self._open_blocks[-1]]
            self.blocks.append((text, block_element.tag in HEADING_TAGS))
            block_element.score += len(text) - 2 * min(self._linked, len(text))
        self._pieces, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            self._depths[element.tag].pop()
            if len(self._open) - 1 == self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
                self._settle(element, self._open[self._open_blocks[-1]])
            self._open.pop()

    def _settle(self, element: _Element, parent: _Element) -> None:
        """Drop a closed block element if it is boilerplate; otherwise propagate its score to its parent."""
        element.has_title |= element.tag == "h1"
        element.has_main |= element.tag == "main" or (
            element.tag == "article" and element.has_title
        )
        wraps_article = element.has_main or (
            element.has_title and element.score >= ARTICLE_SCORE
        )
        if element.is_furniture and not wraps_article:
            # Unlike the page header, an article header contains the article's title, so keep its headings.
            is_article_header = element.is_header and bool(
                self._depths["article"] or self._depths["main"]
            )
            child_blocks = self.blocks[element.first_block :]
            self.blocks[element.first_block :] = [
                block for block in child_blocks if is_article_header and block[1]
            ]
            del self.containers[element.first_container :]
            parent.has_title |= is_article_header and element.has_title
        elif not element.is_unseen:
            if element.tag in CONTAINER_TAGS:
                self._offer(element)
            parent.score += element.score * (
                SCORE_PROPAGATION_FACTOR if element.tag in CONTAINER_TAGS else 1
            )
            parent.has_title |= element.has_title
            parent.has_main |= element.has_main

    def _offer(self, element: _Element) -> None:
        score = (
            max(element.score, 0)
            * element.bonus
            * (TITLE_BONUS if element.has_title else 1)
        )
        self.containers.append(
            (score, "/".join(element.path), element.first_block, len(self.blocks))
        )


def read_page(html: str) -> tuple[list[str], list[tuple[float, str, int, int]]]:
    """Return a page's non-boilerplate text blocks and `(score, path, first block, end block)` for each container.

    The score is the number of non-link characters minus link characters, with more deeply nested text weighted less.
    The path consists of tags and sorted classes. It omits numbers, ids and positions so that it is stable across a
    site's pages. The last container is the page itself, which has an empty path.
    """
    parser = _PageParser()
    parser.read(html)
    return [text for text, _ in parser.blocks], parser.containers
