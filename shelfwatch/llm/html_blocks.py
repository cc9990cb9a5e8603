"""Segment a web page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags grouped by their role in text extraction: block-level, void, not rendered as text,
# outside the main content, page layout, implicitly closed by the next sibling, and headings.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_NON_CONTENT_TAGS = frozenset("aside dialog footer menu nav".split())
_LAYOUT_TAGS = frozenset("form header".split())
_SIBLING_TAGS = frozenset("dd dt li td th".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Boilerplate keywords in class, id and role attributes: non-content keywords, layout keywords,
# and qualifiers that only describe an element's position or structure.
_NON_CONTENT_WORDS = frozenset(
    "ad advert advertisement advertising comment complementary consent contentinfo cookie dialog "
    "footer newsletter notice popup promo sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "banner breadcrumb header masthead menu nav navbar navigation related share sidebar "
    "social".split()
)
_QUALIFIERS = frozenset(
    "area article bar block body bottom box button container form global icon inline inner item "
    "left link list main media mobile page panel post primary reader right secondary section "
    "signup site slot text thread top unit user widget wrap wrapper".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"""[.!?…。！？।؟]["')»”’]?\Z""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Truncate long numeric character references: eight digits already exceed the maximum code point,
# and Python rejects integer strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Boilerplate:
    """An element whose tag, class, id or role suggests it is not part of the article.

    `parent` is the index of the enclosing boilerplate element. `foreign` is true for non-content
    elements, such as comments and ads, as opposed to pure layout elements.
    """

    parent: int
    foreign: bool
    element_id: str


@dataclass(frozen=True)
class Block:
    """A paragraph, heading, list item or table cell, as indicated by `tag`.

    `links` is the link count and `link_density` the fraction of text inside links. `furniture` is
    the index of the innermost enclosing boilerplate element, or 0 if there is none.
    """

    text: str
    tag: str
    links: int
    link_density: float
    in_article: bool
    furniture: int

    @property
    def heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADING_TAGS


class Page(NamedTuple):
    """A page's blocks and boilerplate elements in document order; `furniture[0]` is the page root."""

    blocks: list[Block]
    furniture: list[Boilerplate]


class _Element(NamedTuple):
    """An open element and the state that applies to its text. Links are numbered from 1."""

    tag: str = ""
    block: str = ""
    unseen: bool = False
    link: int = 0
    in_article: bool = False
    in_masthead: bool = False
    furniture: int = 0


def ends_sentence(text: str) -> bool:
    """Return whether `text` ends with sentence-ending punctuation."""
    return bool(_SENTENCE_END.search(text.rstrip()[-2:]))


@lru_cache(maxsize=4096)
def _extract_boilerplate_words(name: str) -> frozenset[str]:
    """Return the non-qualifier words in `name` if all are boilerplate keywords, else an empty set."""
    words = {
        word.lower().removesuffix("s") for word in _NAME_WORD.findall(name)
    } - _QUALIFIERS
    return frozenset(() if words - _NON_CONTENT_WORDS - _LAYOUT_WORDS else words)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([], [Boilerplate(0, False, "")])
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._link_numbers = count(1)
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._open[-1].unseen:
            if self._after_break:
                self.end_block()
            self._parts.append((" ", self._open[-1]))
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS:
            if not self._open[-1].unseen:
                self.end_block()
            if self._open[-1].block == "p":
                self.handle_endtag("p")
            if tag in _SIBLING_TAGS and self._open[-1].block in _SIBLING_TAGS:
                self.handle_endtag(self._open[-1].block)
        if tag not in _VOID_TAGS:
            self._open.append(self._opened(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        parts, self._parts = self._parts, []
        if not (
            boilerplate_indices := [
                element.furniture for data, element in parts if data.strip()
            ]
        ):
            return
        boilerplate_idx = min(boilerplate_indices)
        current = self._open[-1]
        if boilerplate_indices[-1] != boilerplate_idx:
            parts = _strip_trailing_boilerplate(parts, boilerplate_idx)
        words = "".join(data for data, _ in parts).split()
        text = " ".join(words)
        if (
            current.in_masthead
            and current.block not in _HEADING_TAGS
            and not ends_sentence(text)
        ):
            return
        link_parts = [(element.link, data) for data, element in parts if element.link]
        link_density = sum(len("".join(data.split())) for _, data in link_parts) / (
            len(text) - len(words) + 1
        )
        block = Block(
            text,
            current.block,
            len(dict(link_parts)),
            link_density,
            current.in_article,
            boilerplate_idx,
        )
        self.page.blocks.append(block)

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article_header = tag == "header" and parent.in_article
        if is_main:
            boilerplate_idx = 0
        elif is_article_header or tag in _HEADING_TAGS or tag in ("html", "body"):
            boilerplate_idx = parent.furniture
        else:
            boilerplate_idx = self._furniture(tag, attributes, parent.furniture)
        hidden = "hidden" in attributes or _NOT_DISPLAYED.search(
            attributes.get("style") or ""
        )
        return _Element(
            tag=tag,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            unseen=parent.unseen or bool(hidden) or tag in _HIDDEN_TAGS,
            link=(
                next(self._link_numbers)
                if tag == "a" and "href" in attributes
                else parent.link
            ),
            in_article=parent.in_article or is_main or tag == "article",
            in_masthead=parent.in_masthead or is_article_header,
            furniture=boilerplate_idx,
        )

    def _furniture(
        self, tag: str, attributes: dict[str, str | None], parent_idx: int
    ) -> int:
        """Register a likely boilerplate element and return its index; else return `parent_idx`."""
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        keywords = set().union(*map(_extract_boilerplate_words, names.split()))
        if not (keywords or tag in _NON_CONTENT_TAGS or tag in _LAYOUT_TAGS):
            return parent_idx
        is_non_content = tag in _NON_CONTENT_TAGS or not keywords.isdisjoint(
            _NON_CONTENT_WORDS
        )
        self.page.furniture.append(
            Boilerplate(parent_idx, is_non_content, attributes.get("id") or "")
        )
        return len(self.page.furniture) - 1


def _strip_trailing_boilerplate(
    parts: list[tuple[str, _Element]], boilerplate_idx: int
) -> list[tuple[str, _Element]]:
    """Drop inline boilerplate (e.g. a share link) after the last sentence, but not within one."""
    content_mask = [
        element.furniture == boilerplate_idx and bool(data.strip())
        for data, element in parts
    ]
    end = len(content_mask) - content_mask[::-1].index(True)
    text, trailing_text = (
        "".join(data for data, _ in segment) for segment in (parts[:end], parts[end:])
    )
    return (
        parts[:end]
        if ends_sentence(text) and not ends_sentence(trailing_text)
        else parts
    )


def parse_page(html: str) -> Page:
    """Parse visible blocks in order, decoding character references and collapsing whitespace.

    One `<br>` becomes a space and two in a row end a block. Unclosed elements close with their
    parent. In an article's header, headings and sentences are kept; bylines and dates are dropped.
    """
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.page
