"""Extract lines of text from HTML with a streaming parser, without building a DOM tree."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "article body center div main section table td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr li ol p pre summary th tr ul".split()
)
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# The open elements that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comentarios comment commentaires commentlist comments complementary "
    "consent contentinfo cookie cookiebar cookies copyright dialog disqus foot footer gdpr header "
    "kommentare masthead menu menubar modal nav navbar navigation newsletter notice pagination "
    "popup promo publicidad publicite related replies respond share sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar werbung".split()
)
# Attributes that ad scripts use to locate ad slots.
ADVERT_ATTRIBUTES = {"data-ad-client", "data-ad-slot", "data-ad-unit"}
# Boilerplate tags and keywords that some sites also use to wrap the whole page.
WRAPPER_KEYWORDS = {"form", "sidebar"}
# Tags and keywords that occasionally enclose a page, e.g. via "sticky-header" or a missing end tag.
PAGE_LAYOUT_KEYWORDS = set(
    "ad ads footer form header menu nav navbar navigation topbar".split()
)
# Keywords indicating that a class, such as "has-sidebar", describes the element's context or topic.
QUALIFIER_KEYWORDS = set(
    "category closed enabled free has layout no open tag with without".split()
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Subheadings that start a comments section, in English, German, Spanish and French.
_COMMENTS_HEADING = re.compile(
    r"((\d+|reader|readers'|user) )?(comments|kommentare|comentarios|commentaires)( \(\d+\))?:?"
    r"|\d+ (comment|reply|replies|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)
# Ad labels, in the same languages.
_ADVERT_LABEL = re.compile(
    r"(advertisement|sponsored|anzeige|publicidad|publicité):?", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Python raises when parsing integers with thousands of digits. None is a valid code point anyway.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Region:
    """A container element. ``parent`` is its enclosing container."""

    parent: "Region | None" = None
    tag: str = "body"
    classes: str = ""


class Line(NamedTuple):
    """The text between two block boundaries, with the number of tags since the previous line.

    ``block`` is the enclosing block tag. ``in_furniture`` flags boilerplate, and ``in_header`` is
    set if headers are the only boilerplate enclosing the line. ``frame`` is the index of the
    outermost boilerplate element, if all of its markers are in ``PAGE_LAYOUT_KEYWORDS``.
    """

    text: str
    tags: int
    plain_chars: int
    block: str
    region: Region
    in_furniture: bool
    in_header: bool
    in_article: bool
    frame: int | None


class _Element(NamedTuple):
    """An open element and its inheritable state. ``block`` is its innermost block's stack depth."""

    tag: str
    block: int
    region: Region
    in_furniture: bool = False
    in_header: bool = False
    in_article: bool = False
    in_link: bool = False
    unseen: bool = False
    may_wrap_page: bool = True
    frame: int | None = None
    lines_before: int = 0


def parse_lines(html: str, wrapper_indices: Container[int] = ()) -> list[Line]:
    """Return the page's visible lines in order, parsing malformed markup on a best-effort basis.

    Boilerplate tags and keywords are ignored on the elements listed in ``wrapper_indices``.
    """
    parser = _LineParser(wrapper_indices)
    parser.feed(_OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines


def _extract_name_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Extract class, id, role and label tokens. Skip heading ids, which only repeat the text."""
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attributes.get(key) or "" for key in keys)
    word_sets = (
        {word.lower() for word in _NAME_WORDS.findall(name)} for name in names.split()
    )
    return _extract_labels(attributes).union(
        *(words for words in word_sets if not words & QUALIFIER_KEYWORDS)
    )


def _extract_labels(attributes: dict[str, str | None]) -> set[str]:
    """Extract labels from ARIA, microdata and ad attributes. Labels are not split into words."""
    values = filter(None, map(attributes.get, ("aria-label", "itemprop", "itemtype")))
    labels = {value.rpartition("/")[2].lower() for value in values}
    return labels if ADVERT_ATTRIBUTES.isdisjoint(attributes) else labels | {"ad"}


class _LineParser(HTMLParser):
    def __init__(self, wrapper_indices: Container[int]):
        super().__init__()
        self.lines: list[Line] = []
        self._frames = wrapper_indices
        self._numbers = count()
        self._stack = [_Element("", 0, Region())]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._plain_chars = 0
        self._last_paragraph_region: Region | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].unseen:
            self._end_line()
        if tag in BLOCK_TAGS and tag != "br":
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[self._stack[-1].block].tag == implied_tag:
                    self._close(implied_tag)
        self._tags += 1
        if tag == "h1":
            self._clear_wrappers()
        if tag not in VOID_TAGS:
            self._stack.append(self._element(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._stack[self._stack[-1].block].unseen:
            self._end_line()
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        is_inline_boilerplate = (
            element.in_furniture > self._stack[element.block].in_furniture
        )
        if not element.unseen and not is_inline_boilerplate:
            self._pieces.append(data)
            self._plain_chars += 0 if element.in_link else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, like browsers. The base method raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop unterminated markup, like browsers. Reparsing it would take quadratic time."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_line()

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._stack[-1]
        index = next(self._numbers)
        is_main = tag == "main" or attributes.get("role") == "main"
        name_tokens = (
            _extract_name_tokens(tag, attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        markers = (
            set()
            if index in self._frames
            else (name_tokens & BOILERPLATE_KEYWORDS) | ({tag} & BOILERPLATE_TAGS)
        )
        if parent.in_article:
            markers.discard("header")
        # Per the HTML standard, nested articles are comments on the outer one or related content.
        follows_text = parent.region is self._last_paragraph_region
        is_nested = tag == "article" == parent.region.tag and follows_text
        if is_nested:
            markers.add("related")
        in_boilerplate = (parent.in_furniture or bool(markers)) and not is_main
        only_headers = markers <= {"header"} and parent.in_header >= parent.in_furniture
        may_wrap_page = markers <= WRAPPER_KEYWORDS or (
            tag == "article" and not is_nested
        )
        wrapper_index = (
            index if in_boilerplate and markers <= PAGE_LAYOUT_KEYWORDS else None
        )
        region = Region(parent.region, tag, attributes.get("class") or "")
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        # Everything inside an article element is one region, regardless of nested containers.
        opens_region = tag in CONTAINER_TAGS and not self._open["article"]
        return _Element(
            tag,
            block=len(self._stack) if tag in BLOCK_TAGS else parent.block,
            region=region if opens_region else parent.region,
            in_furniture=in_boilerplate,
            in_header=in_boilerplate and only_headers,
            in_article=parent.in_article or is_main or tag == "article",
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unseen=parent.unseen or tag in INVISIBLE_TAGS or bool(is_hidden),
            may_wrap_page=parent.may_wrap_page and may_wrap_page,
            frame=parent.frame if parent.in_furniture else wrapper_index,
            lines_before=len(self.lines),
        )

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on potential page wrappers that contain the page title."""
        depth = len(self._stack) - 1
        while self._stack[depth].in_furniture and self._stack[depth].may_wrap_page:
            self._stack[depth] = self._stack[depth]._replace(in_furniture=False)
            depth -= 1

    def _make_furniture(self, depth: int) -> None:
        """Mark the rest of the open element at ``depth`` as boilerplate."""
        self._stack[depth:] = [
            element._replace(in_furniture=True, in_header=False)
            for element in self._stack[depth:]
        ]

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _labels_an_advert(self, text: str, block: _Element) -> bool:
        """Return whether ``text`` is an ad label that starts a block after some body text."""
        starts_block = block.tag in ("div", "p") and block.lines_before == len(
            self.lines
        )
        follows_text = self._last_paragraph_region is not None
        return starts_block and follows_text and bool(_ADVERT_LABEL.fullmatch(text))

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            depth = self._stack[-1].block
            if self._stack[depth].tag in HEADING_TAGS - {
                "h1"
            } and _COMMENTS_HEADING.fullmatch(text):
                # A comment count directly below the title is a byline, so the article follows it.
                is_byline = (
                    text[0].isdigit() and self.lines and self.lines[-1].block == "h1"
                )
                self._make_furniture(depth if is_byline else depth - 1)
            elif self._labels_an_advert(text, self._stack[depth]):
                self._make_furniture(depth)
            block = self._stack[depth]
            context = (
                block.region,
                block.in_furniture,
                block.in_header,
                block.in_article,
                block.frame,
            )
            self.lines.append(
                Line(text, self._tags, self._plain_chars, block.tag, *context)
            )
            if block.tag == "p" and not block.in_furniture:
                self._last_paragraph_region = block.region
            self._tags = 0
        self._pieces, self._plain_chars = [], 0
