"""Split a web page into text blocks annotated with metadata from its markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, ARIA roles and class name tokens that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads banner consent foot gdpr masthead modal nav notice pager pagination popup promo "
    "related replies reply respond responses share sharing signup social subscribe toolbar topbar "
    "widget".split()
)
# These also match as substrings, as in "cookiebar" or "mainmenu".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comentario|comment(?!ar[iy])|cookie|footer|kommentare|menu|navbar|"
    "navigation|newsletter|sidebar|sidenav|sponsor|topnav|werbung"
)
# Class names with these prefixes describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``chars``, ``holds_title`` and ``holds_main`` cover its entire subtree."""

    tag: str
    parent: Element | None = None
    is_unread: bool = False
    is_link: bool = False
    is_chrome: bool = False
    is_inline_chrome: bool = False
    article: Element | None = None
    main: Element | None = None
    chars: int = 0
    holds_title: bool = False
    holds_main: bool = False


@dataclass(frozen=True, slots=True)
class TextBlock:
    """Contiguous text between block boundaries, with its nearest enclosing block element."""

    text: str
    link_density: float
    element: Element

    @property
    def plain_chars(self) -> float:
        return len(self.text) * (1 - self.link_density)

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS


def parse_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order. Accepts arbitrarily malformed HTML."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._elements = [Element("")]
        self._open = self._elements.copy()
        self._open_blocks = self._elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[TextBlock] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._has_own_text = False
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._follows_break:
            self._parts.append(" ")
            self._follows_break = True
        elif tag == "br":
            self._end_block()
        elif (
            tag in _BLOCK_TAGS
            and self._open[-1].is_unread == self._open_blocks[-1].is_unread
        ):
            self._end_block()
            if self._open_blocks[-1].tag == "p":
                self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            element = _build_element(
                tag, {key: value or "" for key, value in attrs}, self._open[-1]
            )
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                if not element.is_unread:
                    self._end_block()
                self._open_blocks.pop()
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._parts.append(data)
            self._follows_break &= data.isspace()
            self._has_own_text |= not (data.isspace() or element.is_inline_chrome)
            if element.is_link:
                self._link_chars += len(" ".join(data.split()))

    def finish(self) -> list[TextBlock]:
        """Finalize boilerplate flags, exempting content wrappers of any name, and return the blocks."""
        self._end_block()
        root, *elements = self._elements
        titles = [element for element in elements if element.tag == "h1"]
        if len(titles) == 1 and titles[0].article:
            titles[0].article.holds_main = True
        for element in reversed(elements):
            element.parent.chars += element.chars
            element.parent.holds_title |= element.holds_title
            element.parent.holds_main |= element.holds_main
        for element in elements:
            is_boilerplate = element.is_chrome and not _is_content_wrapper(
                element, root
            )
            element.is_chrome = element.parent.is_chrome or is_boilerplate
        return self._blocks

    def _end_block(self) -> None:
        """Flush the current block. Inline boilerplate is kept only if the block has other text."""
        if self._has_own_text and (text := " ".join("".join(self._parts).split())):
            element = self._open_blocks[-1]
            element.chars += len(text)
            self._blocks.append(TextBlock(text, self._link_chars / len(text), element))
        self._parts, self._link_chars = [], 0
        self._has_own_text = self._follows_break = False


def _build_element(tag: str, attrs: Mapping[str, str], parent: Element) -> Element:
    role = attrs.get("role")
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    element = Element(
        tag, parent, holds_title=tag == "h1", holds_main="main" in (tag, role)
    )
    element.is_unread = parent.is_unread or tag in _SKIPPED_TAGS or is_hidden
    element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
    element.article = parent.article or (element if "article" in (tag, role) else None)
    element.main = parent.main or (element if element.holds_main else None)
    if tag not in ("html", "body"):
        tokens = _extract_name_tokens(attrs) if attrs else set()
        element.is_chrome = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or any(
                token in _BOILERPLATE_NAMES or _BOILERPLATE_STEM_PATTERN.search(token)
                for token in tokens
            )
            or ("header" in (tag, *tokens) and not (element.article or element.main))
        )
    element.is_inline_chrome = tag not in _BLOCK_TAGS and (
        element.is_chrome or parent.is_inline_chrome
    )
    return element


def _is_content_wrapper(element: Element, root: Element) -> bool:
    """Return whether an element that looks like boilerplate actually wraps the main content."""
    if element.holds_main:
        return True
    if element.holds_title and element.tag != "header":
        return element.chars > 0.5 * root.chars
    return element.tag == "form" and element.chars > 0.9 * root.chars


def _extract_name_tokens(attrs: Mapping[str, str]) -> set[str]:
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(filtered_names)}
