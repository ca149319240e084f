"""Parse a web page into a tree of hashed elements and extract its main text.

The parser accepts any input, runs in linear time and does not use recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Container
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

import xxhash


def _names(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tags by category.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names("script style title textarea iframe noembed noframes noscript")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _names("p li dt dd td th pre blockquote figcaption")
_BLOCK_TAGS = _PROSE_TAGS | _names(
    "html body main article section div header footer nav aside address center details summary "
    "dialog fieldset figure form hgroup hr menu ul ol dl table caption thead tbody tfoot tr"
)
# Open elements that a start tag implicitly closes, innermost first. Any block also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and ARIA roles that mark an element as boilerplate.
_BOILERPLATE_TAGS = _names(
    "nav menu header footer aside form button select label dialog template svg canvas object "
    "audio video"
)
_BOILERPLATE_ROLES = _names(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert"
)
# Class and id keywords for non-article content, page boilerplate and generic layout containers.
_NON_CONTENT_KEYWORDS = _names(
    "ad ads advert adverts advertisement sponsor sponsored promo comment comments replies notice "
    "cookie cookies consent popup modal newsletter subscribe"
)
_BOILERPLATE_KEYWORDS = _NON_CONTENT_KEYWORDS | _names(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar "
    "footer sidebar aside widget related share sharing social banner"
)
_LAYOUT_KEYWORDS = _names(
    "area bar block box container item items links list panel section slot unit wrap wrapper "
    "top bottom left right main site page article articles entry post posts reader user"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?:[!?]|/(?![a-z]))[^>]*+>?
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects integers with thousands of digits; eight digits already exceed every code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Minimum fraction of a page's retained text that an article must contain, with and without a tag
# or headline that identifies it.
_MARKED_SHARE, _UNMARKED_SHARE = 0.2, 0.5
# A paragraph is prose, rather than a byline or date, if it is this long or ends like a sentence.
_MIN_PROSE_CHARS = 60


@dataclass
class Element:
    """An HTML element. Its subtree is ``elements[index:end]``, and counts cover the whole subtree.

    ``block`` is the index of the nearest enclosing block element, which may be the element itself.
    ``is_suspect`` is set if a class or id contains a boilerplate keyword, and ``is_named`` if that
    class or id also consists solely of boilerplate and layout keywords.
    """

    tag: str
    index: int
    parent: int
    is_chrome: bool = False
    is_named: bool = False
    is_suspect: bool = False
    is_sentence: bool = False
    is_header: bool = False
    in_article: bool = False
    in_link: bool = False
    block: int = 0
    classes: str = ""
    end: int = 0
    digest: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    has_headline: bool = False
    has_main: bool = False
    parts: list[str] = field(default_factory=list)


class _TextRun(NamedTuple):
    block: int
    element: int
    text: str


class Page:
    """A parsed page. Missing end tags are inferred, and unmatched end tags are ignored."""

    def __init__(self, html: str):
        self.elements = [Element("html", index=0, parent=0)]
        self._runs: list[_TextRun] = []
        self._open = [self.elements[0]]
        self._n_open = Counter()
        self._block = 0

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            self._block += tag in _BLOCK_TAGS or tag == "br"
            if markup["slash"]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not markup["rest"].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag:
                self._start(tag, markup["rest"])
        self._add_text(html[position:])
        while self._open:
            self._close_innermost()
        self._longest = self._longest_paragraph()

    def subtree_digests(self) -> set[int]:
        """Return a hash of the tags and text, ignoring attributes, of each non-empty block."""
        return {
            e.digest for e in self.elements[1:] if e.n_chars and e.tag in _BLOCK_TAGS
        }

    def main_text(
        self, recurring: Collection[int] = (), pervasive: Collection[int] = ()
    ) -> str:
        """Return the article text, one block per line, without boilerplate or template subtrees.

        A ``recurring`` subtree is kept if it appears within the page's own prose. A ``pervasive``
        subtree is removed even there, unless it is the article itself, repeated across revisions.
        """
        article_digests = self._revised_story(recurring)
        retained = self._surviving(
            set(recurring) - article_digests, set(pervasive) - article_digests
        )
        root = self._main_element(retained)
        runs = (
            r
            for r in self._runs
            if root.index <= r.element < root.end and retained[r.element]
        )
        blocks = (
            "".join(r.text for r in group)
            for _, group in groupby(runs, lambda r: r.block)
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.elements[self._open[-1].block].tag == tag_to_close:
                    self._end(tag_to_close)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        parent = self._open[-1]
        element = Element(
            tag,
            len(self.elements),
            parent.index,
            is_chrome=tag in _BOILERPLATE_TAGS,
            is_header=tag == "header",
            in_article=parent.in_article or parent.tag == "article",
            in_link=parent.in_link or tag == "a",
            block=len(self.elements) if tag in _BLOCK_TAGS else parent.block,
            n_links=int(tag == "a"),
            has_headline=tag == "h1",
            has_main=tag == "main",
        )
        if raw_attrs:
            _read_attributes(element, raw_attrs)
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            self._close_innermost()

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            element, text = self._open[-1], unescape(
                _LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text)
            )
            self._runs.append(_TextRun(self._block, element.index, text))
            if normalized := " ".join(text.split()):
                element.parts.append(normalized)
                element.n_chars += len(normalized)
                element.n_link_chars += len(normalized) * element.in_link

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        self._block += element.tag in _BLOCK_TAGS
        content = "\0".join([element.tag, *element.parts])
        element.digest = xxhash.xxh3_64_intdigest(content.encode(errors="replace")) >> 1
        element.is_sentence = element.tag == "p" and (
            element.n_chars >= _MIN_PROSE_CHARS or content.endswith((".", "!", "?"))
        )
        element.end, element.parts = len(self.elements), []
        element.has_main |= element.tag == "article" and element.has_headline
        if self._open and element.n_chars:
            parent = self._open[-1]
            parent.parts.append(str(element.digest))
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links
            parent.has_headline |= element.has_headline
            parent.has_main |= element.has_main

    def _longest_paragraph(self) -> Element | None:
        """Return the longest prose block not marked as boilerplate by a tag, role, class or id."""
        in_boilerplate = [False] * len(self.elements)
        for e in self.elements[1:]:
            is_boilerplate = e.is_chrome and e.tag not in ("html", "body", "form")
            in_boilerplate[e.index] = is_boilerplate or in_boilerplate[e.parent]
        blocks = (
            e
            for e in self.elements
            if e.tag in _PROSE_TAGS and e.tag not in _HEADING_TAGS
        )
        candidates = (
            e
            for e in blocks
            if e.n_chars > 2 * e.n_link_chars and not in_boilerplate[e.index]
        )
        return max(candidates, key=lambda e: e.n_chars, default=None)

    def _holds_longest(self, element: Element) -> bool:
        return (
            self._longest is not None
            and element.index <= self._longest.index < element.end
        )

    def _revised_story(self, recurring: Container[int]) -> set[int]:
        """Return the article's digests if nearly all of it recurs and it has no unique headline."""
        if self._longest is None or self._longest.digest not in recurring:
            return set()
        container = self.elements[self._longest.parent]
        while container.in_article:
            container = self.elements[container.parent]
        subtree = self.elements[container.index : container.end]
        unique_prose = [
            e for e in subtree if e.tag in _PROSE_TAGS and e.digest not in recurring
        ]
        is_revision = (
            sum(e.n_chars for e in unique_prose) < _MARKED_SHARE * container.n_chars
        )
        has_unique_headline = any(e.tag == "h1" for e in unique_prose)
        return (
            {e.digest for e in subtree}
            if is_revision and not has_unique_headline
            else set()
        )

    def _is_named_chrome(self, element: Element, recurring: Container[int]) -> bool:
        """Return True if a class or id marks the element as boilerplate.

        A partial keyword match also requires recurring content or a high link density.
        """
        if element.is_named:
            has_main_elsewhere = self.elements[0].has_main and not element.has_main
            return (
                has_main_elsewhere
                and not element.in_article
                or not self._holds_longest(element)
            )
        return (
            element.is_suspect
            and not self._holds_longest(element)
            and (
                element.digest in recurring
                or 3 * element.n_link_chars > element.n_chars
            )
        )

    def _wraps_content(self, element: Element) -> bool:
        """Return True if the element contains the article, which overrides boilerplate rules."""
        text_share = element.n_chars / max(self.elements[0].n_chars, 1)
        excludes_longest = self._longest is not None and not self._holds_longest(
            element
        )
        is_teaser = (
            (element.is_chrome or element.is_named)
            and excludes_longest
            and text_share <= 0.5
        )
        return (
            element.tag in ("html", "body")
            or (element.has_main and not is_teaser)
            or (element.has_headline and not element.is_header and text_share > 0.5)
            or (element.tag == "form" and text_share > 0.9)
        )

    def _surviving(
        self, recurring: Container[int], pervasive: Container[int]
    ) -> list[bool]:
        """Return a mask of the elements whose direct text may belong to the article."""
        elements = self.elements
        paragraphs = (e for e in elements if e.tag in _PROSE_TAGS and e.n_chars)
        unique_prose_parents = {
            e.parent for e in paragraphs if e.digest not in recurring
        }
        retained = [True] * len(elements)
        in_header = [False] * len(elements)
        for e in elements[1:]:
            if in_header[e.parent] or (
                retained[e.parent] and e.is_header and e.in_article
            ):
                is_lead = e.tag in _HEADING_TAGS or e.is_sentence
                retained[e.index] = is_lead and e.digest not in pervasive
                in_header[e.index] = not is_lead
            elif not retained[e.parent]:
                retained[e.index] = False
            else:
                in_prose = e.in_article or (
                    e.tag in _PROSE_TAGS and e.parent in unique_prose_parents
                )
                is_template = e.digest in (pervasive if in_prose else recurring)
                only_links = e.n_links > 1 and e.n_chars - e.n_link_chars <= e.n_links
                is_menu = only_links and e.tag in _BLOCK_TAGS and not in_prose
                is_boilerplate = e.is_chrome or self._is_named_chrome(e, recurring)
                should_drop = is_boilerplate or is_template or is_menu
                retained[e.index] = not should_drop or self._wraps_content(e)
        return retained

    def _main_element(self, retained: list[bool]) -> Element:
        """Return the article with a headline, or else the smallest likely main-text container."""
        elements = self.elements
        subtree_chars = [0] * len(elements)
        child_block_chars = [0] * len(elements)
        for run in self._runs:
            n_chars = len(run.text.strip()) * retained[run.element]
            subtree_chars[run.element] += n_chars
            child_block_chars[elements[elements[run.element].block].parent] += n_chars
        for element in reversed(elements[1:]):
            subtree_chars[element.parent] += subtree_chars[element.index]

        def text_length(element: Element) -> int:
            return subtree_chars[element.index]

        non_empty = [e for e in elements if text_length(e)]
        # An element containing only a headline is not the full article, regardless of its markup.
        n_heading_chars = max(
            (text_length(e) for e in non_empty if e.tag == "h1"), default=0
        )
        main_candidates = [
            e for e in non_empty if e.has_main and text_length(e) != n_heading_chars
        ]
        if headlined_articles := [
            e for e in main_candidates if e.tag == "article" and e.has_headline
        ]:
            return max(headlined_articles, key=text_length)
        scope = main_candidates[-1] if main_candidates else elements[0]
        in_scope = [e for e in non_empty if scope.index <= e.index < scope.end]
        min_chars = _MARKED_SHARE * text_length(scope)
        if headline := next((e for e in in_scope if e.tag == "h1"), None):
            container = headline
            while (
                container is not scope
                and text_length(container) - text_length(headline) < min_chars
            ):
                container = elements[container.parent]
        elif articles := [
            e for e in in_scope if e.tag == "article" and text_length(e) >= min_chars
        ]:
            return max(articles, key=text_length)
        else:
            container = max(
                in_scope, key=lambda e: child_block_chars[e.index], default=scope
            )
            has_container_tag = container.tag in ("div", "section", "td")
            if not has_container_tag or text_length(
                container
            ) <= _UNMARKED_SHARE * text_length(scope):
                return scope
        siblings = (
            e for e in in_scope if e.parent == container.parent and e is not container
        )
        return (
            elements[container.parent]
            if any(_is_content_sibling(e, container) for e in siblings)
            else container
        )


def _is_content_sibling(sibling: Element, container: Element) -> bool:
    """Return True if a sibling introduces the text in ``container`` or is another section of it."""
    if sibling.tag in _PROSE_TAGS:
        return sibling.index < container.index and not container.has_headline
    same_tag_and_classes = (sibling.tag, sibling.classes) == (
        container.tag,
        container.classes,
    )
    return same_tag_and_classes and bool(container.classes or container.tag != "div")


def _read_attributes(element: Element, raw_attrs: str) -> None:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    # A heading's id is usually a slug of its text, so it does not indicate the element's role.
    element_id = "" if element.tag in _HEADING_TAGS else attrs.get("id", "")
    element.classes = attrs.get("class", "")
    names = f"{element.classes} {element_id}".split()
    token_sets = (
        set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name))) for name in names
    )
    matches = [tokens for tokens in token_sets if tokens & _BOILERPLATE_KEYWORDS]
    keywords = set().union(
        *(
            tokens
            for tokens in matches
            if tokens - _BOILERPLATE_KEYWORDS <= _LAYOUT_KEYWORDS
        )
    )
    element.is_named, element.is_suspect = bool(keywords), bool(matches)
    role = attrs.get("role", "").lower()
    element.has_main |= role == "main"
    element.is_header |= "header" in keywords
    element.is_chrome |= bool(
        keywords & _NON_CONTENT_KEYWORDS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
