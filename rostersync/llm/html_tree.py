"""Parse HTML, including malformed markup, into a tree of the content a browser would display.

Optional end tags, rows and paragraphs are inferred, and unmatched end tags are ignored. Elements that
are not displayed are excluded from the tree. The cost per tag is independent of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from rostersync.llm.html_styles import StyleSheet


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the parsing and rendering sections of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
SPACED_BLOCKS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li"
    " main nav search section summary"
)
_LINE_BREAKING_TAGS = _BLOCKS | _TABLE_PARTS | _tag_set("optgroup option")
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video"
)
_PREFORMATTED_TAGS = _tag_set("listing pre textarea xmp")
_SCOPE_TAGS = CELLS | _tag_set("button caption object table template")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _tag_set("table template"))),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
    **dict.fromkeys(
        ("option", "optgroup"), (_tag_set("option"), _SCOPE_TAGS | {"select"})
    ),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE_TAGS | _BLOCKS - HEADINGS)),
    "li": (_tag_set("li"), _SCOPE_TAGS | LISTS),
    "a": (_tag_set("a"), _SCOPE_TAGS | _BLOCKS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_REFERENCE = re.compile(r"&#([0-9]{8,})")

# As in browsers, content nested deeper than this is attached to its ancestor at this depth.
_MAX_DEPTH = 200


@dataclass(slots=True)
class Element:
    """An HTML element with attributes keyed by lowercase name and its own or inherited styles."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    block: bool = True
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False


class _Token(NamedTuple):
    """A tag and the text up to the next tag. ``tag`` is empty for comments and the start of the document."""

    tag: str
    closing: bool
    attributes: str
    text: str


def parse(html: str) -> Element:
    """Parse HTML into a tree of displayed elements and visible text, and return its root."""
    tokens = list(
        _tokenize(
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
    )
    builder = _TreeBuilder(_build_style_sheet(tokens))
    for tag, closing, attributes, text in tokens:
        if closing:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
        builder.text(text, escaped=closing or tag != "xmp")
    return builder.root


def _tokenize(html: str) -> Iterator[_Token]:
    tag = ""
    closing = False
    attributes = ""
    start = 0
    position = 0
    while markup := _MARKUP.search(html, position):
        yield _Token(tag, closing, attributes, html[start : markup.start()])
        tag = (markup["tag"] or "").lower()
        closing = bool(markup["closing"])
        attributes = markup["attributes"]
        start = markup.end() + (
            tag in _PREFORMATTED_TAGS
            and not closing
            and html.startswith("\n", markup.end())
        )
        position = (
            _RAW_TEXT_ENDS[tag].search(html, start).start()
            if tag in _RAW_TEXT_TAGS and not closing
            else start
        )
    yield _Token(tag, closing, attributes, html[start:])


def _build_style_sheet(tokens: list[_Token]) -> StyleSheet:
    """Collect all CSS rules outside ``<template>`` elements. Rules also apply to elements that precede them."""
    stylesheet, template_depth = StyleSheet(), 0
    for tag, closing, attributes, text in tokens:
        if tag == "template":
            template_depth = (
                max(template_depth - 1, 0) if closing else template_depth + 1
            )
        elif tag == "style" and not closing and not template_depth:
            stylesheet.add(text, _parse_attributes(attributes).get("media", ""))
    return stylesheet


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(source))
    }


def _create_styled_element(
    tag: str, attributes: dict[str, str], parent: Element, stylesheet: StyleSheet
) -> Element:
    style = stylesheet.styles_of(tag, attributes)
    hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    )
    displayed = _is_child_displayed(parent, tag) and not hidden
    element = Element(
        tag, attributes, [], tag in _LINE_BREAKING_TAGS, displayed, parent.visible
    )
    element.preformatted = parent.preformatted or tag in _PREFORMATTED_TAGS
    if (display := style.get("display", "revert")) != "revert":
        element.block = not display.startswith(("inline", "contents"))
        element.displayed &= display != "none"
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        element.visible = style["visibility"] == "visible"
    if "white-space" in style:
        element.preformatted = style["white-space"].startswith(("pre", "break"))
    return element


def _is_child_displayed(parent: Element, child_tag: str = "") -> bool:
    return parent.displayed and (
        parent.tag != "details" or "open" in parent.attributes or child_tag == "summary"
    )


class _TreeBuilder:
    def __init__(self, stylesheet: StyleSheet) -> None:
        self.root = Element("")
        self._sheet = stylesheet
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str, escaped: bool = True) -> None:
        if text and self._open[-1].visible and _is_child_displayed(self._open[-1]):
            if escaped and "&" in text:
                # Truncate numeric references to avoid Python's int parsing limit; eight digits already exceed Unicode.
                text = unescape(
                    _LONG_REFERENCE.sub(
                        lambda match: "&#0" + match[1].lstrip("0")[:8], text
                    )
                )
            self._attach(text)

    def start(self, tag: str, attributes: str = "") -> None:
        # <head> can be skipped: its valid children are hidden by their own tags, and anything else implies <body>.
        if tag == "head" or (tag in _TABLE_PARTS and not self._depths["table"]):
            return
        if tag in _BLOCKS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _TABLE_PARTS:
            self._return_to_parent_of(tag)
        element = _create_styled_element(
            tag, _parse_attributes(attributes), self._open[-1], self._sheet
        )
        if element.displayed:
            self._attach(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and self._innermost(("svg", "math"))
        ):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), ("table", "template"))
        elif tag in _BLOCKS or tag in _SCOPE_TAGS or tag in _HIDDEN_TAGS:
            scope_tags = (
                ()
                if tag == "template"
                else _IMPLIED_END_TAGS["li"][1] if tag == "li" else _SCOPE_TAGS
            )
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), scope_tags)
                and tag == "p"
            ):
                self.start("p")
                self.end("p")
        elif tag == "br":
            self.start("br")
        else:
            self._close((tag,), _IMPLIED_END_TAGS["a"][1])

    def _return_to_parent_of(self, tag: str) -> None:
        parent_tags = (
            ("tr", *ROW_GROUPS) if tag in CELLS else ROW_GROUPS if tag == "tr" else ()
        )
        self._close_from(self._innermost(("table", "template", *parent_tags)) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self.start("tr")

    def _attach(self, child: Element | str) -> None:
        self._open[min(len(self._open) - 1, _MAX_DEPTH)].children.append(child)

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(
        self,
        tags: frozenset[str] | tuple[str, ...],
        scope_tags: frozenset[str] | tuple[str, ...],
    ) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope_tags):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
