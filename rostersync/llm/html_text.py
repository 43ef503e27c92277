"""Extract the visible text of HTML pages, with a layout similar to a text-based browser.

Block elements start a new line; paragraphs, headings, lists and tables are separated by a blank line.
List items get markers and indentation, table cells are aligned in columns, and preformatted text is
preserved. No boilerplate is removed. Inline and embedded CSS is applied; external stylesheets and
scripts are ignored.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import count, groupby, repeat
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import map_chunks
from rostersync.llm.html_tree import (
    CELLS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    parse,
)

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_COLUMN_GAP = 2
# A table with a wider cell is treated as a layout table, and its cells are rendered sequentially.
_MAX_CELL_WIDTH = 80
# Cap alignment and indentation so that padding does not inflate the output size.
_MAX_TABLE_WIDTH = 400
_MAX_INDENT = 40


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and the visible ``text`` extracted from the ``html`` column.

    Null HTML yields null, and a page with no visible content yields an empty string. Pages are never
    truncated, regardless of length or nesting depth. Rows are rendered independently, so ids may be
    null or duplicated. Empty input yields an empty result. Extra columns are ignored regardless of name.
    """
    html_df = pages.select(F.col("page_id").cast("long"), F.col("html").cast("string"))
    return map_chunks(html_df, "html", _render_chunk, "page_id long, text string")


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    return _element_text(parse(html))


def _render_chunk(chunk: pa.RecordBatch) -> dict[str, Any]:
    return {
        "page_id": chunk["page_id"],
        "text": [html and render(html) for html in chunk["html"].to_pylist()],
    }


class _TextBuilder:
    """Text buffer that defers spaces, line breaks and list markers until visible text is written."""

    def __init__(self) -> None:
        self.indent = self.marker = ""
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def break_lines(self, min_breaks: int) -> None:
        if not self.marker:
            self._breaks = max(self._breaks, min_breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def add_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def add_verbatim(self, text: str) -> None:
        for line_idx, line in enumerate(text.split("\n")):
            self._breaks += line_idx > 0
            self._write(line)

    def text(self) -> str:
        return "".join(self._parts)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._parts:
            breaks = "\n" * self._breaks if self._parts else ""
            self._parts.append(breaks + (self.marker or self.indent)[-_MAX_INDENT:])
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self.marker = 0, False, ""


def _element_text(element: Element) -> str:
    builder = _TextBuilder()
    _render_element(element, builder, None)
    return builder.text()


def _render_element(
    element: Element, builder: _TextBuilder, markers: Iterator[str] | None
) -> None:
    """Render an element into ``builder``. ``markers`` yields the item markers of the enclosing list."""
    tag, indent = element.tag, builder.indent
    needs_blank_line = tag in SPACED_BLOCKS and not (markers and tag in LISTS)
    n_breaks = (1 + needs_blank_line) * element.block
    builder.break_lines(n_breaks)
    if tag == "br":
        builder.new_line()
    elif tag in LISTS:
        markers = (
            (f"{number}. " for number in count(_get_int_attribute(element, "start")))
            if tag == "ol"
            else repeat("- ")
        )
    elif tag == "li" and element.block:
        builder.marker = (builder.marker or indent) + (
            next(markers) if markers else "- "
        )
        builder.indent = " " * len(builder.marker)
    elif tag in ("blockquote", "dd"):
        builder.indent += "  "

    rows: list[list[Element]] = []
    for child in (
        _collect_table_content(element, rows) if tag == "table" else element.children
    ):
        if not isinstance(child, str):
            _render_element(child, builder, markers)
        elif element.preformatted:
            builder.add_verbatim(child)
        else:
            builder.add_words(child)
    if rows:
        builder.break_lines(1)
        builder.add_verbatim(_render_table(_layout_cells(rows)))
    if tag == "li":
        builder.marker = ""
    builder.indent = indent
    builder.break_lines(n_breaks)


def _collect_table_content(
    element: Element, rows: list[list[Element]]
) -> Iterator[Element | str]:
    """Collect table cells into ``rows`` and yield the caption and other non-cell content to render above the table."""
    if element.tag == "tr" or not rows:
        rows.append([])
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif child.tag in CELLS:
            rows[-1].append(child)
        elif child.tag == "tr" or child.tag in ROW_GROUPS:
            yield from _collect_table_content(child, rows)
        else:
            yield child


class _Cell(NamedTuple):
    row: int
    left: int
    right: int
    lines: list[str]
    width: int


def _layout_cells(rows: list[list[Element]]) -> list[_Cell]:
    cells: list[_Cell] = []
    span_ends: dict[int, tuple[int, int]] = {}
    for row, elements in enumerate(rows):
        left = 0
        for element in elements:
            while span_ends.get(left, (0, 0))[1] > row:
                left = span_ends[left][0]
            right = left + max(_get_int_attribute(element, "colspan"), 1)
            lines = _element_text(element).split("\n")
            span_ends[left] = right, row + _get_int_attribute(element, "rowspan")
            cells.append(
                _Cell(row, left, right, lines, max(map(_display_width, lines)))
            )
            left = right
    return [cell for cell in cells if any(cell.lines)]


def _render_table(cells: list[_Cell]) -> str:
    offsets = _column_offsets(cells)
    if any(cell.width > _MAX_CELL_WIDTH for cell in cells):
        return "\n\n".join("\n".join(cell.lines) for cell in cells)
    table_lines = []
    for _, row in groupby(cells, lambda cell: cell.row):
        line_parts: dict[int, list[str]] = {}
        line_widths: dict[int, int] = {}
        for cell in row:
            for line_idx, line in enumerate(cell.lines):
                width = line_widths.get(line_idx, 0)
                start = max(
                    min(offsets[cell.left], _MAX_TABLE_WIDTH),
                    width and width + _COLUMN_GAP,
                )
                line_parts.setdefault(line_idx, []).append(" " * (start - width) + line)
                line_widths[line_idx] = start + _display_width(line)
        table_lines += ("".join(parts).rstrip(" ") for parts in line_parts.values())
    return "\n".join(table_lines)


def _column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return the smallest start offset for each column that leaves room for the preceding cells."""
    cells_by_end: dict[int, list[_Cell]] = {cell.left: [] for cell in cells}
    for cell in cells:
        cells_by_end.setdefault(cell.right, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end):
        end_offsets = (
            offsets[cell.left] + cell.width + _COLUMN_GAP
            for cell in cells_by_end[column]
        )
        offset = offsets[column] = max([offset, *end_offsets])
    return offsets


def _display_width(line: str) -> int:
    """Return the display width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in line
    )


def _get_int_attribute(element: Element, attribute: str) -> int:
    digits = re.match(r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""))
    return int(digits[0]) if digits else 1
