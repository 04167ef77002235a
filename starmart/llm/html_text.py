"""Extract all visible text from HTML, preserving paragraph, list and table layout."""

from __future__ import annotations

import re
import textwrap
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import limit_arrow_batches
from starmart.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_visible_tree,
)

_PARAGRAPH_BREAK_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item")
_INDENTS = {"blockquote": "  ", "dd": "  "}
_CELL_SEPARATOR = " | "
# Caps indentation and column width; otherwise a small page could produce gigabytes of padding.
PAGE_WIDTH = 1_000
# The HTML standard clamps `colspan` to this value.
_MAX_CELL_SPAN = 1_000

# A trampolined generator: instead of recursing, it yields generators to run before it resumes.
Steps = Iterator["Steps"]


def extract_visible_text(html: str | Column = "html") -> Column:
    """Extract the visible text of each page, using only the markup in the `html` column.

    Paragraphs and headings are separated by a blank line and other blocks by a line break. List
    items get markers and indentation, and table cells are aligned in columns. Scripts, styles,
    comments, metadata and hidden elements are dropped; navigation and footers are visible and are
    kept. Malformed markup of any length is repaired, never rejected. Returns null for null input
    and '' for an empty page.

    Nesting depth and the number of table columns are unlimited. Only indentation and column width
    are capped, at `PAGE_WIDTH` characters; longer lines in a cell wrap at word boundaries.
    """

    @F.arrow_udf("string")
    def render_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [render(p.as_py()) if p.is_valid else None for p in pages], pa.string()
        )

    limit_arrow_batches(SparkSession.active())
    return render_pages(F.make_valid_utf8(html))


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    layout = _Layout()
    stack = [layout.children(parse_visible_tree(html))]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return layout.text


class _Layout:
    """A text layout buffer. Breaks and spaces are deferred until text follows, so they collapse."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._space = 1, False
        self._indent = self._marked_indent = ""
        self._numbers: list[Iterator[int] | None] = []

    @property
    def text(self) -> str:
        return "".join(self._parts)

    def children(self, element: Element) -> Steps:
        preserve_whitespace = element.style.get("white-space", "").startswith("pre")
        for child in element.children:
            if isinstance(child, Element):
                yield self._element(child)
            elif preserve_whitespace:
                self._verbatim(
                    child.removeprefix("\n") if child is element.children[0] else child
                )
            else:
                self._flowing(child)

    def _element(self, element: Element) -> Steps:
        tag = element.tag
        display = element.style.get("display", "")
        parent_indent = self._indent
        n_breaks = int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)
        n_breaks += tag in _PARAGRAPH_BREAK_TAGS and not (
            tag in LISTS and self._numbers
        )
        if display.startswith("inline") and tag != "table":
            tag, n_breaks = "span", 0
        self._breaks = max(self._breaks, n_breaks) + (tag == "br")
        self._indent = parent_indent[:PAGE_WIDTH] + _INDENTS.get(tag, "")
        if tag in LISTS:
            self._numbers.append(
                count(_get_int_attribute(element, "start", 1)) if tag == "ol" else None
            )
        elif tag == "li":
            self._mark_item(element)
        yield self._table(element) if tag == "table" else self.children(element)
        if tag in LISTS:
            self._numbers.pop()
        elif tag == "li":
            self._marked_indent = ""
        self._indent, self._breaks = parent_indent, max(self._breaks, n_breaks)

    def _mark_item(self, item: Element) -> None:
        marker = "- "
        if self._numbers and self._numbers[-1]:
            number = _get_int_attribute(item, "value", next(self._numbers[-1]))
            marker, self._numbers[-1] = f"{number}. ", count(number + 1)
        self._marked_indent = (self._marked_indent or self._indent) + marker
        self._indent += " " * len(marker)

    def _table(self, table: Element) -> Steps:
        """Render a table. Captions and other content outside cells come first, as in a browser."""
        non_cell_content = Element("div", style=table.style)
        rows = []
        yield _collect_table_rows(table, rows, non_cell_content.children)
        yield self.children(non_cell_content)
        if list(map(len, rows)) == [1]:
            # A single-cell table is just a wrapper and needs no column alignment.
            yield self._element(rows[0][0])
            return
        cell_layouts = [[(cell, _Layout()) for cell in row] for row in rows]
        yield from (
            layout.children(cell) for row in cell_layouts for cell, layout in row
        )
        for line in _format_table(cell_layouts):
            self._breaks = max(self._breaks, 1)
            self._write(line)

    def _flowing(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        self._space |= text.startswith(" ")
        self._write(re.sub("  +", " ", text.strip(" ")).replace("\xa0", " "))
        self._space |= text.endswith(" ")

    def _verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            breaks = "\n" * self._breaks if self._parts else ""
            self._parts.append(breaks + (self._marked_indent or self._indent))
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self._marked_indent = 0, False, ""


def _collect_table_rows(
    element: Element, rows: list[list[Element]], non_cell_nodes: list[Element | str]
) -> Steps:
    """Append each row's cells to `rows`, and any content outside cells to `non_cell_nodes`."""
    cells = []
    for child in element.children:
        tag = child.tag if isinstance(child, Element) else None
        if tag in ROW_GROUPS or tag in ("tr", "form"):
            yield _collect_table_rows(child, rows, non_cell_nodes)
        else:
            (cells if tag in CELLS else non_cell_nodes).append(child)
    if cells:
        rows.append(cells)


def _format_table(rows: list[list[tuple[Element, _Layout]]]) -> Iterator[str]:
    """Yield the aligned lines of a table. A spanning cell is placed in its first row and column."""
    grid, spans, widths = [], {}, {}
    for row_index, cells in enumerate(rows):
        column, lines_by_column = 0, {}
        for cell, layout in cells:
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            lines_by_column[column] = lines = _wrap_lines(layout.text)
            widths[column] = min(
                max(widths.get(column, 0), *map(_display_width, lines)), PAGE_WIDTH
            )
            next_column = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            spans[column] = (
                row_index + _get_int_attribute(cell, "rowspan", 1),
                next_column,
            )
            column = next_column
        grid.append(lines_by_column)
    columns = sorted(widths.items())
    for lines_by_column in grid:
        for i in range(max(map(len, lines_by_column.values()))):
            texts = {
                c: lines[i]
                for c, lines in lines_by_column.items()
                if i < len(lines) and lines[i]
            }
            used_columns = columns[
                : bisect_left(columns, (max(texts, default=-1) + 1,))
            ]
            cells = ((texts.get(column, ""), width) for column, width in used_columns)
            yield _CELL_SEPARATOR.join(
                t + " " * (width - _display_width(t)) for t, width in cells
            ).rstrip()


def _wrap_lines(text: str) -> list[str]:
    wrap = textwrap.TextWrapper(
        PAGE_WIDTH, break_long_words=False, break_on_hyphens=False
    ).wrap
    lines = text.split("\n")
    return [
        part
        for line in lines
        for part in len(line) > PAGE_WIDTH and wrap(line) or [line]
    ]


def _display_width(text: str) -> int:
    """Return the display width, counting wide characters as two and combining characters as zero."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
