"""Extract the visible text of web pages, laid out as in a text-based browser."""

import re
from collections.abc import Iterator
from itertools import repeat
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.html_boxes import (
    Box,
    Cell,
    RowSpanTracker,
    Table,
    measure_table,
    render_boxes,
)
from starsift.llm.html_style import StyleResolver, is_subtree_hidden
from starsift.llm.html_tree import HEADING_TAGS, Element, parse_html, tag_set
from starsift.llm.tasks import make_batch_udf, python_values, to_valid_utf8

_LIST_TAGS = tag_set("dir menu ol ul")
_SPACED_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_INDENTED_TAGS = tag_set("blockquote dd")
_UNLABELLED_INPUTS = tag_set("checkbox color file hidden image password radio range")
_TABLE_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")
_INTEGER_PATTERN = re.compile(r"\s*([+-]?\d{1,9})", re.ASCII)

# Roman numerals by value, largest first.
_ROMAN_NUMERALS = dict(
    zip(
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
        "m cm d cd c xc l xl x ix v iv i".split(),
    )
)

# A layout step is a generator that yields the sub-steps to complete before it resumes.
_Step = Iterator["_Step"]


def extract_text(
    pages: DataFrame, html: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the visible text of each page.

    Blocks start on new lines, paragraphs are separated by blank lines, list items get markers and
    indentation, and table cells are aligned in columns. A cell with columns to its right wraps at
    80 characters. A run of more than 256 spaces, caused by deep nesting or many empty cells, is
    replaced with its length, e.g. ``[+300]``. Style sheets are evaluated for a desktop screen, and
    scripts are not executed.

    All rows and other columns are preserved, and empty input gives empty output. Null, empty and
    fully hidden pages produce an empty string. Time, memory and output size are linear in page size
    regardless of nesting depth, although each style rule may visit every element. A page consisting
    only of tags needs a few hundred times its size in memory.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(render_html, python_values(html_batch)), pa.string())

    return pages.withColumn(
        output_col, make_batch_udf(render_batch, "string")(to_valid_utf8(html))
    )


def render_html(html: str) -> str:
    """Return the visible text of a single page."""
    root, sheets = parse_html(html)
    flow = _InlineFlow(StyleResolver(root, sheets))
    _run_trampoline(flow.add_element(root, _Context()))
    return render_boxes(flow.boxes())


def _run_trampoline(step: _Step) -> None:
    """Run nested steps on an explicit stack to avoid Python's recursion limit."""
    stack = [step]
    while stack:
        if substep := next(stack[-1], None):
            stack.append(substep)
        else:
            stack.pop()


class _Context(NamedTuple):
    """Layout state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    markers: Iterator[str] | None = None

    def under(self, style: dict[str, str]) -> "_Context":
        visible, preformatted, markers = self
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            visible = style["visibility"] == "visible"
        if "white-space" in style:
            preformatted = style["white-space"].startswith("pre")
        return _Context(visible, preformatted, markers)


class _InlineFlow:
    """Build lines left to right, deferring breaks, spaces and list markers until text follows."""

    def __init__(self, styles: StyleResolver):
        self._styles = styles
        self._boxes: list[Box] = []
        self._words: list[str] = []
        self._markers: list[tuple[int, str]] = []
        self._indent = 0
        self._breaks = 0
        self._space = False

    def boxes(self) -> list[Box]:
        self._end_line()
        return self._boxes

    def add_children(self, element: Element, context: _Context) -> _Step:
        for child in _visible_children(element):
            if not isinstance(child, str):
                yield from self.add_element(child, context)
            elif context.visible:
                self._add_text(child, context.preformatted)

    def add_element(self, element: Element, context: _Context) -> _Step:
        style = self._styles.of(element)
        if style:
            if is_subtree_hidden(style):
                return
            context = context.under(style)
        display = style.get("display", "inline")
        if element.tag == "br":
            self._breaks += 1
        elif element.tag == "table" or not display.startswith(
            ("inline", "contents", "table-cell")
        ):
            yield from self._add_block(element, context, display == "list-item")
        else:
            is_box = display not in ("inline", "contents")
            self._space |= is_box
            yield self.add_children(element, context)
            self._space |= is_box

    def _add_block(
        self, element: Element, context: _Context, is_list_item: bool
    ) -> _Step:
        tag = element.tag
        breaks = (
            2
            if tag in _SPACED_TAGS and not (tag in _LIST_TAGS and context.markers)
            else 1
        )
        margin = "  " if tag in _INDENTED_TAGS else ""
        if is_list_item:
            margin = _next_marker(element, context.markers)
        elif tag in _LIST_TAGS:
            context = context._replace(
                markers=_ListNumbering(element) if tag == "ol" else repeat("- ")
            )
        self._break(breaks)
        if is_list_item:
            self._markers.append((self._indent, margin.rstrip()))
        self._indent += len(margin)
        if tag == "table":
            yield self._add_table(element, context)
        else:
            yield self.add_children(element, context)
        self._indent -= len(margin)
        if is_list_item and self._markers:
            self._markers.pop()
        self._break(breaks)

    def _add_table(self, table: Element, context: _Context) -> _Step:
        rows = []
        sections = sorted(
            self._parts_of(table, context),
            key=lambda section: _TABLE_ORDER[section[0].tag],
        )
        for section, _, section_context in sections:
            if section.tag == "caption":
                yield self.add_children(section, section_context)
                self._break(1)
            else:
                yield self._add_rows(section, section_context, rows)
        if (measured_table := measure_table(rows)).height:
            self._start_box(measured_table)

    def _add_rows(
        self, row_group: Element, context: _Context, rows: list[list[Cell]]
    ) -> _Step:
        """Append each row's cells to ``rows``, skipping columns occupied by earlier rowspans."""
        span_tracker = RowSpanTracker()
        for row_index, (row, _, row_context) in enumerate(
            self._parts_of(row_group, context)
        ):
            span_tracker.start_row(row_index)
            cells, end_column = [], 0
            for cell, style, cell_context in self._parts_of(row, row_context):
                colspan = min(max(_get_int_attribute(cell, "colspan", 1), 1), 1000)
                rowspan = _get_int_attribute(cell, "rowspan", 1) or len(
                    row_group.children
                )
                start_column, end_column = span_tracker.place(
                    row_index, end_column, rowspan, colspan
                )
                cell_flow = _InlineFlow(self._styles)
                yield cell_flow.add_children(cell, cell_context._replace(markers=None))
                align = (
                    style.get("text-align") or cell.attributes.get("align", "").lower()
                )
                cells.append(Cell(start_column, end_column, cell_flow.boxes(), align))
            rows.append(cells)

    def _parts_of(
        self, element: Element, context: _Context
    ) -> Iterator[tuple[Element, dict[str, str], _Context]]:
        for child in element.children:
            if not is_subtree_hidden(style := self._styles.of(child)):
                yield child, style, context.under(style)

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_index, line in enumerate(text.split("\n")):
                self._breaks += line_index > 0
                self._write(line)
            return
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text).replace("\xad", "")
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _break(self, n_breaks: int) -> None:
        self._breaks = max(self._breaks, n_breaks)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._words:
            self._start_box("")
        elif self._space:
            self._words.append(" ")
        self._words.append(text)
        self._space = False

    def _start_box(self, content: str | Table) -> None:
        self._end_line()
        self._boxes.append(
            Box(self._breaks, self._indent, content, tuple(self._markers))
        )
        self._breaks, self._markers = 0, []

    def _end_line(self) -> None:
        """Flush buffered text into the last box. If blank, drop the box but keep its breaks."""
        if self._words:
            breaks, indent, _, markers = self._boxes.pop()
            if text := "".join(self._words).rstrip():
                self._boxes.append(Box(breaks, indent, text, markers))
            else:
                self._breaks += breaks
            self._words = []


class _ListNumbering(Iterator):
    """Iterator over the item markers of an ordered list."""

    def __init__(self, ordered_list: Element):
        self._kind = ordered_list.attributes.get("type", "1")
        self._step = -1 if "reversed" in ordered_list.attributes else 1
        default_start = (
            len(_children_with_tag(ordered_list, "li")) if self._step < 0 else 1
        )
        self.upcoming = _get_int_attribute(ordered_list, "start", default_start)

    def __next__(self) -> str:
        number, self.upcoming = self.upcoming, self.upcoming + self._step
        numeral = _format_numeral(number, self._kind.lower())
        return f"{numeral.upper() if self._kind.isupper() else numeral}. "


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters (``a``) or Roman numerals (``i``), falling back to digits."""
    text = ""
    if list_type == "a":
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            text = ascii_lowercase[letter_index] + text
    elif list_type == "i" and 0 < number < 4000:
        for value, symbol in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += symbol * count
    return text or str(number)


def _next_marker(item: Element, markers: Iterator[str] | None) -> str:
    if isinstance(markers, _ListNumbering):
        markers.upcoming = _get_int_attribute(item, "value", markers.upcoming)
    return next(markers) if markers else "- "


def _visible_children(element: Element) -> list[Element | str]:
    attributes = element.attributes
    if element.tag == "details" and "open" not in attributes:
        return _children_with_tag(element, "summary")[:1]
    if (
        element.tag == "input"
        and attributes.get("type", "").lower() not in _UNLABELLED_INPUTS
    ):
        return [attributes.get("value", "")]
    if element.tag in ("pre", "textarea") and element.children:
        first, *rest = element.children
        return [first.removeprefix("\n") if isinstance(first, str) else first, *rest]
    return element.children


def _children_with_tag(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag == tag
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
