"""Box layout for text lines and tables, with one measurement pass and one rendering pass.

A table is measured from its cell sizes when it closes, and no text is copied until the whole page
is rendered. Run time and output size are therefore linear in page size, regardless of nesting.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Cells that have more columns to their right are wrapped at this width.
WRAP_WIDTH = 80
# Longer runs of padding are replaced with their length, e.g. ``[+300]``.
MAX_BLANK_RUN = 256

_COLUMN_GAP = 2

# Lines can break between words, or between characters in scripts that don't use spaces.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_UNBREAKABLE_PATTERN = re.compile(rf" *[^ ][^ {_CJK_RANGES}]*")


class Table(NamedTuple):
    """A measured table, storing each line and nested table with its row and column offset."""

    width: int
    height: int
    contents: list[tuple[int, int, "str | Table"]]


class Box(NamedTuple):
    """A line or table, preceded by ``breaks`` line breaks and indented by ``indent`` columns.

    ``markers`` are rendered to the left of the content, each at its own column.
    """

    breaks: int
    indent: int
    content: str | Table
    markers: tuple[tuple[int, str], ...] = ()


class Cell(NamedTuple):
    """A table cell and its boxes, spanning ``column`` to ``end_column`` (exclusive)."""

    column: int
    end_column: int
    boxes: list[Box]
    align: str


class RowSpanTracker:
    """Tracks the columns occupied by row spans from earlier rows, as sorted interval boundaries."""

    def __init__(self) -> None:
        self._edges: list[int] = []
        self._freed_in: dict[int, list[int]] = defaultdict(list)

    def start_row(self, row: int) -> None:
        """Release the columns of cells whose row span ends before this row."""
        self._toggle(self._freed_in.pop(row, ()))

    def place(
        self, row: int, column: int, n_rows: int, n_columns: int
    ) -> tuple[int, int]:
        """Assign a cell the first free columns at or after ``column`` and return their range."""
        index = bisect_right(self._edges, column)
        if index % 2:
            column, index = self._edges[index], index + 1
        end = min([column + n_columns, *self._edges[index : index + 1]])
        if n_rows > 1:
            self._toggle((column, end))
            self._freed_in[row + n_rows] += column, end
        return column, end

    def _toggle(self, edges: Iterable[int]) -> None:
        for edge in edges:
            span = slice(
                bisect_left(self._edges, edge), bisect_right(self._edges, edge)
            )
            self._edges[span] = [] if self._edges[span] else [edge]


def measure_table(rows: list[list[Cell]]) -> Table:
    """Compute a table's layout, dropping blank lines within cells.

    Each column starts just after the widest cell that ends before it.
    """
    rows = [
        non_empty for row in rows if (non_empty := [cell for cell in row if cell.boxes])
    ]
    columns = sorted({cell.column for row in rows for cell in row})
    cells_by_end = defaultdict(list)
    for cell in (cell for row in rows for cell in row):
        if cell.end_column <= columns[-1]:
            cell.boxes[:] = [line for box in cell.boxes for line in _wrap_line(box)]
        cells_by_end[bisect_left(columns, cell.end_column)].append(cell)
    offsets = [0]

    def column_offset(column: int) -> int:
        return offsets[bisect_left(columns, column)]

    def cell_end_offset(cell: Cell) -> int:
        return (
            column_offset(cell.column) + max(map(_right_edge, cell.boxes)) + _COLUMN_GAP
        )

    for index in range(1, len(columns) + 1):
        offsets.append(max([offsets[-1], *map(cell_end_offset, cells_by_end[index])]))

    contents, height = [], 0
    for row in rows:
        top = height
        for cell in row:
            y = top
            left = column_offset(cell.column)
            right = column_offset(cell.end_column) - _COLUMN_GAP
            for box in cell.boxes:
                padding = right - left - _right_edge(box)
                x = left + {"right": padding, "center": padding // 2}.get(cell.align, 0)
                contents += _position_box(box, y, x)
                y += _height(box)
            height = max(height, y)
    return Table(offsets[-1] - _COLUMN_GAP, height, contents)


def render_boxes(boxes: Iterable[Box]) -> str:
    """Render a page's boxes as plain text."""
    parts = []
    for box in boxes:
        is_plain = not box.indent and isinstance(box.content, str)
        parts += "\n" * box.breaks, box.content if is_plain else _render_box(box)
    return "".join(parts[1:]).replace("\xa0", " ")


def _render_box(box: Box) -> str:
    lines = [[] for _ in range(_height(box))]
    widths = [0] * _height(box)
    stack = _position_box(box, 0, 0)[::-1]
    while stack:
        y, x, content = stack.pop()
        if isinstance(content, Table):
            stack += [
                (y + dy, x + dx, child) for dy, dx, child in reversed(content.contents)
            ]
        else:
            padding = x - widths[y]
            lines[y] += (
                " " * padding if padding <= MAX_BLANK_RUN else f" [+{padding}] "
            ), content
            widths[y] = x + _display_width(content)
    return "\n".join(map("".join, lines))


def _position_box(box: Box, y: int, x: int) -> list[tuple[int, int, str | Table]]:
    fragments = *box.markers, (box.indent, box.content)
    return [(y, x + indent, content) for indent, content in fragments]


def _wrap_line(box: Box) -> Iterator[Box]:
    """Wrap a line at ``WRAP_WIDTH`` columns without splitting long words."""
    if isinstance(box.content, Table) or _display_width(box.content) <= WRAP_WIDTH:
        yield box
        return
    line, width = "", 0
    for word in _UNBREAKABLE_PATTERN.findall(box.content):
        if line and width + _display_width(word) > WRAP_WIDTH:
            yield box._replace(content=line)
            box = Box(1, box.indent, "")
            line = ""
            width = 0
            word = word.lstrip(" ")
        line = line + word
        width = width + _display_width(word)
    yield box._replace(content=line)


def _height(box: Box) -> int:
    return box.content.height if isinstance(box.content, Table) else 1


def _right_edge(box: Box) -> int:
    is_table = isinstance(box.content, Table)
    return box.indent + (box.content.width if is_table else _display_width(box.content))


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in ("W", "F"))
        for character in base_chars
    )
