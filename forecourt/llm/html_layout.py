"""Render the visible text of an HTML tree as plain text."""

import re
import textwrap
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from forecourt.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
)

_HIDDEN_TAGS = frozenset(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template title video".split()
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_LINE_BREAKING_TAGS = BLOCK_TAGS | {"caption", "option", "textarea"}
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_COLUMN_GAP = 2
# Wrap width for table cells outside the last column. Also the maximum indent.
_WRAP_WIDTH = 80
# Maximum number of padding spaces per cell and per character when aligning a table.
_PADDING_ALLOWANCE = 64
_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]+)"
)
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


class _TextBuffer:
    """Buffer of output lines. Line breaks are deferred until more text is written."""

    def __init__(self):
        self.lines: list[list[str]] = []
        self.marker = ""
        self._breaks, self._space = 1, False

    def keep_clear(self, min_breaks: int) -> None:
        self._breaks = max(self._breaks, min_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write(self, text: str, indent: int) -> None:
        """Append text, collapsing whitespace and trimming it at the start and end of each line."""
        text = collapse_whitespace(text)
        self._space |= text.startswith(" ")
        self.write_as_is([text.strip(" ")], indent)
        self._space |= text.endswith(" ")

    def write_as_is(self, lines: list[str], indent: int) -> None:
        for line_idx, line in enumerate(lines):
            self._breaks += line_idx > 0
            if not line:
                continue
            if self._breaks:
                self.lines.extend(
                    [] for _ in range(self._breaks - 1 if self.lines else 0)
                )
                self.lines.append([self.marker.rjust(min(indent, _WRAP_WIDTH))])
            elif self._space:
                self.lines[-1].append(" ")
            self.lines[-1].append(line)
            self.marker, self._breaks, self._space = "", 0, False

    def finished(self) -> list[str]:
        return ["".join(parts).replace("\xa0", " ").rstrip(" ") for parts in self.lines]


class _Cell(NamedTuple):
    column: int
    end: int
    lines: list[str]


@dataclass
class _Table:
    rows: list[list[_Cell]] = field(default_factory=lambda: [[]])
    # Tracks row spans: maps a cell's start column to its exclusive (end column, end row).
    _spanned: dict[int, tuple[int, int]] = field(default_factory=dict)
    _allowance: int = 0
    _is_sparse: bool = False

    def add(self, lines: list[str], colspan: int, rowspan: int) -> None:
        self._allowance += _PADDING_ALLOWANCE * (
            1 + sum(len(line) - line.count(" ") for line in lines)
        )
        column = self.rows[-1][-1].end if self.rows[-1] else 0
        while not self._is_sparse and self._spanned.get(column, (0, 0))[1] > len(
            self.rows
        ):
            column, self._allowance = self._spanned[column][0], self._allowance - 1
            self._is_sparse = self._allowance < 0
        self._spanned[column] = (column + colspan, len(self.rows) + rowspan)
        self.rows[-1].append(_Cell(column, column + colspan, lines))

    def lines(self) -> list[str]:
        """Render the cells in aligned columns, or stack them vertically if the table is too sparse."""
        aligned = None if self._is_sparse else self._aligned()
        return (
            [line for row in self.rows for cell in row for line in cell.lines]
            if aligned is None
            else aligned
        )

    def _aligned(self) -> list[str] | None:
        last_column = max(
            (cell.column for row in self.rows for cell in row if cell.lines), default=0
        )
        rows = [
            [_wrap_cell(cell) if cell.end <= last_column else cell for cell in row]
            for row in self.rows
        ]
        offsets, last_offset = {0: 0}, 0
        for cell in sorted(
            (cell for row in rows for cell in row), key=lambda cell: cell.end
        ):
            width = (
                max(map(_display_width, cell.lines)) + _COLUMN_GAP if cell.lines else 0
            )
            offsets[cell.end] = last_offset = max(
                last_offset, offsets[cell.column] + width
            )

        lines, padding_budget = [], self._allowance
        for row in rows:
            height = max((len(cell.lines) for cell in row), default=0)
            parts = [[] for _ in range(height)]
            line_widths = [0] * height
            for cell in row:
                for line_idx, text in enumerate(cell.lines):
                    padding = (
                        offsets[cell.column] - line_widths[line_idx] if text else 0
                    )
                    if (padding_budget := padding_budget - padding) < 0:
                        return None
                    parts[line_idx].append(" " * padding + text)
                    line_widths[line_idx] += padding + _display_width(text)
            lines += map("".join, parts)
        return lines


def _wrap_cell(cell: _Cell) -> _Cell:
    """Word-wrap long lines, skipping those with consecutive spaces to preserve their formatting."""
    lines = []
    for line in cell.lines:
        if len(line) > _WRAP_WIDTH and "  " not in line:
            lines += textwrap.wrap(
                line, _WRAP_WIDTH, break_long_words=False, break_on_hyphens=False
            )
        else:
            lines.append(line)
    return cell._replace(lines=lines)


@dataclass
class _List:
    next_number: int | None


class _Context(NamedTuple):
    """Rendering state inherited from the parent element."""

    canvas: _TextBuffer
    indent: int = 0
    is_visible: bool = True
    keeps_space: bool = False
    items: _List | None = None
    table: _Table | None = None


def collapse_whitespace(text: str) -> str:
    """Replace each run of HTML whitespace with a single space."""
    is_collapsed = (
        "  " not in text and "\n" not in text and "\t" not in text and "\f" not in text
    )
    return text if is_collapsed else _COLLAPSIBLE_WHITESPACE.sub(" ", text)


def render(root: Element) -> str:
    """Render all visible text, using an explicit stack to support any nesting depth."""
    buffer = _TextBuffer()
    stack = [_render_element(root, _Context(buffer))]
    while stack:
        if child_args := next(stack[-1], None):
            stack.append(_render_element(*child_args))
        else:
            stack.pop()
    return "\n".join(buffer.finished()).strip("\n")


def _render_element(
    element: Element, parent_ctx: _Context
) -> Iterator[tuple[Element, _Context]]:
    """Render one element, yielding each child element for the caller to render before resuming."""
    tag = element.tag
    attributes = element.attributes() if element.markup else {}
    style = (
        dict(_STYLE_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or is_closed_dialog
    ):
        return
    if tag == "br":
        parent_ctx.canvas.break_line()

    num_breaks = _count_line_breaks(tag, style.get("display"), parent_ctx)
    parent_ctx.canvas.keep_clear(num_breaks)
    ctx = (
        _enter_element(element, attributes, style, parent_ctx)
        if num_breaks or style or parent_ctx.table
        else parent_ctx
    )
    for index, child in enumerate(_visible_children(element, attributes)):
        if isinstance(child, Element):
            yield child, ctx
        elif ctx.is_visible and ctx.keeps_space:
            text = (
                child.removeprefix("\n")
                if index == 0 and tag in _PREFORMATTED_TAGS
                else child
            )
            ctx.canvas.write_as_is(text.split("\n"), ctx.indent)
        elif ctx.is_visible:
            ctx.canvas.write(child, ctx.indent)

    if tag == "li":
        parent_ctx.canvas.marker = ""
    elif tag in CELL_TAGS and parent_ctx.table:
        spans = (
            max(_parse_int(attributes.get(name), 1), 1)
            for name in ("colspan", "rowspan")
        )
        parent_ctx.table.add(ctx.canvas.finished(), *spans)
    elif tag == "table" and ctx.table:
        # Captions and text outside cells are already in the buffer, so they appear above the rows.
        parent_ctx.canvas.keep_clear(1)
        parent_ctx.canvas.write_as_is(ctx.table.lines(), parent_ctx.indent)
    parent_ctx.canvas.keep_clear(num_breaks)


def _visible_children(
    element: Element, attributes: dict[str, str]
) -> list[Element | str]:
    if element.tag == "details" and "open" not in attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    return element.children


def _count_line_breaks(tag: str, display: str | None, parent_ctx: _Context) -> int:
    """Return the number of line breaks around an element: 0 (inline), 1 (new line) or 2 (blank line)."""
    if display and display.startswith("inline"):
        return 0
    if tag in SPACED_BLOCK_TAGS and not (tag in LIST_TAGS and parent_ctx.items):
        return 2
    if tag in CELL_TAGS and not parent_ctx.table:
        return 1
    return int(
        tag in _LINE_BREAKING_TAGS
        or display in ("block", "flex", "grid", "list-item", "table", "table-row")
    )


def _enter_element(
    element: Element, attributes: dict[str, str], style: dict[str, str], ctx: _Context
) -> _Context:
    tag = element.tag
    if "visibility" in style:
        ctx = ctx._replace(is_visible=style["visibility"] not in ("hidden", "collapse"))
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        ctx = ctx._replace(
            keeps_space=style.get("white-space", "pre").startswith("pre")
        )

    if tag in LIST_TAGS:
        return ctx._replace(
            items=_List(_parse_int(attributes.get("start"), 1) if tag == "ol" else None)
        )
    if tag == "li" and not style.get("display", "").startswith("inline"):
        marker = "* "
        if ctx.items and ctx.items.next_number is not None:
            number = _parse_int(attributes.get("value"), ctx.items.next_number)
            marker, ctx.items.next_number = f"{number}. ", number + 1
        ctx.canvas.marker = (ctx.canvas.marker + marker)[-_WRAP_WIDTH:]
        return ctx._replace(indent=ctx.indent + len(marker))
    if tag in _INDENTED_TAGS:
        return ctx._replace(indent=ctx.indent + 2)
    if tag == "table":
        return ctx._replace(table=None if element.is_frame else _Table())
    if not ctx.table:
        return ctx
    if tag == "tr":
        ctx.table.rows.append([])
    return (
        ctx._replace(canvas=_TextBuffer(), indent=0, items=None)
        if tag in CELL_TAGS
        else ctx
    )


def _parse_int(text: str | None, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", text or "")
    return int(digits[1]) if digits else default


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 1 + (east_asian_width(char) in "WF") for char in text
    )
