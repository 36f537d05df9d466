"""Parse the tables in an HTML page and compute the grid position of each cell.

Tag matching is sequential within a page, so it runs in Python on Arrow batches of pages. Spans are not expanded and
each text node is returned only once, so the result is never much larger than the page. Sizing and expanding the
tables is left to Spark, in ``grids``.
"""

import re
import sys
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_RANGE = {"first_text": pa.int32(), "n_texts": pa.int32()}
_PLACE = dict.fromkeys(("top", "bottom", "left", "right"), pa.int32())
_CELLS = pa.list_(
    pa.struct(
        {**_PLACE, "is_heading": pa.bool_(), **_TEXT_RANGE, "n_bytes": pa.int64()}
    )
)
_ROW_COUNTS = dict.fromkeys(("n_rows", "n_head_rows", "n_foot_rows"), pa.int32())
_LAYOUT = {"cells": _CELLS, "edges": pa.list_(pa.float64()), **_ROW_COUNTS}
_TABLES = pa.list_(
    pa.struct({**_LAYOUT, **_TEXT_RANGE, "repairs": pa.list_(pa.string())})
)
_PAGE = pa.struct({"texts": pa.list_(pa.string()), "tables": _TABLES})

# Nesting depth of an element within its table. All other elements are at _INLINE or deeper.
_TABLE, _SECTION, _ROW, _CELL, _INLINE = range(5)
_LEVELS = {
    "table": _TABLE,
    "thead": _SECTION,
    "tbody": _SECTION,
    "tfoot": _SECTION,
    "tr": _ROW,
    "td": _CELL,
    "th": _CELL,
}

# From the HTML standard: void elements, and elements with an optional end tag mapped to the
# start tags that implicitly close them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ENDED_BY = {
    "p": (
        "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section table ul"
    ).split(),
    "li": ["li"],
    **dict.fromkeys(["dt", "dd"], ["dt", "dd"]),
    **dict.fromkeys(["rt", "rp"], ["rt", "rp"]),
    **dict.fromkeys(["caption", "colgroup"], ["colgroup"]),
    "option": ["option", "optgroup", "hr"],
    "optgroup": ["optgroup", "hr"],
    "head": ["body"],
}

# Matches a comment, style sheet, declaration or tag. Capture groups for a tag: closing slash, name, name again
# for a raw text element, attributes, closing bracket, and raw text content.
_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|style(?=[\s>]).*?(?:</style\s*>|\Z)|[!?][^>]*+>?"""
    r"""|(/)?((script|textarea|title)(?=[\s>])|[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)(>)?+"""
    r"""(?(1)|(?(3)(?:(?<=/>)|(.*?)(?=</\3[\s/>]|\Z)))))""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SPAN = re.compile(r"\s*\+?0*([1-9][0-9]{0,17})[0-9]*\s*")

# Sentinel depth, greater than that of any element.
_NOWHERE = 2**29

# Parsed pages are many times larger as Python objects, so results are yielded after this many bytes of HTML.
_LOT_BYTES = 2**18


def parse_page(html: Column, is_cut: Column) -> Column:
    """Parse a page into its visible, non-empty ``tables``, in start tag order, and the ``texts`` they contain.

    A table and each of its ``cells`` reference ``n_texts`` text nodes starting at ``first_text``. Rows are numbered
    with the ``n_head_rows`` of thead first and the ``n_foot_rows`` of tfoot last. Columns are grouped into *strips*,
    ranges with no cell boundary inside: strip ``i`` covers columns ``[edges[i], edges[i + 1])``. A cell covers rows
    ``[top, bottom)`` and strips ``[left, right)``.

    ``repairs`` lists the markup errors the parser recovered from. If a page is truncated (``is_cut``), the incomplete
    row is dropped with all its content, because its last number may be truncated too.
    """
    return arrow_udf(_parse_page_batches, from_arrow_type(_PAGE))(
        make_valid_utf8(html), is_cut
    )


class _Scope:
    """Parser state for a page or table: the stack of open non-table elements and the depth where hiding starts."""

    def __init__(self):
        self.elements, self.hidden_from = [], _NOWHERE

    def start_element(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether its element is visible. A table gets its own scope."""
        elements = self.elements
        while elements and tag in _ENDED_BY.get(elements[-1], ()):
            self.end_from(_INLINE + len(elements) - 1)
        is_visible = self.hidden_from == _NOWHERE and not _is_hidden(attributes)
        if not (
            tag in _VOID_TAGS
            or tag == "table"
            or attributes[-1:] == "/"
            and _SELF_CLOSING.search(attributes)
        ):
            if not is_visible:
                self.hidden_from = min(self.hidden_from, _INLINE + len(elements))
            elements.append(tag)
        return is_visible

    def end_element(self, tag: str) -> bool:
        """Handle an end tag and return whether it is visible. It never closes anything outside its table or cell."""
        if tag not in self.elements:
            return self.hidden_from == _NOWHERE
        while self.elements.pop() != tag:
            pass
        depth = _INLINE + len(self.elements)
        is_visible = depth < self.hidden_from
        self.end_from(depth)
        return is_visible

    def end_from(self, depth: int) -> None:
        if self.elements:
            del self.elements[max(depth - _INLINE, 0) :]
        if self.hidden_from >= depth:
            self.hidden_from = _NOWHERE


class _Table(_Scope):
    """Parser state for a table. It shares the page's text list, so a cell includes the text of its nested tables."""

    def __init__(self, texts: list[str], tables: list["_Table"], is_visible: bool):
        super().__init__()
        self.texts = texts
        self.tables = tables
        self.start = len(texts)
        self.end = None
        self.repairs = set()
        self.sections = {"thead": [], "tbody": [], "tfoot": []}
        self.rows = self.sections["tbody"]
        self.open_level = _TABLE
        self.open_row = None
        self.open_cell = None
        if is_visible:
            tables.append(self)
        else:
            self.hidden_from = _TABLE

    def take(self, is_end_tag: bool, tag: str, attributes: str = "") -> bool:
        """Handle a table, section, row or cell tag and return whether the table is visible.

        The tag closes every open element at its level or deeper, including hidden ones.
        """
        level, open_level = _LEVELS[tag], self.open_level
        if open_level == _CELL and self.hidden_from > _CELL:
            self.rows[-1].append((*self.open_cell, len(self.texts)))
        if self.elements or self.hidden_from < _NOWHERE:
            self.end_from(level)
        if not is_end_tag:
            self._open(level, tag, attributes)
        elif level > open_level:
            self.repairs.add("MISNESTED_TAGS")
        else:
            self.open_level = level - 1
            if level <= _SECTION:
                self.rows, self.end = self.sections["tbody"], len(self.texts)
        return self.hidden_from > _TABLE

    def break_off(self, is_cut: bool) -> None:
        """Close a table that has no end tag. Its nested tables must already be closed."""
        section = self.rows
        drop_last_row = is_cut and self.open_level >= _ROW and self.hidden_from > _ROW
        self.take(True, "table")
        self.repairs.add("UNCLOSED_TABLE")
        if drop_last_row:
            self.end, n_tables = self.open_row
            del section[-1], self.tables[n_tables:]

    def layout(self, text_offsets: list[int]) -> tuple:
        """Return the fields of ``_TABLES``, given the byte offset of each text node in the page."""
        head, body, foot = self.sections.values()
        positioned_cells = list(_place(rows := head + body + foot))
        edges = sorted({0, *(cell[3] for cell in positioned_cells)})
        edge_index = {edge: index for index, edge in enumerate(edges)}
        cells = [
            (
                top,
                bottom,
                edge_index[left],
                edge_index[right],
                tag == "th",
                start,
                end - start,
                text_offsets[end] - text_offsets[start],
            )
            for top, bottom, left, right, tag, start, end in positioned_cells
        ]
        counts = len(rows), len(head), len(foot), self.start, self.end - self.start
        return cells, list(map(float, edges)), *counts, sorted(self.repairs)

    def _open(self, level: int, tag: str, attributes: str) -> None:
        if level == _CELL and self.open_level < _ROW:
            self.repairs.add("STRAY_CELLS")
            self._open(_ROW, "tr", "")
        self.open_level = level
        if attributes and _is_hidden(attributes):
            self.hidden_from = min(self.hidden_from, level)
        if level == _CELL:
            self.open_cell = tag, attributes, len(self.texts)
        elif level == _SECTION:
            self.rows = self.sections[tag]
        elif self.hidden_from == _NOWHERE:
            self.open_row = len(self.texts), len(self.tables)
            self.rows.append([])


def _parse_page_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Parse each batch in chunks of whole pages, keeping only one parsed chunk in memory regardless of batch size."""
    for pages, truncation_flags in batches:
        start, n_bytes = 0, 0
        for end, size in enumerate(pc.binary_length(pages).to_pylist(), 1):
            n_bytes += size or 0
            if n_bytes >= _LOT_BYTES or end == len(pages):
                yield pa.array(
                    map(_read_page, pages[start:end], truncation_flags[start:end]),
                    _PAGE,
                )
                start, n_bytes = end, 0


def _read_page(html: pa.Scalar, is_cut: pa.Scalar) -> tuple:
    """Parse a page. Only visible tags split text nodes; comments, hidden elements and incomplete tags are ignored."""
    texts, tables, scopes = [], [], [page_scope := _Scope()]
    parts = iter(_TOKEN.split(html.as_py() or "")[1:])
    scope = page_scope
    starts_text = True
    for slash, tag, _, attributes, bracket, raw_text, text in zip(*[parts] * 7):
        tag = tag.lower() if bracket else ""
        if tag == "table":
            starts_text |= (
                _end_table(scopes)
                if slash
                else _start_table(scopes, attributes.lower(), texts, tables)
            )
            scope = scopes[-1]
        elif tag in _LEVELS:
            starts_text |= scope is not page_scope and scope.take(
                bool(slash), tag, attributes.lower()
            )
        elif tag and (
            scope.end_element(tag)
            if slash
            else scope.start_element(tag, attributes.lower())
        ):
            starts_text = True
            if tag == "br":
                texts.append("\n")
        if (
            (text or raw_text)
            and scope is not page_scope
            and scope.hidden_from == _NOWHERE
        ):
            text = (
                raw_text
                if raw_text and tag == "script"
                else _decode_entities(raw_text or text)
            )
            texts.append(text if starts_text else texts.pop() + text)
            starts_text = False
    for table in reversed(scopes[1:]):
        table.break_off(is_cut.as_py())
    text_offsets = list(accumulate(map(len, map(str.encode, texts)), initial=0))
    return texts, [
        layout for table in tables if (layout := table.layout(text_offsets))[0]
    ]


def _start_table(
    scopes: list[_Scope], attributes: str, texts: list[str], tables: list[_Table]
) -> bool:
    """Open a table and return whether it is visible. Opening it between another table's cells closes that table."""
    if len(scopes) > 1 and scopes[-1].open_level < _CELL:
        scopes.pop().break_off(is_cut=False)
    is_visible = scopes[-1].start_element("table", attributes)
    scopes.append(_Table(texts, tables, is_visible))
    return is_visible


def _end_table(scopes: list[_Scope]) -> bool:
    return len(scopes) > 1 and scopes.pop().take(True, "table")


def _place(rows: list[list[tuple]]) -> Iterator[tuple]:
    """Assign each cell to the first free column in its row, and yield its grid bounds, tag and text range."""
    active_spans = []
    for top, cells in enumerate(rows):
        if active_spans and cells:
            active_spans = sorted(
                (span for span in active_spans if span[2] > top), reverse=True
            )
        left, n_pending = 0, len(active_spans)
        for tag, attributes, start, end in cells:
            while n_pending and active_spans[n_pending - 1][0] <= left:
                n_pending -= 1
                left = max(left, active_spans[n_pending][1])
            bottom, right = top + 1, left + 1
            if "span" in attributes:
                bottom = min(top + _parse_span(attributes, "rowspan"), len(rows))
                right = left + _parse_span(attributes, "colspan")
                active_spans.append((left, right, bottom))
            yield top, bottom, left, right, tag, start, end
            left = right


def _is_hidden(attributes: str) -> bool:
    return "style" in attributes and "display:none" in "".join(
        _get_attribute(attributes, "style").split()
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal ones to eight digits.

    Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
    """
    return unescape(_DECIMAL_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _get_attribute(attributes: str, attribute_name: str) -> str:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)
        if name == attribute_name
    )
    return _decode_entities(next(values, ""))


def _parse_span(attributes: str, name: str) -> int:
    match = _SPAN.fullmatch(_get_attribute(attributes, name))
    return int(match[1]) if match else 1
