"""Expressions for profiling the tables found by ``parse_page`` and expanding their row and column spans.

A table's size is computed from its spans before anything is materialized. Grids are built from segments (the column
ranges between consecutive ``edges``), so a cell spanning a billion columns costs no more than any other.
Only ``expand_to_columns`` expands segments into individual columns.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    concat,
    element_at,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    nvl,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.columns import let, integer_divide
from footfall.functions.text import WHITE_SPACE, trim

# A materialized grid is a single value, and a task holds several copies of it. In addition to the text, each grid
# slot has a fixed byte overhead, plus the same overhead for every cell that covers it.
MAX_VALUE_BYTES, _SLOT_BYTES = 2**29, 16

_GAP = f"[{WHITE_SPACE}]{{2,}}|[\r\n]"


def profile_tables(page: Column, pattern: str) -> Column:
    """Return each table's ``n_header_rows``, ``n_rows`` (excluding headers), ``n_cols`` (as a double) and two flags.

    ``matched`` is true if any text in the table matches ``pattern``. ``is_oversized`` is true if the fully expanded
    table would exceed ``MAX_VALUE_BYTES``.
    """
    matches = array_compact(
        transform(page["texts"], lambda text, index: when(text.rlike(pattern), index))
    )

    def profile_table(table: Column, match_indices: Column) -> Column:
        first_text = table["first_text"]
        edges = table["edges"]
        n_header_rows = _count_header_rows(table)
        return struct(
            n_header_rows.alias("n_header_rows"),
            (table["n_rows"] - n_header_rows).alias("n_rows"),
            element_at(edges, -1).alias("n_cols"),
            exists(
                match_indices,
                lambda index: (index - first_text).between(0, table["n_texts"] - 1),
            ).alias("matched"),
            (
                ~_fits_size_limit(
                    table["cells"],
                    table["n_rows"],
                    edges,
                    lambda segment: get(edges, segment),
                )
            ).alias("is_oversized"),
        )

    return let(
        matches,
        lambda match_indices: transform(
            page["tables"], lambda table: profile_table(table, match_indices)
        ),
    )


def build_grid_rows(
    table: Column, texts: Column, top: Column, n_rows: Column
) -> Column:
    """Return ``n_rows`` rows starting at ``top``, with one text value per segment.

    Returns null if even this compact form exceeds ``MAX_VALUE_BYTES``. Where cells overlap, the earlier one takes
    precedence. Slots not covered by any cell contain an empty string.
    """

    def clip_to_row_range(cell: Column) -> Column:
        start = greatest(cell["top"] - top, lit(0))
        end = least(cell["bottom"] - top, n_rows)
        return cell.withField("top", start).withField("bottom", end)

    def build_rows(cells: Column) -> Column:
        n_segments = size(table["edges"]) - 1
        slots = _fill_grid_slots(cells, texts, n_rows, n_segments)
        row_starts = sequence(lit(1), n_rows * n_segments, n_segments)
        rows = let(
            slots,
            lambda slot_texts: transform(
                row_starts, lambda start: F.slice(slot_texts, start, n_segments)
            ),
        )
        within_limit = _fits_size_limit(
            cells, n_rows, table["edges"], lambda segment: segment.cast("double")
        )
        return when(n_rows == 0, array()).when(within_limit, rows)

    cells_in_range = F.filter(
        table["cells"],
        lambda cell: (cell["top"] < top + n_rows) & (cell["bottom"] > top),
    )
    return let(transform(cells_in_range, clip_to_row_range), build_rows)


def build_grid_headers(table: Column, texts: Column, n_header_rows: Column) -> Column:
    """Return each segment's header texts joined by spaces, or its first column index if there are no header rows."""
    first_columns = F.slice(table["edges"], 1, size(table["edges"]) - 1)

    def merge_header_rows(rows: Column) -> Column:
        def build_header(_: Column, segment: Column) -> Column:
            return array_join(transform(rows, lambda row: get(row, segment)), " ")

        return when(rows.isNotNull(), transform(first_columns, build_header))

    default_headers = first_columns.try_cast("array<bigint>").cast("array<string>")
    return when(n_header_rows == 0, default_headers).otherwise(
        let(build_grid_rows(table, texts, lit(0), n_header_rows), merge_header_rows)
    )


def expand_to_columns(row: Column, edges: Column) -> Column:
    """Expand a row from one value per segment to one value per column."""

    def expand_segment(text: Column, segment: Column) -> Column:
        return array_repeat(
            text, (get(edges, segment + 1) - get(edges, segment)).cast("int")
        )

    return when(size(row) == element_at(edges, -1), row).otherwise(
        flatten(transform(row, expand_segment))
    )


def _count_header_rows(table: Column) -> Column:
    """Count the ``thead`` rows, falling back to the leading rows with only header cells. Assumes row-major cells."""
    first_data_cell = get(
        table["cells"],
        array_position(table["cells"]["is_heading"], False).cast("int") - 1,
    )
    n_leading_rows = least(
        first_data_cell["top"], table["n_rows"] - table["n_foot_rows"]
    )
    return when(table["n_head_rows"] > 0, table["n_head_rows"]).otherwise(
        n_leading_rows
    )


def _fits_size_limit(
    cells: Column, n_rows: Column, edges: Column, get_offset: Callable[[Column], Column]
) -> Column:
    """Check whether a grid fits in ``MAX_VALUE_BYTES``. ``get_offset`` maps each segment to its starting column."""

    def add_cell_bytes(n_bytes: Column, cell: Column) -> Column:
        area = (get_offset(cell["right"]) - get_offset(cell["left"])) * (
            cell["bottom"] - cell["top"]
        )
        return n_bytes + area * (cell["n_bytes"] + _SLOT_BYTES)

    return (
        aggregate(
            cells, get_offset(size(edges) - 1) * n_rows * _SLOT_BYTES, add_cell_bytes
        )
        <= MAX_VALUE_BYTES
    )


def _fill_grid_slots(
    cells: Column, texts: Column, n_rows: Column, n_segments: Column
) -> Column:
    """Return the text of every grid slot in row-major order.

    Each cell emits a sort key, ``slot_index * key_stride + cell_index``, for every slot it covers. Every slot also
    gets a padding key that sorts after its cell keys, so a slot's lowest key identifies the earliest cell covering it,
    if any. Regular grids, whose cells map one-to-one to slots, skip this step.
    """
    key_stride = size(cells).cast("bigint") + 1
    n_slots = n_rows * n_segments

    def build_cell_keys(cell: Column, cell_index: Column) -> Column:
        def build_row_keys(row: Column) -> Column:
            start, end = (
                (row * n_segments + cell[side]) * key_stride
                for side in ("left", "right")
            )
            return sequence(start + cell_index, end - 1, key_stride)

        return flatten(
            transform(sequence(cell["top"], cell["bottom"] - 1), build_row_keys)
        )

    def deduplicate_by_slot(sorted_keys: Column) -> Column:
        def is_first_in_slot(key: Column, index: Column) -> Column:
            return (index == 0) | (
                integer_divide(key, key_stride)
                > integer_divide(get(sorted_keys, index - 1), key_stride)
            )

        return F.filter(sorted_keys, is_first_in_slot)

    def is_irregular(cell: Column, cell_index: Column) -> Column:
        spans_multiple_slots = (
            cell["bottom"] - cell["top"] + cell["right"] - cell["left"] > 2
        )
        return spans_multiple_slots | (
            cell["top"] * n_segments + cell["left"] != cell_index
        )

    def get_cell_text(cell: Column) -> Column:
        raw_text = array_join(
            F.slice(texts, cell["first_text"] + 1, cell["n_texts"]), ""
        )
        return regexp_replace(trim(raw_text), _GAP, " ")

    def assign_to_slots(cell_texts: Column) -> Column:
        padding_keys = sequence(key_stride - 1, n_slots * key_stride - 1, key_stride)
        slot_keys = let(
            sort_array(
                concat(flatten(transform(cells, build_cell_keys)), padding_keys)
            ),
            deduplicate_by_slot,
        )
        slot_texts = transform(
            slot_keys,
            lambda key: nvl(get(cell_texts, (key % key_stride).cast("int")), lit("")),
        )
        is_regular_grid = (size(cells) == n_slots) & (
            size(F.filter(cells, is_irregular)) == 0
        )
        return when(is_regular_grid, cell_texts).otherwise(slot_texts)

    return let(transform(cells, get_cell_text), assign_to_slots)
