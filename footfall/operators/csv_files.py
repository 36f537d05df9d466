"""Parse incoming CSV files, each with its own header. A file is accepted or rejected as a whole.

Both parsers return one row per record, with ``file_id``, ``record_no`` and the columns in ``column_types``, and one
row per rejected file, with its ``file_id`` and a ``reason``.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions import csv_text
from footfall.functions.columns import literal_array
from footfall.functions.numbers import parse_integer
from footfall.functions.text import null_if_missing
from footfall.operators.frames import with_columns_evaluated_once
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import OrderedGroups
from footfall.scratch import materialize

FILE_ORDER = ("file_id", "record_no")
OPTIONAL_COLUMN = "population"
EMPTY_FILE = "EMPTY_FILE"


def parse_whole_files(
    files_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse files that each fit in a single ``csv_text`` value, without a shuffle."""
    text = col("csv_text")
    tokenized_df = with_columns_evaluated_once(
        files_df.withColumn("csv_text", csv_text.strip_byte_order_mark(text)),
        is_closed=csv_text.quotes_are_closed(text),
        records=transform(csv_text.records(text), csv_text.fields),
    )
    shape_columns = {
        "header": get("records", 0),
        "widest": array_max(transform("records", size)),
    }
    valid_records = when(col("reason").isNull(), col("records"))
    records_df = _validate_headers(
        tokenized_df.withColumns(shape_columns), column_types
    ).select(
        "file_id",
        "reason",
        "positions",
        posexplode_outer(valid_records).alias("record_no", "fields"),
    )
    return _cast_fields(records_df, column_types)


def parse_lines(lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse files of any size from their lines (``file_id``, ``position``, ``line``), distributed across tasks."""
    ordered_lines = _with_quote_state(lines_df)
    is_closed = ~max_by("ends_inside", "position")
    files_df = materialize(
        ordered_lines.rows.groupBy("file_id").agg(is_closed.alias("is_closed")), "files"
    )

    # An unclosed quote would turn the rest of its file into one record, so exclude such files before collecting lines.
    valid_lines_df = join_dimension(
        _with_record_no(ordered_lines),
        files_df.where("is_closed"),
        ["file_id"],
        "left_semi",
    )
    text = array_join(
        sort_array(collect_list(struct("position", "line")))["line"], "\n"
    )
    fields = csv_text.fields(regexp_replace(text, r"\r\z", ""))
    records_df = materialize(
        valid_lines_df.groupBy(*FILE_ORDER).agg(fields.alias("fields")), "records"
    )

    shapes_df = records_df.groupBy("file_id").agg(
        min_by("fields", "record_no").alias("header"),
        F.max(size("fields")).alias("widest"),
    )
    validated_df = _validate_headers(
        files_df.join(shapes_df, "file_id", "left"), column_types
    ).select("file_id", "reason", "positions")
    validated_df = materialize(validated_df, "files")
    is_rejected = col("reason").isNotNull()
    valid_records_df = join_dimension(
        records_df, validated_df.where(~is_rejected), ["file_id"]
    )
    return _cast_fields(
        valid_records_df.unionByName(
            validated_df.where(is_rejected), allowMissingColumns=True
        ),
        column_types,
    )


def _with_quote_state(lines_df: DataFrame) -> OrderedGroups:
    """Flag whether each line ``starts_inside`` and ``ends_inside`` a quoted field.

    Each line is scanned from both possible start states. If the end states agree, the line resets the state;
    otherwise it preserves or toggles it. The state at any line follows from the last reset and the toggles since.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    end_states = {
        "from_outside": csv_text.ends_inside_quotes(col("line"), starts_inside=False),
        "from_inside": csv_text.ends_inside_quotes(col("line"), starts_inside=True),
    }
    ordered_lines = OrderedGroups.of(
        lines_df.withColumns(end_states), ["file_id"], ["position"]
    )
    toggle = (from_outside & ~from_inside).cast("int")
    with_toggles = ordered_lines.with_columns(flips=ordered_lines.running_sum(toggle))
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("int") + col("flips")
    )
    with_resets = with_toggles.with_columns(
        fixed=replace(with_toggles.latest(reset_offset), inclusive=False)
    )
    starts_inside = (coalesce("fixed", lit(0)) + col("flips") - toggle) % 2 == 1
    state = {
        "starts_inside": starts_inside,
        "ends_inside": when(starts_inside, from_inside).otherwise(from_outside),
    }
    return replace(
        with_resets, ranges=materialize(with_resets.ranges.withColumns(state), "lines")
    )


def _with_record_no(lines: OrderedGroups) -> DataFrame:
    """Assign ``record_no`` to lines. Each non-empty line that starts outside quotes begins a new record."""
    starts_record = ~col("starts_inside")
    record_lines = lines.where(~(starts_record & col("line").isin("", "\r")))
    numbered_lines = record_lines.with_columns(
        starts=record_lines.running_sum(starts_record.cast("int"))
    )
    return numbered_lines.rows.select(
        "file_id", "position", "line", (col("starts") - 1).alias("record_no")
    )


def _validate_headers(
    files_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Add the ``positions`` of the expected columns in each file's header, and its rejection ``reason``, if any."""
    expected_columns = literal_array(column_types, "string")
    missing_columns = array_remove(
        array_except(expected_columns, "header"), OPTIONAL_COLUMN
    )
    reason = (
        when(~col("is_closed"), "ENDS_INSIDE_QUOTES")
        .when(col("header").isNull(), EMPTY_FILE)
        .when(
            size(missing_columns) > 0,
            concat(lit("MISSING_COLUMNS: "), array_join(missing_columns, ", ")),
        )
        .when(col("widest") > size("header"), "RECORD_LONGER_THAN_HEADER")
    )
    positions = transform(
        expected_columns, lambda name: array_position("header", name).cast("int") - 1
    )
    unquoted_df = files_df.withColumn("header", transform("header", csv_text.unquote))
    return with_columns_evaluated_once(unquoted_df, reason=reason, positions=positions)


def _cast_fields(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Convert ``fields`` to typed columns, dropping the header (record 0) and keeping rows for rejected files."""
    field_columns = (
        get("fields", get("positions", index)).alias(name)
        for index, name in enumerate(column_types)
    )
    records_df = df.where(~col("record_no").eqNullSafe(0)).select(
        *FILE_ORDER, "reason", *field_columns
    )
    typed_columns = {
        name: (
            null_if_missing(col(name))
            if data_type == "string"
            else parse_integer(col(name), data_type)
        )
        for name, data_type in column_types.items()
    }
    return records_df.withColumns(
        {name: csv_text.unquote(col(name)) for name in column_types}
    ).withColumns(typed_columns)
