"""Expressions for locating columns by name in each table's header array."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    lit,
    nullif,
    transform,
    translate,
)

from footfall.functions.text import match_key


def normalize_headers(headers: Column) -> Column:
    """Trim and lowercase each header and replace spaces with underscores. Nulls become empty values."""
    return transform(
        coalesce(headers, array().cast("array<string>")),
        lambda header: translate(match_key(coalesce(header, lit(""))), " ", "_"),
    )


def find_column_index(normalized_headers: Column, keyword: str) -> Column:
    """Return the zero-based index of the first header equal to ``keyword``, or else the first one containing it."""
    return coalesce(
        _index_of(normalized_headers, keyword),
        _index_of(
            transform(normalized_headers, lambda header: header.contains(keyword)), True
        ),
    )


def find_visitors_column_index(normalized_headers: Column, year: int) -> Column:
    """Return the zero-based index of the attendance column.

    Prefers ``visitors_in_<year>``, then ``visitors``, then a header containing "visitors" and the year or "year".
    """
    annual_visitors_mask = transform(
        normalized_headers,
        lambda header: header.contains("visitors")
        & (header.contains(str(year)) | header.contains("year")),
    )
    return coalesce(
        _index_of(normalized_headers, f"visitors_in_{year}"),
        _index_of(normalized_headers, "visitors"),
        _index_of(annual_visitors_mask, True),
    )


def _index_of(values: Column, value: str | bool) -> Column:
    return nullif(array_position(values, value).cast("int") - 1, lit(-1))
