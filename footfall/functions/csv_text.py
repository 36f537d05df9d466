"""Expressions for parsing CSV text stored in a column.

Spark's ``from_csv`` parses a single record with a fixed schema. Each input file has its own header, and
records with too few or too many fields must be detected, so regular expressions are used instead.
A quote is special only at the start of a field. The patterns never backtrack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    return regexp_replace(text, r"\A\x{FEFF}", "")


def quotes_are_closed(text: Column) -> Column:
    return concat(text, lit("\n")).rlike(rf"\A(?:{_RECORD}\r?\n)*+\z")


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_inside else line
    return when(line.contains('"'), ~quotes_are_closed(text)).otherwise(starts_inside)


def records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines. Quoted line breaks are preserved."""
    lines = regexp_extract_all(concat(text, lit("\n")), lit(rf"\G({_RECORD})\r?\n"), 1)
    return array_remove(lines, "")


def fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
