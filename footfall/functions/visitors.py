"""Parse a listing's free-text visitor count cell, such as ``2,310,000 (2023)`` or ``1.7 million``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from footfall.functions.text import normalize_text

# The year is four digits in parentheses; the number is the first sequence of digits, commas and dots.
YEAR_PATTERN = r"\(([0-9]{4})\)"
NUMBER_PATTERN = r"[0-9,.]+"
MILLION_PATTERN = r"(?i)million"

_DECIMAL = r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def extract_year(cell: Column, default: int) -> Column:
    """Extract the year from a cell, falling back to ``default``. Citation markers must already be removed."""
    return when(
        cell.rlike(YEAR_PATTERN), regexp_extract(cell, YEAR_PATTERN, 1).cast("int")
    ).otherwise(default)


def extract_number_text(cell: Column) -> Column:
    """Extract the number from a cell as a string without commas. Citation markers must already be removed.

    Commas are thousands separators, unless the count is in millions, where they are decimal separators.
    """
    comma_replacement = when(cell.rlike(MILLION_PATTERN), ".").otherwise("")
    return replace(regexp_extract(cell, NUMBER_PATTERN, 0), lit(","), comma_replacement)


def parse_visitor_count(cell: Column, number_text: Column) -> Column:
    """Parse the visitor count as a double, given the result of ``extract_number_text`` for the cell.

    Returns null if the number has no digits or multiple decimal points.
    """
    # A failing try_cast throws inside Spark, which is far slower than checking first.
    return when(
        number_text.rlike(_DECIMAL),
        number_text.cast("double")
        * when(cell.rlike(MILLION_PATTERN), 1e6).otherwise(1.0),
    )


def cell_format_pattern(cell: Column) -> Column:
    """Return a cell's format mask, with 9 for each digit sequence: ``2,310,000[4] (2023)`` becomes ``9,9,9 (9)``."""
    return coalesce(regexp_replace(normalize_text(cell), "[0-9]+", "9"), lit(""))
