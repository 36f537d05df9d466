"""Integer conversions that return null instead of failing or overflowing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    rpad,
    substring_index,
    when,
)

BIGINT_BOUND = float(2**63)
BIGINT_DIGITS = 19

# A decimal number. Capture groups: sign, integer digits, fractional digits and exponent.
_DECIMAL = r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *\z"
# Fast path for the common format, which only needs truncating at the decimal point.
_PLAIN = r"\A[0-9]++(?:\.[0-9]*+)?\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double to bigint, returning null if it is NaN or out of range."""
    return when(F.abs(value) < BIGINT_BOUND, value.cast("bigint"))


def round_half_even(value: Column) -> Column:
    """Round to the nearest bigint with ties to even, returning null if out of range."""
    return truncate_to_bigint(rint(value))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ``81310``, ``81310.0`` or ``1.7e+06`` as an integer type, truncating toward zero.

    The exponent is applied by shifting the decimal point in the string, which avoids floating-point precision loss.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = regexp_replace(concat(integer_part, fraction), "^0+", "")
    shift = when(exponent == "", 0.0).otherwise(exponent.cast("double")) - length(
        fraction
    )
    width = least(greatest(length(digits) + shift, lit(0)), lit(BIGINT_DIGITS + 1))
    integer_text = when(text.rlike(_PLAIN), substring_index(text, ".", 1)).when(
        text.rlike(_DECIMAL),
        concat(sign, lit("0"), rpad(digits, width.cast("int"), "0")),
    )
    return integer_text.try_cast(data_type)
