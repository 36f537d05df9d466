"""General-purpose column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    transform,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where none of the given columns is null."""
    return all_of(col(name).isNotNull() for name in column_names)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array of numbers, strings or dicts from one JSON literal, avoiding a literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` and its nested lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a bigint."""
    return call_function("div", dividend, lit(divisor))
