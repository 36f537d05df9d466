"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    attendance,
    evaluation,
    listings,
    pages,
    populations,
    scrapes,
    streams,
    training,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    pages,
    scrapes,
    listings,
    populations,
    warehouse,
    attendance,
    training,
    evaluation,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
