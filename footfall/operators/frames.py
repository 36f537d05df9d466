"""General DataFrame utilities: column validation, unions, size estimates and query plan tuning."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from footfall.functions.columns import literal_array


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that a step requires."""


def require_columns(rows: DataFrame, required: Iterable[str], step: str) -> None:
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise MissingColumnsError(
            f"{step} needs the columns {missing}, but the input has {rows.columns}"
        )


def other_columns(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in excluded]


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def summary_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a small, possibly empty, sequence of aggregation results."""
    df = spark.range(1, numPartitions=1).select(
        inline(literal_array(rows, f"struct<{schema}>"))
    )
    return df if rows else df.where(lit(False))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return summary_table(spark, [], schema)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, evaluating each expensive expression only once per row.

    Catalyst inlines the expressions of an ordinary projection into every downstream filter. It does
    not inline through a generator, and a single-row generator has negligible overhead.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is the file size for a scan but a large overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _sql_settings(rows).autoBroadcastJoinThreshold()


def shuffle_partitions(rows: DataFrame) -> int:
    return _sql_settings(rows).numShufflePartitions()


def repartition_if_small(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a small input by a unique key to parallelize expensive per-row work.

    An input with at least one file or split per core is returned unchanged, to avoid shuffling large tables.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = max(
        len(rows._jdf.inputFiles()),
        estimated_bytes(rows) // _sql_settings(rows).filesMaxPartitionBytes(),
    )
    return (
        rows if n_splits >= parallelism else rows.repartition(parallelism, *key_columns)
    )


def _sql_settings(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
