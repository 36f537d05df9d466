"""Order-dependent operations that never shuffle a whole group, or the whole table, into a single task."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from footfall.functions.columns import literal_array
from footfall.operators.frames import other_columns
from footfall.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Rows with the same key that tie on ``order`` must be exact duplicates."""
    return _pick_per_key(df, keys, order, F.min, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key. Rows with the same key that tie on ``order`` must be exact duplicates."""
    return _pick_per_key(df, keys, order, F.max, max_by)


def _pick_per_key(df, keys, order, agg_fn, agg_by_fn) -> DataFrame:
    """Deduplicate with an aggregation, so each task reduces its rows to one per key before the shuffle."""
    value_cols = other_columns(df, *keys, *order)
    if len(order) == 1:
        # Without a struct in the buffer, Spark can use hash instead of sort aggregation for numeric columns.
        value_aggs = (agg_by_fn(name, order[0]).alias(name) for name in value_cols)
        return df.groupBy(*keys).agg(agg_fn(order[0]).alias(order[0]), *value_aggs)
    return (
        df.groupBy(*keys)
        .agg(agg_fn(struct(*order, *value_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so shuffle volume does not grow with group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> NumberedRows:
    """Assign consecutive row numbers starting at 1. ``order`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the row counts, one per shuffle
    partition, are collected to the driver to convert local positions into global row numbers.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed = materialize(
        ranges.withColumns({"_range": spark_partition_id(), name: position}), "numbered"
    )
    sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = get(literal_array(list(offsets), "bigint"), col("_range"))
    return NumberedRows(
        indexed.withColumn(name, offset + col(name)).drop("_range"), sum(sizes.values())
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's rows up to the current row.

    Attributes:
        value: Input expression to aggregate.
        fold: Aggregate function. It must also work on its own partial results, as sum and max do.
        merge: Binary equivalent of ``fold``, such as + or greatest.
        inclusive: Whether the window frame includes the current row.
        backward: Whether to accumulate from the group's last row instead of its first.
        finish: Converts the aggregate into the final result.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False
    finish: Callable[[Column], Column] = lambda aggregate: aggregate


@dataclass(frozen=True)
class OrderedGroups:
    """Running totals and lag/lead values within groups of any size.

    A regular window sorts each group in a single task. This class range-partitions by (group, order), so a
    large group spans many partitions, and evaluates the window within each one. Only a partition's first and
    last group can cross its boundaries. Their partial aggregates, at most two rows per shuffle partition, are
    accumulated and broadcast to subsequent partitions.
    """

    ranges: DataFrame
    n_ranges: int
    groups: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, groups: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition and materialize ``df``. ``order`` must have no ties within a group."""
        ranges = df.repartitionByRange(*groups, *order).withColumn(
            "_range", spark_partition_id()
        )
        materialized = materialize(ranges, "ordered")
        return cls(materialized, len(materialized.inputFiles()), groups, order)

    @classmethod
    def stored_in_order(
        cls, df: DataFrame, groups: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Order by materialized row position. Use for wide ``order`` columns or when ties may break arbitrarily."""
        ranges = df.repartitionByRange(*groups, *order).sortWithinPartitions(
            *groups, *order
        )
        position_cols = {
            "_range": spark_partition_id(),
            "_place": monotonically_increasing_id(),
        }
        materialized = materialize(ranges.withColumns(position_cols), "ordered")
        return cls(materialized, len(materialized.inputFiles()), groups, ["_place"])

    @property
    def rows(self) -> DataFrame:
        return self.ranges.drop("_range", "_place")

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, ranges=self.ranges.where(condition))

    def running_sum(self, value: Column) -> RunningAggregate:
        return RunningAggregate(value, F.sum, operator.add)

    def latest(self, value: Column) -> RunningAggregate:
        """Forward-fill with the last non-null value up to and including the current row."""
        return RunningAggregate(
            when(value.isNotNull(), self._placed(value)), F.max, greatest, finish=_value
        )

    def previous(self, value: Column) -> RunningAggregate:
        return RunningAggregate(
            self._placed(value), F.max, greatest, inclusive=False, finish=_value
        )

    def following(self, value: Column) -> RunningAggregate:
        return RunningAggregate(
            self._placed(value),
            F.min,
            least,
            inclusive=False,
            backward=True,
            finish=_value,
        )

    def with_columns(self, **columns: RunningAggregate) -> "OrderedGroups":
        partition_cols = ["_range", *self.groups]
        local_aggs = {
            name: spec.fold(spec.value).over(
                _window_frame(partition_cols, self.order, spec.backward, spec.inclusive)
            )
            for name, spec in columns.items()
        }
        if self.n_ranges > 1:
            # Hash partitioning would put several ranges of a large group into one task and leave others idle.
            repartitioned = self.ranges.repartitionById(self.n_ranges, "_range")
            df = self._add_other_ranges(repartitioned.withColumns(local_aggs), columns)
        else:
            df = self.ranges.withColumns(local_aggs)
        results = {name: spec.finish(col(name)) for name, spec in columns.items()}
        return replace(self, ranges=df.withColumns(results))

    def _add_other_ranges(
        self, df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        # A struct join key is null-safe and also works when there are no grouping columns.
        group_key = struct(lit(0).alias("_all"), *self.groups).alias("_group")
        partial_aggs = self.ranges.groupBy("_range", *self.groups).agg(
            *(spec.fold(spec.value).alias(name) for name, spec in columns.items())
        )
        agg_struct = struct(group_key, *columns)
        boundaries = (
            partial_aggs.groupBy("_range")
            .agg(
                array_distinct(array(F.min(agg_struct), F.max(agg_struct))).alias(
                    "edges"
                )
            )
            .select("_range", inline("edges"))
        )

        def build_carry(name: str, spec: RunningAggregate) -> Column:
            preceding = _window_frame(
                ["_group"], ["_range"], spec.backward, inclusive=False
            )
            return when(
                count(name).over(preceding) > 0, spec.fold(col(name)).over(preceding)
            ).alias(name)

        carry = boundaries.select(
            "_range",
            "_group",
            struct(*starmap(build_carry, columns.items())).alias("_carry"),
        )
        joined = df.select("*", group_key).join(
            broadcast(carry), ["_range", "_group"], "left"
        )
        merged = {
            name: _merge_aggregates(col("_carry")[name], col(name), spec)
            for name, spec in columns.items()
        }
        return joined.withColumns(merged).drop("_group", "_carry")

    def _placed(self, value: Column) -> Column:
        return struct(*self.order, value.alias("_value"))


def cumulative_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Count the rows equal to (``n_equal``) and below (``n_below``) each distinct ``value`` within a group.

    The counts give exact ranks and quantiles. Aggregating first reduces even a frequent value to a single row.
    """
    counts = OrderedGroups.of(
        df.groupBy(*groups, value).agg(count("*").alias("n_equal")), groups, [value]
    )
    running_totals = counts.with_columns(
        n_below=counts.running_sum(col("n_equal"))
    ).rows
    return running_totals.withColumn("n_below", col("n_below") - col("n_equal"))


def _value(placed: Column) -> Column:
    return placed["_value"]


def _window_frame(
    groups: Sequence[str], order: Sequence[str], backward: bool, inclusive: bool
) -> WindowSpec:
    window = Window.partitionBy(*groups).orderBy(*map(desc if backward else asc, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _merge_aggregates(left: Column, right: Column, spec: RunningAggregate) -> Column:
    return coalesce(spec.merge(left, right), left, right)
