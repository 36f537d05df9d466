"""Single-pass least-squares linear regression using mergeable, numerically stable aggregates."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    struct,
    try_divide,
    when,
)

from footfall.models.features import X, Y
from footfall.operators.joins import join_dimension

MIN_POINTS = 2
TARGET_MOMENTS = ("n", "mean_y", "syy", "min_y", "max_y")

# Below this fraction of the total variance, the unexplained variance is lost to rounding error in the moments.
_NEAR_PERFECT_FIT_TOLERANCE = 1e-6
# Residuals this small relative to the values are treated as floating-point noise.
_ROUNDING_TOLERANCE = 1e-14


class Line(NamedTuple):
    """A regression line: visitors = intercept + slope * population."""

    intercept: float
    slope: float

    def at(self, x: Column) -> Column:
        return self.intercept + self.slope * x

    def __str__(self) -> str:
        return f"{Y} = {self.intercept:.2f} {self.slope:+.6g} * {X}"


def target_moments(y: str = Y) -> list[Column]:
    """Return the subset of ``moments`` that does not depend on x."""
    aggregates = (count("*"), avg(y), regr_syy(y, y), F.min(y), F.max(y))
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, TARGET_MOMENTS)
    ]


def moments(x: str = X, y: str = Y) -> list[Column]:
    """Return the aggregates required by ``with_linear_fit``. Neither column may contain nulls."""
    return [
        *target_moments(y),
        avg(x).alias("mean_x"),
        regr_sxx(y, x).alias("sxx"),
        regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    ]


def with_constant_x_moments(groups: DataFrame, x: Column) -> DataFrame:
    """Add the x moments to rows of ``target_moments``, given that ``x`` is constant within each group."""
    return groups.withColumns(
        {
            "mean_x": x.cast("double"),
            "min_x": x,
            "max_x": x,
            "sxx": lit(0),
            "sxy": lit(0),
        }
    )


def pool_moments(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial ``moments`` into one row per group, weighted by ``n``. ``partials`` is scanned twice."""
    n = col("n")
    weighted_means = struct(
        *((F.sum(n * col(f"mean_{axis}")) / F.sum(n)).alias(axis) for axis in "xy")
    )
    group_means = partials.groupBy(*by).agg(weighted_means.alias("centre"))
    joined = (
        join_dimension(partials, group_means, by)
        if by
        else partials.withColumn("centre", group_means.scalar())
    )
    dx, dy = (col(f"mean_{axis}") - col("centre")[axis] for axis in "xy")
    return joined.groupBy(*by).agg(
        F.sum(n).alias("n"),
        *(first(col("centre")[axis]).alias(f"mean_{axis}") for axis in "xy"),
        F.sum(col("sxx") + n * dx * dx).alias("sxx"),
        F.sum(col("sxy") + n * dx * dy).alias("sxy"),
        F.sum(col("syy") + n * dy * dy).alias("syy"),
        *(F.min(f"min_{axis}").alias(f"min_{axis}") for axis in "xy"),
        *(F.max(f"max_{axis}").alias(f"max_{axis}") for axis in "xy"),
    )


def with_linear_fit(summary: DataFrame) -> DataFrame:
    """Add ``intercept``, ``slope`` and the in-sample ``r2`` to rows of ``moments``.

    A constant x gives a horizontal line through the mean, and a constant y gives a perfect fit. Both cases are
    detected by comparing min and max, because the computed variance may not be exactly zero.
    """
    is_constant_x, is_constant_y = (
        col(f"min_{axis}") == col(f"max_{axis}") for axis in "xy"
    )
    slope = when(is_constant_x | is_constant_y | (col("sxx") == 0), 0.0).otherwise(
        col("sxy") / col("sxx")
    )
    r2 = least(try_divide(slope * col("sxy"), "syy"), lit(1.0))
    return summary.withColumns(
        {
            "intercept": when(is_constant_y, col("min_y")).otherwise(
                col("mean_y") - slope * col("mean_x")
            ),
            "slope": slope,
            "r2": when(is_constant_y, 1.0).otherwise(F.abs(r2)),
        }
    )


def lines_from_moments(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``intercept``, ``slope`` and ``r2`` for each row of ``moments`` with ``n >= MIN_POINTS``."""
    return with_linear_fit(summary.where(col("n") >= MIN_POINTS)).select(
        *by, "n", "intercept", "slope", "r2"
    )


def fit_lines(
    points: DataFrame, by: Sequence[str] = (), x: str = X, y: str = Y
) -> DataFrame:
    """Fit one regression line per group. Also supports streaming DataFrames."""
    return lines_from_moments(points.groupBy(*by).agg(*moments(x, y)), by)


def fit_summary(features: DataFrame) -> Row:
    """Fit a line to all rows and collect its moments and coefficients as a single Row."""
    return with_linear_fit(features.agg(*moments())).first()


def line_from_summary(summary: Row) -> Line:
    return Line(summary.intercept, summary.slope)


def residual(summary: Row) -> Column:
    """Return actual minus fitted, using mean-centred values to avoid catastrophic cancellation."""
    return (col(Y) - summary.mean_y) - summary.slope * (col(X) - summary.mean_x)


def squared_error(features: DataFrame, summary: Row) -> float:
    """Return the sum of squared residuals. Only a near-perfect fit requires another pass over the data."""
    if summary.r2 < 1 - _NEAR_PERFECT_FIT_TOLERANCE:
        return summary.syy * (1 - summary.r2)
    sse = features.agg(F.sum(residual(summary) ** 2)).first()[0]
    max_magnitude = max(
        map(abs, (summary.min_y, summary.max_y, summary.slope * summary.mean_x))
    )
    return (
        sse if math.sqrt(sse / summary.n) > _ROUNDING_TOLERANCE * max_magnitude else 0.0
    )
