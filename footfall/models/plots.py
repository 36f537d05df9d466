"""Datasets for the diagnostic plots, ready to render with any charting tool."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    stddev,
)

from footfall.functions.numbers import round_half_even
from footfall.models.features import X, Y
from footfall.operators.frames import summary_table
from footfall.operators.ordering import number_rows

AXIS_PADDING = Fraction(1, 10)
LIMITS_SCHEMA = "x_low double, x_high double, y_low double, y_high double"


class Axes(NamedTuple):
    """Exact axis limits for the scatter plot of population (x) against visitors (y)."""

    x_low: Fraction
    x_high: Fraction
    y_low: Fraction
    y_high: Fraction

    @classmethod
    def around(cls, x_min: int, x_max: int, y_min: int, y_max: int) -> "Axes":
        """Pad each axis on both sides by 10% of its range, clamping the lower y limit at zero."""
        x_pad = AXIS_PADDING * (x_max - x_min)
        y_pad = AXIS_PADDING * (y_max - y_min)
        return cls(
            x_min - x_pad, x_max + x_pad, max(y_min - y_pad, Fraction(0)), y_max + y_pad
        )

    def as_doubles(self) -> dict[str, float]:
        return {name: float(limit) for name, limit in self._asdict().items()}


def padded_axes(features: DataFrame) -> Axes | None:
    """Return padded axis limits covering all rows, or None if ``features`` is empty."""
    bounds = features.agg(F.min(X), F.max(X), F.min(Y), F.max(Y)).first()
    return None if bounds[0] is None else Axes.around(*bounds)


def axis_limits(features: DataFrame) -> DataFrame:
    """Return ``padded_axes`` as a single-row DataFrame, or an empty one if ``features`` is empty."""
    axes = padded_axes(features)
    return summary_table(
        features.sparkSession, [axes.as_doubles()] if axes else [], LIMITS_SCHEMA
    )


def density_grid(features: DataFrame, bins: int = 100) -> DataFrame:
    """Compute a 2D histogram over the padded axes, so the scatter plot scales to any number of points."""
    axes = padded_axes(features) or Axes(*[Fraction(0)] * 4)
    counts = features.groupBy(
        _bin_index(col(X), axes.x_low, axes.x_high, bins).alias("x_bin"),
        _bin_index(col(Y), axes.y_low, axes.y_high, bins).alias("y_bin"),
    ).agg(count("*").alias("n"))
    return counts.withColumns(
        {name: lit(limit) for name, limit in axes.as_doubles().items()}
    )


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """Return each row's actual count, prediction (unrounded and rounded half to even) and residual."""
    return scored.select(
        "museum_id",
        X,
        col(Y).alias("actual_visitors"),
        "prediction",
        round_half_even(col("prediction")).alias("predicted_visitors"),
        "residual",
    )


def line_points(scored: DataFrame) -> DataFrame:
    """Return the predictions, numbered in population order."""
    numbered = number_rows(
        scored.select(X, "museum_id", "prediction"), [X, "museum_id"], "point_no"
    )
    return numbered.rows.select("point_no", X, "prediction")


def residuals_by_band(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Summarise residual bias and spread in equal-frequency bands ordered by prediction."""
    order_by = ["prediction", "museum_id"]
    numbered, row_count = number_rows(
        scored.select(*order_by, "residual"), order_by, "position"
    )
    band = expr(f"({bands} * (position - 1)) div {max(row_count, 1)} + 1").cast("int")
    return numbered.groupBy(band.alias("band")).agg(
        count("*").alias("n"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        avg("residual").alias("mean_residual"),
        stddev("residual").alias("residual_std"),
        avg(F.abs("residual")).alias("mae"),
    )


def _bin_index(value: Column, low: Fraction, high: Fraction, bins: int) -> Column:
    """Compute the bin index with integer arithmetic, because floating point misassigns values on bin edges."""
    if high <= low:
        return lit(0).cast("int")
    scale = AXIS_PADDING.denominator
    start, width = int(low * scale), int((high - low) * scale)
    fits_bigint = 2 * bins * scale * (abs(start) + width) < 2**63
    dtype = "bigint" if fits_bigint else "decimal(38)"
    start, width = (lit(str(constant)).cast(dtype) for constant in (start, width))
    index = call_function(
        "div", bins * greatest(value.cast(dtype) * scale - start, lit(0)), width
    )
    return least(index, lit(bins - 1)).cast("int")
