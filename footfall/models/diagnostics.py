"""Diagnostics for the population regression: influence, leave-one-city-out cross-validation and bootstrapping."""

import math
from dataclasses import replace
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    percentile,
    sequence,
    stddev,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.models.features import X, Y, draw
from footfall.models.regression import MIN_POINTS, fit_summary, residual, squared_error
from footfall.models.scoring import clamp_non_negative
from footfall.operators.frames import empty_table, union_all
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import OrderedGroups
from footfall.scratch import materialize

# Threshold for treating leverage as exactly 1, allowing for floating-point error.
_FULL_LEVERAGE = 1 - 1e-12


def influential_points(features: DataFrame) -> DataFrame:
    """Return the observations whose Cook's distance for the least-squares fit exceeds 4 / n."""
    fit = fit_summary(features)
    sse = (
        squared_error(features, fit)
        if fit.n > MIN_POINTS and fit.min_x < fit.max_x and fit.sxx
        else 0
    )
    if not sse:
        schema = (
            "museum_id bigint, residual double, leverage double, cooks_distance double"
        )
        return empty_table(features.sparkSession, schema)
    error = col("residual")
    leverage = col("leverage")
    influence_df = features.select(
        "museum_id",
        residual(fit).alias("residual"),
        (1 / fit.n + (col(X) - fit.mean_x) ** 2 / fit.sxx).alias("leverage"),
    )
    cooks_distance = try_divide(
        error**2 * leverage, 2 * sse / (fit.n - 2) * (1 - leverage) ** 2
    )
    return influence_df.withColumn("cooks_distance", cooks_distance).where(
        (leverage < _FULL_LEVERAGE) & (col("cooks_distance") > 4 / fit.n)
    )


def leave_one_city_out(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """For each city, return the regression fitted on all other cities and its mean absolute error on that city.

    Each fit is derived from prefix and suffix sums over the other cities, rather than by refitting or subtracting
    from a total. This keeps even a dominant city from affecting its own fit through rounding error.
    """
    totals_df = museums.groupBy("city_id").agg(
        count("*").alias("n"), F.sum(col(Y).cast("decimal(19)")).alias(Y)
    )
    population_df = cities.where(col(X).isNotNull()).select(
        col("id").alias("city_id"), X
    )
    city_stats_df = materialize(totals_df.join(population_df, "city_id"), "cities")

    # Center populations on the training city with the most rows to keep the sums of squares well conditioned.
    top_cities = city_stats_df.orderBy(desc("n"), "city_id").take(2)
    if len(top_cities) < 2:
        schema = "city_id bigint, n bigint, intercept double, slope double, prediction double, mae double"
        return empty_table(museums.sparkSession, schema)
    is_largest = col("city_id") == top_cities[0].city_id
    train_sums_df = union_all(
        [
            _with_prefix_suffix_sums(city_stats_df, top_cities[0][X]).where(
                ~is_largest
            ),
            _with_other_city_sums(
                city_stats_df.where(is_largest),
                city_stats_df.where(~is_largest),
                top_cities[1][X],
            ),
        ]
    )

    n, sum_d, sum_y, sum_dd, sum_dy = (col("sums")[i] for i in range(5))
    mean_d = sum_d / n
    mean_y = sum_y / n
    slope = col("slope")
    sxx = sum_dd - sum_d * mean_d
    sxy = sum_dy - sum_d * mean_y
    fits_df = train_sums_df.where(n >= MIN_POINTS).withColumn(
        "slope", when(sxx > 0, sxy / sxx).otherwise(0.0)
    )
    fits_df = fits_df.select(
        "city_id",
        "n",
        (mean_y - slope * (col("centre") + mean_d)).alias("intercept"),
        slope,
        clamp_non_negative(
            mean_y + slope * (_centered_population(col("centre")) - mean_d)
        ).alias("prediction"),
    )
    fits_df = materialize(fits_df, "lines")
    validation_df = join_dimension(
        museums.select("city_id", Y), fits_df, ["city_id"], counted_in="n"
    )
    return validation_df.groupBy(*fits_df.columns).agg(
        avg(F.abs(col(Y) - col("prediction"))).alias("mae")
    )


def slope_interval(
    features: DataFrame, n_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Return the slope with its bootstrap standard error and 95% confidence interval; empty if population is constant.

    Uses the Poisson bootstrap. Each row's weight in each resample is derived from a hash of its id, so
    all resamples are aggregated in one pass and the result is deterministic.
    """
    fit = fit_summary(features)
    if fit.min_x == fit.max_x:
        schema = (
            "n bigint, slope double, std_error double, ci_low double, ci_high double"
        )
        return empty_table(features.sparkSession, schema)
    centered_df = features.select(
        draw(seed).alias("draw"),
        (col(X) - fit.mean_x).alias("d"),
        residual(fit).alias("e"),
    )
    weight = col("weight")
    d = col("d")
    e = col("e")
    resampled_df = (
        centered_df.withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("draw", xxhash64("draw", "resample"))
        .withColumn("weight", _uniform_to_poisson(col("draw")))
        .where(weight > 0)
    )

    def comoment(a: Column, b: Column) -> Column:
        return F.sum(weight * a * b) - F.sum(weight * a) * F.sum(weight * b) / F.sum(
            weight
        )

    bootstrap_slope = when(
        F.min(d) < F.max(d), fit.slope + try_divide(comoment(d, e), comoment(d, d))
    )
    return (
        resampled_df.groupBy("resample")
        .agg(bootstrap_slope.alias("refitted"))
        .agg(
            lit(fit.n).cast("bigint").alias("n"),
            lit(fit.slope).alias("slope"),
            stddev("refitted").alias("std_error"),
            percentile("refitted", 0.025).alias("ci_low"),
            percentile("refitted", 0.975).alias("ci_high"),
        )
    )


def _with_prefix_suffix_sums(city_stats_df: DataFrame, center: int) -> DataFrame:
    """Add each city's ``sums`` over all preceding and following cities, and the ``centre`` used to compute them."""
    ordered = OrderedGroups.of(city_stats_df, [], ["city_id"])
    running_sums = {
        f"{side}_{i}": replace(
            ordered.running_sum(term), inclusive=False, backward=side == "after"
        )
        for i, term in enumerate(_power_sums(center))
        for side in ("before", "after")
    }
    sums = array(
        *(
            zeroifnull(prefix) + zeroifnull(suffix)
            for prefix, suffix in batched(running_sums, 2)
        )
    )
    return (
        ordered.with_columns(**running_sums)
        .rows.withColumns({"sums": sums, "centre": lit(center)})
        .drop(*running_sums)
    )


def _with_other_city_sums(
    city_df: DataFrame, other_cities_df: DataFrame, center: int
) -> DataFrame:
    sums_df = other_cities_df.agg(array(*map(F.sum, _power_sums(center))))
    return city_df.withColumns({"sums": sums_df.scalar(), "centre": lit(center)})


def _power_sums(center: int) -> list[Column]:
    """Return a city's contribution to n, sum(d), sum(y), sum(d^2) and sum(d * y), where d = population - ``center``."""
    n = col("n").cast("double")
    d = _centered_population(lit(center))
    sum_y = col(Y).cast("double")
    return [n, n * d, sum_y, n * d * d, d * sum_y]


def _centered_population(center: Column) -> Column:
    return (col(X).cast("decimal(20)") - center).cast("double")


def _uniform_to_poisson(uniform: Column, max_count: int = 12) -> Column:
    """Convert a uniform bigint to a Poisson count with mean 1. The probability of exceeding 12 is below 1e-10."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(max_count))
    cases = (
        when(uniform < int((probability - 0.5) * 2**64), float(k))
        for k, probability in enumerate(cdf)
    )
    return coalesce(*cases, lit(float(max_count)))
