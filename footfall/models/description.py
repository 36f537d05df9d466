"""Descriptive statistics for the features: profiling, quantiles and correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    create_map,
    explode,
    floor,
    inline,
    lit,
    log,
    map_from_arrays,
    nvl,
    percentile_approx,
    stddev,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from footfall.models.features import FEATURE_COLUMNS, X, Y
from footfall.operators.frames import summary_table
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import cumulative_counts
from footfall.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TAIL_PERCENTILES = (1, 25, 50, 75, 99)

# The approximate percentile sketch has a relative rank error of at most 1 / accuracy.
SKETCH_ACCURACY = 5_000

# The sketch stores doubles, which lose integer precision above this value.
_MAX_SAFE_INTEGER = 2**53 - 1

_STATISTICS_SCHEMA = (
    "column_name string, data_type string, n bigint, mean_value double, std_dev double, "
    "min_value bigint, max_value bigint"
)


def column_statistics(features: DataFrame) -> DataFrame:
    """Return one row per feature column, even for empty input: type, count, mean, sample stddev, min and max."""
    return features.agg(column_statistics_agg(features).alias("rows")).select(
        inline("rows")
    )


def column_statistics_agg(features: DataFrame) -> Column:
    """Build the ``column_statistics`` rows as one aggregate expression, so it can share a scan with others."""
    stats_structs = (
        struct(
            lit(name),
            lit(dtype),
            count(name),
            avg(name),
            stddev(name),
            F.min(name),
            F.max(name),
        )
        for name, dtype in features.select(*FEATURE_COLUMNS).dtypes
    )
    return array(*(row.cast(f"struct<{_STATISTICS_SCHEMA}>") for row in stats_structs))


def profile_features(
    features: DataFrame, precomputed_stats: Sequence[Row] = ()
) -> DataFrame:
    """Return ``column_statistics`` (or ``precomputed_stats``, if given) with exact, linearly interpolated quartiles.

    Spark's ``percentile`` collects all distinct values in one task. This keeps them range-partitioned instead.
    """
    stats = [
        row.asDict()
        for row in precomputed_stats or column_statistics(features).collect()
    ]
    count_map = create_map(
        *(lit(row[field]) for row in stats for field in ("column_name", "n"))
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("n_below") <= position, col("value"))).cast("double")

    def quantile(fraction: float) -> Column:
        position = (count_map[col("column_name")] - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    values_df = features.unpivot(
        [], list(FEATURE_COLUMNS), "column_name", "value"
    ).dropna()
    quartiles_df = (
        cumulative_counts(values_df, ["column_name"], "value")
        .groupBy("column_name")
        .agg(*(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()))
    )
    stats_df = summary_table(features.sparkSession, stats, _STATISTICS_SCHEMA)
    return stats_df.join(quartiles_df, "column_name", "left").select(
        *stats_df.columns[:-1], *QUARTILES, "max_value"
    )


def transpose_profile(profile_df: DataFrame) -> DataFrame:
    """Pivot the output of ``profile_features`` to one row per statistic and one column per feature."""
    stat_columns = [
        col(name).cast("double")
        for name in profile_df.drop("column_name", "data_type").columns
    ]
    long_df = profile_df.unpivot("column_name", stat_columns, "statistic", "value")
    return (
        long_df.groupBy("statistic")
        .pivot("column_name", list(FEATURE_COLUMNS))
        .max("value")
    )


def approximate_percentiles(features: DataFrame) -> DataFrame:
    """Estimate quartiles and tail percentiles of both columns in one pass, per year and overall (null year)."""
    fractions = [percentile / 100 for percentile in TAIL_PERCENTILES]
    rollup_df = features.rollup("visitors_year").agg(
        count("*").alias("n"),
        *(
            percentile_approx(name, fractions, SKETCH_ACCURACY).alias(name)
            for name in FEATURE_COLUMNS
        ),
    )
    percentile_map = map_from_arrays(lit(list(TAIL_PERCENTILES)), "estimates")
    estimates_df = (
        rollup_df.unpivot(
            ["visitors_year", "n"], list(FEATURE_COLUMNS), "column_name", "estimates"
        )
        .select("*", explode(percentile_map).alias("percentile", "estimate"))
        .select("visitors_year", "column_name", "percentile", "n", "estimate")
    )
    estimates_df = materialize(estimates_df, "estimates")
    is_exact = col("estimate").between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER)
    if estimates_df.where(~is_exact).isEmpty():
        return estimates_df
    return estimates_df.where(is_exact).unionByName(
        _resolve_rounded_estimates(estimates_df.where(~is_exact), features)
    )


def _resolve_rounded_estimates(
    estimates_df: DataFrame, features: DataFrame
) -> DataFrame:
    """Replace each rounded estimate with the value at the target rank among those that round to the same double."""
    keys = estimates_df.drop("estimate").columns
    year = col("visitors_year").cast("string")
    value = col("value")
    estimate = col("estimate").cast("double")
    values_df = features.unpivot(
        "visitors_year", list(FEATURE_COLUMNS), "column_name", "value"
    ).select(explode(array(year, lit("all"))).alias("years"), "column_name", "value")
    joined_df = join_dimension(
        values_df,
        estimates_df.withColumn("years", nvl(year, lit("all"))),
        ["years", "column_name"],
    )
    # Collapse all lower values into a single null group, leaving at most 2,048 rows per estimate.
    candidate_value = when(value.cast("double") == estimate, value).alias("value")
    counts_df = (
        joined_df.where(value.cast("double") <= estimate)
        .groupBy(*keys, candidate_value)
        .count()
    )
    ranked_df = counts_df.withColumn(
        "rank", F.sum("count").over(Window.partitionBy(*keys).orderBy("value"))
    )
    reaches_rank = 100 * col("rank") >= col("percentile") * col("n")
    return ranked_df.groupBy(*keys).agg(
        coalesce(F.min(when(reaches_rank, value)), F.max(value)).alias("estimate")
    )


def yearly_correlation(features: DataFrame) -> DataFrame:
    """Compute yearly Pearson, log-Pearson and Spearman correlations and elasticity of attendance against population."""
    year_col = "visitors_year"
    points_df = materialize(
        features.where((col(X) > 0) & (col(Y) > 0)).select(year_col, X, Y), "points"
    )
    counts_df = cumulative_counts(
        points_df.unpivot([year_col], [X, Y], "column_name", "value"),
        ["column_name", year_col],
        "value",
    )
    average_rank = col("n_below") + (col("n_equal") + 1) / 2
    ranked_df = points_df
    for name in FEATURE_COLUMNS:
        rank_lookup_df = counts_df.where(col("column_name") == name).select(
            year_col, col("value").alias(name), average_rank.alias(f"{name}_rank")
        )
        ranked_df = join_dimension(
            ranked_df,
            rank_lookup_df,
            [year_col, name],
            costly_facts=ranked_df is not points_df,
        )

    def correlation(a: Column, b: Column) -> Column:
        return try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))

    log_x, log_y = log(X), log(Y)
    metrics = {
        "pearson": correlation(col(X), col(Y)),
        "log_pearson": correlation(log_x, log_y),
        "spearman": correlation(col(f"{X}_rank"), col(f"{Y}_rank")),
        "elasticity": try_divide(covar_pop(log_x, log_y), var_pop(log_x)),
    }
    has_variance = (F.min(X) < F.max(X)) & (F.min(Y) < F.max(Y))
    return ranked_df.groupBy(year_col).agg(
        count("*").alias("n"),
        *(when(has_variance, value).alias(name) for name, value in metrics.items()),
    )
