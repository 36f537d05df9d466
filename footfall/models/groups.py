"""Grouped linear regressions: per country, per year on city totals, per museum, and on raw listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    lit,
    max_by,
    size,
    struct,
    try_add,
)

from footfall.config import ALIAS_RULES, AliasRule
from footfall.functions.columns import all_not_null
from footfall.models.features import X, Y
from footfall.models.regression import (
    TARGET_MOMENTS,
    with_constant_x_moments,
    fit_lines,
    lines_from_moments,
    moments,
    pool_moments,
    target_moments,
    with_linear_fit,
)
from footfall.models.scoring import grade, clamp_non_negative
from footfall.operators.attendance import city_yearly_totals
from footfall.operators.enrichment import (
    CITY,
    LOOKUP_KEY,
    MATCH_KEY,
    PlaceLookup,
    lookup_keys,
    match_keys,
    resolve_cities,
)
from footfall.operators.joins import join_dimension
from footfall.operators.nearby import surroundings
from footfall.operators.ordering import first_per_key
from footfall.scratch import materialize

MIN_YEARS_FOR_TREND = 3


def fit_country_lines(features: DataFrame) -> DataFrame:
    """Fit and grade a regression line per ``country``, plus a global line with a null country."""
    lines = lines_from_moments(features.rollup("country").agg(*moments()), ["country"])
    return lines.withColumn("grade", grade(col("r2")))


def fit_city_total_lines(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Regress total museum attendance per city on population, separately for each year."""
    totals = city_yearly_totals(museums, cities.where(col(X).isNotNull()))
    points = totals.withColumn(Y, col("visitors").cast("double"))
    return fit_lines(points, ["visitors_year"]).withColumnRenamed("n", "n_cities")


def fit_listing_line(
    cleaned: DataFrame, lookup: PlaceLookup, aliases: Sequence[AliasRule] = ALIAS_RULES
) -> DataFrame:
    """Fit a regression line to all cleaned listing rows whose city has a known population.

    All rows of a city have the same population, so they are aggregated by city before the lookup. The listing
    rows themselves are scanned once and never joined or shuffled.
    """
    cities = resolve_cities(
        cleaned.groupBy(*CITY).agg(*target_moments()), lookup, aliases
    )
    matched = cities.where(col(X).isNotNull()).select(X, *TARGET_MOMENTS)
    return lines_from_moments(
        pool_moments(with_constant_x_moments(materialize(matched, "cities"), col(X)))
    )


def compare_city_and_metro_fits(cleaned: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fit two regression lines to the same listing rows, one on city population and one on metro population.

    Each city resolves to the gazetteer place that enrichment uses for its population. Cities without
    coordinates are excluded.
    """
    places = gazetteer.where(all_not_null(CITY) & (col(X) > 0)).select(
        *match_keys(*CITY), (-col(X)).alias("smallness"), "place_id"
    )
    largest_first = ["smallness", "place_id"]
    cities = cleaned.where(all_not_null(CITY)).groupBy(*CITY).agg(*target_moments())
    city_keys = lookup_keys(cities).select(*cities.columns, *match_keys(*LOOKUP_KEY))
    matches = join_dimension(
        city_keys,
        first_per_key(places, MATCH_KEY, largest_first),
        MATCH_KEY,
        costly_facts=True,
    )
    best_matches = first_per_key(matches.drop(*MATCH_KEY), CITY, largest_first)
    areas = surroundings(gazetteer).select("place_id", "metro_population")
    enriched = materialize(
        join_dimension(
            best_matches.drop(*CITY), areas, ["place_id"], costly_facts=True
        ),
        "cities",
    )
    predictors = [(-col("smallness")).alias("city_population"), col("metro_population")]
    unpivoted = enriched.unpivot(list(TARGET_MOMENTS), predictors, "predictor", X)
    return lines_from_moments(
        pool_moments(with_constant_x_moments(unpivoted, col(X)), ["predictor"]),
        ["predictor"],
    )


def next_year_forecast(museums: DataFrame) -> DataFrame:
    """Extrapolate each museum's linear attendance trend to the year after its latest record."""
    year_col = "visitors_year"
    histories = museums.groupBy("city_id", "name").agg(
        *moments(x=year_col),
        size(collect_set(year_col)).alias("n_years"),
        max_by(Y, struct(year_col, bitwise_not("id"))).alias("last_count"),
    )
    forecast_year = try_add("max_x", lit(1))
    forecast = col("mean_y") + col("slope") * (forecast_year - col("mean_x"))
    return with_linear_fit(
        histories.where(col("n_years") >= MIN_YEARS_FOR_TREND)
    ).select(
        "city_id",
        "name",
        "n_years",
        forecast_year.alias("forecast_year"),
        "last_count",
        clamp_non_negative(forecast).alias("forecast"),
    )
