"""Attendance reports built from the warehouse tables: totals, top-k lists and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    grouping,
    lit,
    try_add,
    try_divide,
    when,
)

from footfall.functions.places import positive
from footfall.functions.text import null_if_empty
from footfall.operators.joins import join_dimension
from footfall.operators.loading import MUSEUM_KEY, with_city
from footfall.operators.ordering import cumulative_counts, first_per_key, top_per_group
from footfall.scratch import materialize


def museum_listing(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each museum row that has a matching city, with the city's name (null if empty) and population."""
    joined = with_city(museums.drop("visitors_year"), cities.drop("country"))
    return joined.select(
        "museum_id",
        col("name").alias("museum_name"),
        "visitors_count",
        null_if_empty(col("city")).alias("city_name"),
        "population",
    )


def city_museum_totals(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every city with its museum row count, total visitors and highest museum id."""
    totals = museums.groupBy("city_id").agg(
        F.count("*").alias("museum_rows"),
        F.sum("visitors_count").alias("visitors"),
        F.max("id").alias("last_museum_id"),
    )
    joined = cities.withColumnRenamed("id", "city_id").join(totals, "city_id", "left")
    return joined.fillna({"museum_rows": 0, "visitors": 0})


def city_yearly_totals(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Return ``n_museums`` and ``visitors`` per city and year. Aggregating before the join avoids key skew."""
    totals = museums.groupBy("city_id", "visitors_year").agg(
        F.count("*").alias("n_museums"),
        F.sum(col("visitors_count").cast("decimal(19)")).alias("visitors"),
    )
    return totals.join(
        cities.withColumnsRenamed({"id": "city_id", "name": "city"}), "city_id"
    )


def area_totals(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up yearly attendance by city, country and world, with visits per resident where population is known."""
    residents = positive(col("population"))
    group_cols = ["visitors_year", "country", "city"]
    level = (
        when(grouping("city") == 0, "CITY")
        .when(grouping("country") == 0, "COUNTRY")
        .otherwise("WORLD")
    )
    visits_with_known_population = F.sum(
        when(residents.isNotNull(), col("visitors"))
    ).cast("double")
    totals = (
        city_yearly_totals(museums, cities)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("area_level"),
            F.sum("n_museums").alias("n_museums"),
            F.sum("visitors").cast("bigint").alias("visitors"),
            F.sum(residents).alias("residents"),
            (visits_with_known_population / F.sum(residents)).alias(
                "visits_per_resident"
            ),
        )
    )
    return totals.select(
        "visitors_year", "area_level", "country", "city", *totals.columns[4:]
    )


def top_museums(museums: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most visited museums per country and year, with their share of the country's total."""
    group_cols = ["country", "visitors_year"]
    joined = with_city(museums, cities.drop("population"))
    top_k = top_per_group(
        joined, group_cols, [desc("visitors_count"), "museum_id"], k, "country_rank"
    )
    country_totals = joined.groupBy(*group_cols).agg(
        F.sum(col("visitors_count").cast("double")).alias("national")
    )
    share = try_divide("visitors_count", "national").alias("visitor_share")
    return top_k.join(country_totals, group_cols).select(
        *group_cols,
        "country_rank",
        "museum_id",
        "name",
        "city",
        "visitors_count",
        share
    )


def world_ranking(museums: DataFrame) -> DataFrame:
    """Rank museum rows globally per year, adding the previous year's count and rank and year-over-year growth."""
    join_keys = ("visitors_year", "smallness")
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    with_sort_key = museums.withColumn("smallness", bitwise_not("visitors_count"))
    ranks = cumulative_counts(with_sort_key, ["visitors_year"], "smallness").select(
        *join_keys, (col("n_below") + 1).alias("world_rank")
    )
    ranked = materialize(
        join_dimension(with_sort_key, ranks, join_keys).drop("smallness"), "ranked"
    )
    lagged = ranked.select(
        "city_id",
        try_add("visitors_year", lit(1)).alias("visitors_year"),
        "name",
        "id",
        col("visitors_count").alias("previous_count"),
        col("world_rank").alias("previous_rank"),
    )
    previous_year = first_per_key(lagged, MUSEUM_KEY, ["id"]).drop("id")
    growth = try_divide(
        col("visitors_count").cast("double") - col("previous_count"), "previous_count"
    )
    return join_dimension(ranked, previous_year, MUSEUM_KEY, "left").select(
        col("id").alias("museum_id"),
        "visitors_year",
        "visitors_count",
        "world_rank",
        "previous_count",
        "previous_rank",
        growth.alias("growth"),
    )


def find_outlier_counts(
    museums: DataFrame, factor: float = 5, min_years: int = 3
) -> DataFrame:
    """Return the visitor counts that are more than ``factor`` times above or below the museum's median yearly count.

    These outliers usually come from an extra or missing digit. Years with a count of 0 are closures and are ignored.
    """
    open_museums = museums.where(col("visitors_count") > 0)
    # Deduplicate so that each museum's window partition has at most one row per year.
    deduplicated = first_per_key(open_museums, MUSEUM_KEY, ["id"])
    museum_window = Window.partitionBy("city_id", "name")
    with_stats = deduplicated.withColumns(
        {
            "n_years": F.count("*").over(museum_window),
            "usual_count": F.median("visitors_count").over(museum_window),
        }
    )
    count = col("visitors_count")
    median = col("usual_count")
    is_outlier = (count > median * float(factor)) | (median > count * float(factor))
    return with_stats.where((col("n_years") >= min_years) & is_outlier).select(
        col("id").alias("museum_id"),
        "name",
        "city_id",
        "visitors_year",
        count,
        median,
        (count / median).alias("ratio"),
    )
