"""Batch lookups of museums by city against the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.operators.enrichment import CITY
from footfall.operators.joins import join_dimension, prefilter_by_keys
from footfall.operators.loading import filter_by_years
from footfall.scratch import materialize

_REQUEST_KEY = (*CITY, "asked_year")
_RESPONSE_COLUMNS = (
    "museum_id",
    "name",
    "visitors_year",
    "visitors_count",
    "population",
)


def answer_requests(
    requests: DataFrame, cities: DataFrame, museums: DataFrame
) -> DataFrame:
    """Return one row per distinct request (``city``, ``country``, ``visitors_year``) and matching museum.

    Names are matched exactly, and a null year matches all years. An unmatched request yields one row with null
    response columns; requests with a null city or country are dropped. Only the requested years are read, unless
    a request has a null year.
    """
    keys = materialize(
        requests.select(*CITY, "visitors_year")
        .dropna(subset=CITY)
        .distinct()
        .toDF(*_REQUEST_KEY),
        "asked",
    )
    candidates = prefilter_by_keys(
        cities.withColumnsRenamed({"id": "city_id", "name": "city"}), keys.select(*CITY)
    )
    matched_cities = materialize(
        join_dimension(candidates, keys, CITY).withColumn(
            "visitors_year", col("asked_year")
        ),
        "located",
    )
    museums = museums.withColumnRenamed("id", "museum_id")
    matches = join_dimension(
        filter_by_years(museums, matched_cities),
        matched_cities,
        ["city_id", "visitors_year"],
    )
    all_year_requests = matched_cities.where(col("asked_year").isNull()).drop(
        "visitors_year"
    )
    if not all_year_requests.isEmpty():
        matches = matches.unionByName(
            join_dimension(museums, all_year_requests, ["city_id"])
        )
    matches = materialize(matches.select(*_REQUEST_KEY, *_RESPONSE_COLUMNS), "answers")
    return matches.unionByName(
        keys.subtract(matches.select(*_REQUEST_KEY).distinct()),
        allowMissingColumns=True,
    )
