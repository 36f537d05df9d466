"""Entity resolution for cities stored under different names, and the resulting deduplication of their museums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from footfall.functions.columns import all_not_null
from footfall.operators.enrichment import (
    CITY,
    LOOKUP_KEY,
    MATCH_KEY,
    lookup_keys,
    match_keys,
)
from footfall.operators.joins import join_dimension
from footfall.operators.loading import MUSEUM_KEY
from footfall.operators.ordering import first_per_key
from footfall.scratch import materialize

_PREFERENCE_ORDER = ("smallness", "place_id")


def with_surviving_city(cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each city with its matched place's population and, as ``replaced_by``, the lowest city id for that place.

    A city resolves to the most populous place that matches any part of its name. Unmatched cities are unchanged.
    """
    populated_places = gazetteer.where(all_not_null(CITY) & (col("population") > 0))
    candidates = populated_places.select(
        *match_keys(*CITY), (-col("population")).alias("smallness"), "place_id"
    )
    city_keys = lookup_keys(
        cities.select("id", col("name").alias("city"), "country")
    ).select("id", *match_keys(*LOOKUP_KEY))
    matches = join_dimension(
        city_keys,
        first_per_key(candidates, MATCH_KEY, _PREFERENCE_ORDER),
        MATCH_KEY,
        costly_facts=True,
    )
    best_matches = materialize(
        first_per_key(matches.drop(*MATCH_KEY), ["id"], _PREFERENCE_ORDER), "places"
    )
    survivors = best_matches.groupBy("place_id").agg(F.min("id").alias("replaced_by"))
    population = coalesce(-col("smallness"), "population")
    survivor_id = coalesce("replaced_by", "id")
    resolved = cities.join(
        join_dimension(best_matches, survivors, ["place_id"]), "id", "left"
    )
    return resolved.select(
        "id",
        "name",
        "country",
        population.alias("population"),
        survivor_id.alias("replaced_by"),
    )


def with_surviving_museum(museums: DataFrame, cities: DataFrame) -> DataFrame:
    """Remap museums to their surviving cities, then add each key's lowest id (``replaced_by``) and ``n_records``."""
    city_id_mapping = (
        cities.where(col("id") != col("replaced_by"))
        .select("id", "replaced_by")
        .toDF("city_id", "new_city_id")
    )
    remapped = join_dimension(museums, city_id_mapping, ["city_id"], "left").withColumn(
        "city_id", coalesce("new_city_id", "city_id")
    )
    remapped = remapped.select(*museums.columns)
    key_stats = remapped.groupBy(*MUSEUM_KEY).agg(
        F.min("id").alias("replaced_by"), count("*").alias("n_records")
    )
    duplicate_keys = materialize(key_stats.where(col("n_records") > 1), "keys")
    resolved = join_dimension(
        remapped, duplicate_keys, MUSEUM_KEY, "left", counted_in="n_records"
    )
    return resolved.withColumn("replaced_by", coalesce("replaced_by", "id")).fillna(
        {"n_records": 1}
    )
