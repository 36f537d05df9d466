"""Enrich museum rows with city population.

Each distinct (city, country) is resolved once: alias rules and comma splitting produce the places to look up,
and the most populous one represents the city. The caller supplies the population source.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    struct,
    when,
)

from footfall.config import ALIAS_RULES, AliasRule
from footfall.functions import places
from footfall.functions.columns import all_not_null, total
from footfall.functions.text import match_key
from footfall.operators.joins import join_dimension, prefilter_by_keys
from footfall.scratch import materialize

log = logging.getLogger(__name__)

CITY = ("city", "country")
LOOKUP_KEY = ("lookup_city", "lookup_country")
MATCH_KEY = ("city_key", "country_key")

# Adds ``status`` and ``population`` to rows that have a lookup key, preserving every input row.
PlaceLookup = Callable[[DataFrame], DataFrame]


class Enriched(NamedTuple):
    """The population-enriched ``rows``, and the resolved ``cities`` with their row counts."""

    rows: DataFrame
    cities: DataFrame


def distinct_cities(df: DataFrame) -> DataFrame:
    """Return the distinct (city, country) pairs where neither value is null."""
    return df.select(*CITY).dropna().distinct()


def with_alias(
    cities_df: DataFrame, aliases: Sequence[AliasRule] = ALIAS_RULES
) -> DataFrame:
    """Add the number of the matching ``alias_rule``, if any, and the resulting lookup key."""
    matched_df = cities_df.withColumn(
        "_alias", places.find_matching_alias(col("city"), col("country"), aliases)
    )
    return matched_df.select(
        *cities_df.columns,
        coalesce("_alias.lookup_city", "city").alias("lookup_city"),
        coalesce("_alias.lookup_country", "country").alias("lookup_country"),
        "_alias.alias_rule",
    )


def lookup_keys(
    cities_df: DataFrame, aliases: Sequence[AliasRule] = ALIAS_RULES
) -> DataFrame:
    """Explode each city into one row per place to look up. ``part_no`` is 1-based, or 0 if there are no places."""
    parts = posexplode_outer(places.split_city_names(col("lookup_city"))).alias(
        "part_no", "lookup_city"
    )
    keys_df = with_alias(cities_df, aliases).select(
        *cities_df.columns, parts, "lookup_country", "alias_rule"
    )
    return keys_df.withColumn("part_no", coalesce(col("part_no") + 1, lit(0)))


def needed_places(
    df: DataFrame, aliases: Sequence[AliasRule] = ALIAS_RULES
) -> DataFrame:
    """Return the distinct lookup keys required to enrich ``df``."""
    return (
        lookup_keys(distinct_cities(df), aliases)
        .select(*LOOKUP_KEY)
        .dropna()
        .distinct()
    )


def match_keys(city_column: str, country_column: str) -> list[Column]:
    """Build the ``city_key`` and ``country_key`` join keys, which ignore case and surrounding whitespace."""
    return [
        match_key(col(name)).alias(key)
        for name, key in zip((city_column, country_column), MATCH_KEY)
    ]


def gazetteer_index(gazetteer_df: DataFrame) -> DataFrame:
    """Return the match count, lowest place id and largest positive population for each match key."""
    return (
        gazetteer_df.where(all_not_null(CITY))
        .groupBy(*match_keys(*CITY))
        .agg(
            count("*").alias("n_matches"),
            F.min("place_id").alias("place_id"),
            F.max(places.positive(col("population"))).alias("population"),
        )
    )


def gazetteer_lookup(gazetteer_df: DataFrame) -> PlaceLookup:
    """Build a place lookup backed by a gazetteer table. It also adds the columns of ``gazetteer_index``."""

    def lookup(keys_df: DataFrame) -> DataFrame:
        keyed_df = keys_df.select("*", *match_keys(*LOOKUP_KEY))
        index_df = prefilter_by_keys(
            gazetteer_index(gazetteer_df), keyed_df.select(*MATCH_KEY)
        )
        joined_df = join_dimension(
            keyed_df, index_df, MATCH_KEY, "left", costly_facts=True
        )
        status = places.lookup_status(col("n_matches").isNotNull(), col("population"))
        return joined_df.withColumn("status", status).fillna({"n_matches": 0})

    return lookup


def resolve_cities(
    cities_df: DataFrame,
    lookup: PlaceLookup,
    aliases: Sequence[AliasRule] = ALIAS_RULES,
) -> DataFrame:
    """Add ``n_parts``, ``status``, ``population`` and ``winning_part`` to distinct city rows.

    The status is null when city or country is null, since there is nothing to look up.
    """
    # Parts without a population sort last, so a single-part city whose lookup fails still gets that part's status.
    candidate = struct(
        -coalesce("population", lit(0)),
        "part_no",
        "status",
        "population",
        "lookup_city",
    )
    best_parts_df = (
        lookup(lookup_keys(cities_df, aliases))
        .groupBy(*cities_df.columns)
        .agg(F.max("part_no").alias("n_parts"), F.min(candidate).alias("best"))
    )
    has_population = col("best.population").isNotNull()
    status = when(has_population | (col("n_parts") == 1), col("best.status")).otherwise(
        places.NO_DATA_FOR_COMPOUND_CITY
    )
    has_key = all_not_null(CITY)
    return best_parts_df.select(
        *cities_df.columns,
        "n_parts",
        when(has_key, status).alias("status"),
        when(has_key, col("best.population")).alias("population"),
        when(has_key & has_population, col("best.lookup_city")).alias("winning_part"),
    )


def count_by_city(df: DataFrame) -> DataFrame:
    """Count rows per (city, country) as ``n_rows``, including null keys."""
    return df.groupBy(*CITY).agg(count("*").alias("n_rows"))


def enrich(
    df: DataFrame,
    lookup: PlaceLookup,
    aliases: Sequence[AliasRule] = ALIAS_RULES,
    add: Sequence[str] = ("population",),
) -> Enriched:
    """Set the ``add`` columns from ``resolve_cities`` on every row, without dropping or duplicating rows.

    A missing city or country column is logged as an error and treated as null.
    """
    df = df.drop(*add)
    missing_columns = [name for name in CITY if name not in df.columns]
    if missing_columns:
        log.error(
            "No population can be looked up without the columns %s", missing_columns
        )
    keyed_df = df.select(
        "*", *(lit(None).cast("string").alias(name) for name in missing_columns)
    )
    cities_df = materialize(
        resolve_cities(count_by_city(keyed_df), lookup, aliases), "cities"
    )
    joined_df = join_dimension(
        keyed_df,
        cities_df.select(*CITY, "n_rows", *add),
        CITY,
        "left",
        counted_in="n_rows",
    )
    return Enriched(joined_df.select(*df.columns, *add), cities_df)


def coverage_summary(cities_df: DataFrame) -> DataFrame:
    """Return a single-row summary counting museum rows with a population, and the rest by failure reason."""
    status = col("status")
    conditions = {
        "total_rows": lit(True),
        "valid_rows": status == places.OK,
        "keyless_rows": status.isNull(),
        "no_data_rows": status == places.NO_DATA_FOR_CITY,
        "fetch_error_rows": status == places.FETCH_ERROR,
        "no_compound_rows": status == places.NO_DATA_FOR_COMPOUND_CITY,
        "failed_rows": status != places.OK,
        "missing_rows": col("population").isNull(),
    }
    return cities_df.agg(
        *(
            total(when(condition, col("n_rows"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def unresolved_cities(cities_df: DataFrame) -> DataFrame:
    """Return the cities with no population, with their lookup status and affected row count."""
    return cities_df.where(col("population").isNull()).select(*CITY, "status", "n_rows")
