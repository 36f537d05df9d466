"""Derive lookup keys from raw city names and classify lookup results."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, split, struct, transform, when

from footfall.config import AliasRule
from footfall.functions.columns import all_of
from footfall.functions.text import trim

# Population lookup statuses.
OK = "OK"
NO_DATA_FOR_CITY = "NO_DATA_FOR_CITY"
FETCH_ERROR = "FETCH_ERROR"
NO_DATA_FOR_COMPOUND_CITY = "NO_DATA_FOR_COMPOUND_CITY"

_ALIAS = "struct<alias_rule:int, lookup_city:string, lookup_country:string>"


def find_matching_alias(
    city: Column, country: Column, rules: Sequence[AliasRule]
) -> Column:
    """Return the first matching rule as (alias_rule, lookup_city, lookup_country), numbered from 1, or null."""
    matches = [
        when(
            _contains_all(city, rule.city_words)
            & _contains_all(country, rule.country_words),
            struct(
                lit(rule_number), lit(rule.lookup_city), lit(rule.lookup_country)
            ).cast(_ALIAS),
        )
        for rule_number, rule in enumerate(rules, start=1)
    ]
    return coalesce(*matches, lit(None).cast(_ALIAS))


def split_city_names(city: Column) -> Column:
    """Split a comma-separated city such as ``Suburb, City, Province`` into trimmed, non-empty names."""
    return F.filter(transform(split(city, ","), trim), lambda part: part != "")


def positive(population: Column) -> Column:
    """Return the population if positive, else null. Sources use 0 or a negative sentinel for unknown values."""
    return when(population > 0, population)


def population_if_found(found: Column, population: Column) -> Column:
    """Return the population from a successful lookup. A failed lookup returns null even if it has a value."""
    return when(found, positive(population))


def lookup_status(found: Column, population: Column) -> Column:
    """Classify a lookup as found with a population, found without one, or not found."""
    return (
        when(found & (population > 0), OK)
        .when(found, NO_DATA_FOR_CITY)
        .otherwise(FETCH_ERROR)
    )


def _contains_all(text: Column, words: Sequence[str]) -> Column:
    return all_of(lower(text).contains(word.lower()) for word in words)
