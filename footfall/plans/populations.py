"""Queries that look up populations for the cities in the listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.config import CallPolicy
from footfall.functions import places
from footfall.jobs.listings import report_enrichment
from footfall.jobs.services import PopulationCache, search_cities
from footfall.operators import enrichment, geocoding
from footfall.operators.areas import group_linked_places
from footfall.operators.enrichment import CITY, LOOKUP_KEY
from footfall.operators.nearby import surroundings
from footfall.operators.nearest import nearest_populated
from footfall.operators.spelling import nearest_places
from footfall.plans.inputs import read_cleaned_listings, build_place_lookup
from footfall.scratch import scratch_path
from footfall.sources.tables import read_table

_REPLAY = CallPolicy(wait_seconds=0)


def distinct_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cities in the cleaned listings so each is resolved only once."""
    return enrichment.distinct_cities(read_cleaned_listings(spark, data_dir))


def city_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alias rules to get the lookup city and country for each distinct city."""
    return enrichment.with_alias(distinct_city_keys(spark, data_dir))


def split_compound_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct city name into an array of place names."""
    return distinct_city_keys(spark, data_dir).withColumn(
        "parts", places.split_city_names(col("city"))
    )


def city_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookup keys for each distinct city by applying alias rules and splitting compound names."""
    return enrichment.lookup_keys(distinct_city_keys(spark, data_dir))


def population_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gazetteer match count, status and population for each required place."""
    results_df = build_place_lookup(spark, data_dir)(
        _get_required_places(spark, data_dir)
    )
    return results_df.select(*LOOKUP_KEY, "n_matches", "status", "population")


def compound_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct city's population using the most populous matched place in its name."""
    return enrichment.resolve_cities(
        distinct_city_keys(spark, data_dir), build_place_lookup(spark, data_dir)
    )


def enrich_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned listings with population and lookup status."""
    listings_df = read_cleaned_listings(spark, data_dir, "row_ord")
    return enrichment.enrich(
        listings_df, build_place_lookup(spark, data_dir), add=["status", "population"]
    ).rows


def enrich_museums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned listings with population (null if unknown) and write a report of missing values."""
    enriched = enrichment.enrich(
        read_cleaned_listings(spark, data_dir, "row_ord"),
        build_place_lookup(spark, data_dir),
    )
    report_enrichment(enriched, scratch_path(spark, "reports"))
    return enriched.rows


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing rows with a population and break down the rest by failure reason."""
    return enrichment.coverage_summary(_resolve_listing_cities(spark, data_dir))


def missing_population_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with no resolved population, with the reason and the number of rows affected."""
    return enrichment.unresolved_cities(_resolve_listing_cities(spark, data_dir))


def fuzzy_city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best fuzzy match in the gazetteer for each name with no exact match."""
    unmatched_df = population_lookup(spark, data_dir).where(
        col("status") == places.FETCH_ERROR
    )
    return nearest_places(unmatched_df, read_table(spark, data_dir, "gazetteer"))


def metro_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population within 20 km of each place, which may predict attendance better than city population."""
    return surroundings(read_table(spark, data_dir, "gazetteer"))


def nearest_populated_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest populated place for each place without a population, so its museums can stay in the model."""
    return nearest_populated(read_table(spark, data_dir, "gazetteer"))


def metro_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into metro areas: the connected components of places linked by compound city names."""
    return group_linked_places(
        build_place_lookup(spark, data_dir)(city_lookup_keys(spark, data_dir))
    )


def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the lookup status of each logged geocoder response."""
    status = places.lookup_status(col("ok"), col("population")).alias("status")
    return _read_geocoder_replies(spark, data_dir).select("reply_id", *CITY, status)


def failures_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population from each logged response, or null for a failure even if it includes a value."""
    population = places.population_if_found(col("ok"), col("population")).alias(
        "population"
    )
    return _read_geocoder_replies(spark, data_dir).select("reply_id", *CITY, population)


def lookup_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every city in the geocoder log with up to three attempts, replaying the logged responses."""
    responses_df = _read_geocoder_replies(spark, data_dir)
    return geocoding.look_up_populations(
        responses_df, geocoding.replayed_service(responses_df, _REPLAY), _REPLAY
    ).drop("message")


def live_population_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the cities in the listings and city requests using the free-text place search.

    Replays the search log instead of calling the service. ``footfall search`` runs the same job against the live API.
    """
    requests_df = read_table(spark, data_dir, "city_requests")
    cities_df = (
        read_cleaned_listings(spark, data_dir)
        .select(*CITY)
        .union(requests_df.select(*CITY))
    )
    service = geocoding.replayed_search(
        read_table(spark, data_dir, "search_replies"), _REPLAY
    )
    return search_cities(cities_df, service, scratch_path(spark, "reports"), _REPLAY)


def lookup_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged responses into the cache and return whether each required place needs a refresh."""
    cache = PopulationCache(spark, scratch_path(spark, "cache"))
    cache.merge(_read_geocoder_replies(spark, data_dir))
    return cache.states(_get_required_places(spark, data_dir))


def _read_geocoder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocoder_replies")


def _get_required_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.needed_places(read_cleaned_listings(spark, data_dir))


def _resolve_listing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    city_counts_df = enrichment.count_by_city(read_cleaned_listings(spark, data_dir))
    return enrichment.resolve_cities(
        city_counts_df, build_place_lookup(spark, data_dir)
    )
