"""Population lookups through a geocoding service, with retries, response caching and service health metrics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    unix_micros,
    when,
)

from footfall.config import CallPolicy
from footfall.functions import places
from footfall.functions.text import trim
from footfall.functions.times import SECONDS_PER_HOUR, utc_hour
from footfall.operators.calls import (
    Service,
    call_with_retries,
    live_service,
    recorded_service,
)
from footfall.operators.enrichment import (
    CITY,
    LOOKUP_KEY,
    MATCH_KEY,
    PlaceLookup,
    match_keys,
)
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import last_per_key
from footfall.scratch import materialize

REPLY_ORDER = ("replied_at", "reply_id")
CACHE_SCHEMA = "city_key string, country_key string, replied_at timestamp, reply_id bigint, population bigint"
CACHE_MAX_AGE_HOURS = 720
MIN_CALLS_FOR_OUTAGE = 5

_REPLY_COLUMNS = ("ok", "population", "reply_text")

# Response text in the search log for a call that was rejected because the quota was exceeded.
QUOTA_REFUSAL = "quota used up"

# Takes a city and a country, or a search query, and returns ``ok`` (whether the place was found), ``population``
# and optionally ``reply_text``. It may raise, and signals a quota rejection with ``QuotaExceeded``.
Resolver = Callable[..., Mapping]


def resolver_service(resolver: Resolver, policy: CallPolicy = CallPolicy()) -> Service:
    """Create a population service that calls ``resolver`` on the executors."""
    return live_service(
        resolver, "ok boolean, population bigint, reply_text string", policy
    )


def replayed_service(replies: DataFrame, policy: CallPolicy) -> Service:
    """Create a population service that replays a deduplicated log of recorded responses."""
    reply_log = replies.select(*CITY, *REPLY_ORDER, *_REPLY_COLUMNS).distinct()
    return recorded_service(reply_log, CITY, REPLY_ORDER, policy)


def replayed_search(replies: DataFrame, policy: CallPolicy) -> Service:
    """Create a free-text search service that replays a deduplicated log of recorded responses."""
    reply_log = materialize(
        replies.select(
            lower("query").alias("query"), *REPLY_ORDER, *_REPLY_COLUMNS
        ).distinct(),
        "searches",
    )
    return recorded_service(
        reply_log,
        ["query"],
        REPLY_ORDER,
        policy,
        ~col("ok") & (col("reply_text") == QUOTA_REFUSAL),
    )


def look_up_populations(
    cities: DataFrame, service: Service, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Look up each distinct (city, country) and return its ``attempts``, ``status`` and ``population``.

    Failed lookups are retried, and ``message`` describes the last failure. A lookup that finds the place is not
    retried, even if it returns no population.
    """
    return _fetch_lookup_results(cities.select(*CITY).distinct(), service, policy).drop(
        "n_calls"
    )


def search_text() -> Column:
    """Build the search ``query`` for a lookup key, trimmed and lowercased so that equivalent keys share a query."""
    city, country = (trim(col(name)) for name in LOOKUP_KEY)
    return lower(concat(city, lit(", "), country)).alias("query")


def search_places(
    keys: DataFrame, service: Service, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Run each distinct search for ``keys``. Like ``look_up_populations``, but keyed by ``query`` and with ``n_calls``."""
    return _fetch_lookup_results(
        keys.select(search_text()).dropna().distinct(), service, policy
    )


def lookup_from_searches(search_results: DataFrame) -> PlaceLookup:
    """Create an enrichment lookup from the results of ``search_places``."""
    return lambda keys: join_dimension(
        keys.select("*", search_text()), search_results, ["query"], "left"
    )


def service_lookup(service: Service, policy: CallPolicy = CallPolicy()) -> PlaceLookup:
    """Create an enrichment lookup that runs one free-text search per place instead of using a gazetteer."""
    return lambda keys: lookup_from_searches(search_places(keys, service, policy))(keys)


def _fetch_lookup_results(
    keys: DataFrame, service: Service, policy: CallPolicy
) -> DataFrame:
    ok, population = col("ok"), col("population")
    return call_with_retries(keys, service, ok, policy).select(
        *keys.columns,
        "attempts",
        places.lookup_status(ok, population).alias("status"),
        places.population_if_found(ok, population).alias("population"),
        when(~ok.eqNullSafe(True), coalesce("error", "reply_text")).alias("message"),
        "n_calls",
    )


def merge_into_cache(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert successful responses into the cache, keeping the latest per place regardless of arrival order."""
    successful_replies = replies.where("ok").select(
        *match_keys(*CITY), *REPLY_ORDER, "population"
    )
    return last_per_key(cache.unionByName(successful_replies), MATCH_KEY, REPLY_ORDER)


def cache_states(
    required_keys: DataFrame,
    cache: DataFrame,
    now_micros: int | None,
    max_age_hours: int = CACHE_MAX_AGE_HOURS,
) -> DataFrame:
    """Classify the cache state of each required lookup key as HIT, STALE or MISS."""
    age_micros = lit(now_micros).cast("bigint") - unix_micros("replied_at")
    state = (
        when(col("replied_at").isNull(), "MISS")
        .when(age_micros > max_age_hours * SECONDS_PER_HOUR * 1_000_000, "STALE")
        .otherwise("HIT")
    )
    entries = (
        required_keys.select(*match_keys(*LOOKUP_KEY))
        .distinct()
        .join(cache, list(MATCH_KEY), "left")
    )
    return entries.select(
        *MATCH_KEY,
        state.alias("cache_state"),
        col("replied_at").alias("cached_at"),
        places.positive(col("population")).alias("population"),
    )


def hourly_health(replies: DataFrame) -> DataFrame:
    """Count already deduplicated responses by UTC hour and outcome, and flag outages. Supports streaming input."""
    ok = col("ok")
    status = places.lookup_status(ok, col("population"))
    hourly_counts = replies.groupBy(
        utc_hour(col("replied_at")).alias("hour_start")
    ).agg(
        count("*").alias("n_calls"),
        count_if(status == places.OK).alias("n_found"),
        count_if(status == places.NO_DATA_FOR_CITY).alias("n_no_data"),
        count_if(~ok).alias("n_refused"),
        count_if(ok.isNull()).alias("n_errors"),
    )
    majority_failed = 2 * (col("n_refused") + col("n_errors")) > col("n_calls")
    return hourly_counts.withColumn(
        "outage", (col("n_calls") >= MIN_CALLS_FOR_OUTAGE) & majority_failed
    )
