"""Jobs that persist web service results: page responses, searches and the population cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from footfall.config import CallPolicy
from footfall.functions.columns import total
from footfall.functions.places import FETCH_ERROR
from footfall.operators.calls import Service
from footfall.operators.enrichment import (
    CITY,
    distinct_cities,
    lookup_keys,
    resolve_cities,
)
from footfall.operators.fetching import fetch_pages
from footfall.operators.geocoding import (
    CACHE_SCHEMA,
    cache_states,
    merge_into_cache,
    search_places,
    lookup_from_searches,
)
from footfall.scratch import materialize
from footfall.sources.schemas import SCHEMAS
from footfall.sources.store import TableStore
from footfall.sources.tables import write_table


def search_cities(
    df: DataFrame, service: Service, report_dir: str, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Resolve each distinct city in ``df`` by free-text search, with its total request count in ``n_calls``.

    Failed searches are written to ``failed_searches`` in ``report_dir``, each with its last error message.
    """
    cities = materialize(distinct_cities(df), "cities")
    searches = materialize(
        search_places(lookup_keys(cities), service, policy), "searches"
    )
    failed = searches.where(col("status") == FETCH_ERROR).select(
        "query", "n_calls", "message"
    )
    write_table(failed, f"{report_dir}/failed_searches")
    lookup = lookup_from_searches(searches)
    city_searches = (
        lookup(lookup_keys(cities)).select(*CITY, "query", "n_calls").distinct()
    )
    call_counts = city_searches.groupBy(*CITY).agg(total("n_calls").alias("n_calls"))
    return resolve_cities(cities, lookup).join(call_counts, list(CITY))


class ResponseArchive(TableStore):
    """Archive of all fetched page responses, in the schema expected by extraction."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark,
            location,
            {
                "api_responses": f"{SCHEMAS['api_responses']}, attempts int, error string"
            },
        )

    def responses(self) -> DataFrame:
        return self.read("api_responses")

    def fetch(
        self, titles: DataFrame, service: Service, policy: CallPolicy = CallPolicy()
    ) -> DataFrame:
        """Fetch each distinct ``page_title``, append the responses and failures to the archive, and return them."""
        txn = self.begin()
        last_id = txn.read("api_responses").agg(F.max("response_id")).first()[0] or 0
        new_responses = txn.append(
            "api_responses", fetch_pages(titles, service, policy, last_id)
        )
        txn.commit()
        return new_responses


class PopulationCache(TableStore):
    """Cache of the latest successful population service response for each place."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, {"entries": CACHE_SCHEMA})

    def merge(self, responses: DataFrame) -> None:
        """Upsert responses into the cache. Failed, duplicate and older responses leave entries unchanged."""
        txn = self.begin()
        txn.replace("entries", merge_into_cache(txn.read("entries"), responses))
        timestamps = [
            txn.notes.get("latest_reply"),
            responses.agg(unix_micros(F.max("replied_at"))).first()[0],
        ]
        txn.notes["latest_reply"] = max(
            (ts for ts in timestamps if ts is not None), default=None
        )
        txn.commit()

    def states(self, keys: DataFrame) -> DataFrame:
        """Return HIT, STALE or MISS for each lookup key. Age is relative to the latest response of any status."""
        snapshot = self.begin()
        return cache_states(
            keys, snapshot.read("entries"), snapshot.notes.get("latest_reply")
        )
