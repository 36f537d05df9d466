"""Streaming jobs that update listings from pages and scraped rows, which may arrive out of order.

Both jobs reduce each micro-batch independently and append the result. Reads apply the same reduction across
all batches to get the current rows, so no streaming state is needed and late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from footfall.config import ListingRules
from footfall.functions.columns import all_not_null
from footfall.jobs.etl import replace_blanks_with_null
from footfall.jobs.parallel import run_in_parallel
from footfall.operators.cleaning import clean_rows, select_valid_rows
from footfall.operators.enrichment import PlaceLookup, enrich
from footfall.operators.extraction import (
    PAGE_COLUMNS,
    page_problems,
    parse_and_validate_pages,
    summarize_pages,
)
from footfall.operators.headers import TEXT_COLUMNS
from footfall.operators.history import FETCH_ORDER, PAGE_KEY
from footfall.operators.ordering import last_per_key
from footfall.scratch import materialize
from footfall.sources.schemas import RECORD_SCHEMA
from footfall.sources.store import Change, TableStore
from footfall.streaming.base import StreamJob, append_updates


class PageMuseumsJob(StreamJob):
    """Maintains enriched museums from each page's latest response with valid rows, and logs page problems."""

    source_table = "api_responses"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lookup: PlaceLookup,
        rules: ListingRules = ListingRules(),
    ):
        schemas = {
            "museums": f"page_title string, row_idx int, response_id bigint, {RECORD_SCHEMA}, "
            "fetched_at timestamp, delivery int",
            "page_problems": "response_id bigint, page_title string, fetched_at timestamp, outcome string, "
            "failed_stage string, fetch_status string, missing_columns array<string>, oversized_tables array<int>",
        }
        super().__init__(TableStore(spark, location, schemas))
        self.lookup, self.rules = lookup, rules

    def write(self, change: Change, batch_df: DataFrame) -> None:
        parsed_df = materialize(parse_and_validate_pages(batch_df, self.rules), "pages")
        run_in_parallel(
            self.store.spark,
            lambda: change.append(
                "page_problems", page_problems(summarize_pages(parsed_df))
            ),
            lambda: self._update_museums(change, parsed_df),
        )

    def _update_museums(self, change: Change, parsed_df: DataFrame) -> None:
        valid = select_valid_rows(parsed_df, [*PAGE_COLUMNS, "row_idx"]).withColumn(
            "delivery", lit(change.version)
        )
        enriched = enrich(_filter_latest_response(valid), self.lookup)
        append_updates(
            change,
            "museums",
            replace_blanks_with_null(enriched.rows),
            _filter_latest_response,
        )

    def current(self) -> DataFrame:
        return _filter_latest_response(self.store.read("museums")).drop(
            "fetched_at", "delivery"
        )


class LatestListings(StreamJob):
    """Tracks each museum's latest scraped visitor count, first and last seen times, and number of listings."""

    source_table = "raw_museums"

    def __init__(
        self, spark: SparkSession, location: str, rules: ListingRules = ListingRules()
    ):
        schema = (
            "name string, city string, country string, visitors_count bigint, page_title string, "
            "first_seen timestamp, last_seen timestamp, n_listings bigint, row_ord bigint"
        )
        super().__init__(TableStore(spark, location, {"listings": schema}))
        self.rules = rules

    def transform(self, stream_df: DataFrame) -> DataFrame:
        cleaned_df = clean_rows(
            stream_df, self.rules, keep=["row_ord", "page_title", "scraped_at"]
        )
        scraped_at = col("scraped_at")
        return cleaned_df.where(all_not_null(TEXT_COLUMNS)).withColumns(
            {"first_seen": scraped_at, "last_seen": scraped_at, "n_listings": lit(1)}
        )

    def write(self, change: Change, batch_df: DataFrame) -> None:
        append_updates(
            change, "listings", _aggregate_by_museum(batch_df), _aggregate_by_museum
        )

    def current(self) -> DataFrame:
        updates = self.store.read("listings")
        return _aggregate_by_museum(updates).select(*updates.drop("row_ord").columns)


def _filter_latest_response(rows: DataFrame) -> DataFrame:
    """Keep the rows of each page's latest response, using ``delivery`` to deduplicate redelivered responses."""
    order_by = (*FETCH_ORDER, "delivery")
    latest_df = last_per_key(rows.select(*PAGE_KEY, *order_by), PAGE_KEY, order_by)
    return rows.join(latest_df, ["response_id", "delivery"], "left_semi").select(
        *rows.columns
    )


def _aggregate_by_museum(listings: DataFrame) -> DataFrame:
    aggregated_df = listings.groupBy(*TEXT_COLUMNS).agg(
        F.max(struct("last_seen", "row_ord", "visitors_count", "page_title")).alias(
            "latest"
        ),
        F.min("first_seen").alias("first_seen"),
        F.sum("n_listings").alias("n_listings"),
    )
    return aggregated_df.select(*TEXT_COLUMNS, "latest.*", "first_seen", "n_listings")
