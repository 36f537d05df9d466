"""Clean and enrich previously scraped listings, and write reports on rejected data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, size

from footfall.config import ListingRules
from footfall.jobs.parallel import run_in_parallel
from footfall.jobs.reporting import log_summary
from footfall.operators.cleaning import (
    clean_tables,
    select_valid_rows,
    with_drop_reason,
)
from footfall.operators.enrichment import Enriched, coverage_summary, unresolved_cities
from footfall.operators.headers import OK, map_headers
from footfall.sources.tables import write_table


class ListingSplit(NamedTuple):
    kept: DataFrame
    rejected: DataFrame


def split_listings(
    listings: DataFrame, output_dir: str, rules: ListingRules = ListingRules()
) -> ListingSplit:
    """Write cleaned valid rows to ``kept``, and invalid rows to ``rejected`` with the reason and raw visitor value."""
    validated = with_drop_reason(listings, rules)
    rejected = validated.where(col("reason").isNotNull()).select(
        "row_ord", "reason", "page_title", "name", "visitors"
    )
    outputs = run_in_parallel(
        listings.sparkSession,
        lambda: write_table(
            select_valid_rows(validated, ["row_ord"]), f"{output_dir}/kept"
        ),
        lambda: write_table(rejected, f"{output_dir}/rejected"),
    )
    return ListingSplit(*outputs)


def clean_and_report_tables(
    tables: DataFrame, report_dir: str, rules: ListingRules = ListingRules()
) -> DataFrame:
    """Return the cleaned rows of scraped tables, and report invalid or incomplete tables in ``table_problems``."""
    is_invalid = col("status") != OK
    problems = map_headers(tables, rules).where(
        is_invalid | (size("missing_columns") > 0)
    )
    problems = write_table(
        problems.select(
            "table_id", "page_title", "headers", "status", "missing_columns"
        ),
        f"{report_dir}/table_problems",
    )
    log_summary(
        "Tables",
        problems.agg(
            count_if(is_invalid).alias("set_aside"),
            count_if(~is_invalid).alias("incomplete"),
        ),
    )
    return clean_tables(tables, rules)


def report_enrichment(enriched: Enriched, report_dir: str) -> dict:
    """List the cities without a population in ``missing_population``, and log and return the row counts."""
    write_table(unresolved_cities(enriched.cities), f"{report_dir}/missing_population")
    return log_summary("Enrichment", coverage_summary(enriched.cities))
