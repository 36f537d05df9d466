"""Queries on stored page responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.jobs.etl import run_etl
from footfall.jobs.stored_pages import recover_pages, resolve_pages
from footfall.operators import extraction
from footfall.operators.frames import union_all
from footfall.operators.history import fetch_history
from footfall.plans.inputs import build_place_lookup
from footfall.scratch import scratch_path
from footfall.sources.tables import read_table


def api_payload_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML from each response, with a status explaining any missing HTML."""
    unwrapped_df = extraction.unwrap_payloads(_read_responses(spark, data_dir))
    return unwrapped_df.select(
        "response_id", col("fetch_status").alias("status"), "html"
    )


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every HTML table as headers and a rectangular body. Both are null if they do not fit in a row."""
    tables_df = extraction.extract_tables(
        extraction.extract_page_html(_read_responses(spark, data_dir))
    )
    return tables_df.select("response_id", "table_idx", "matched", "headers", "body")


def html_table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing table selected for each page and the selection reason."""
    return extraction.describe_choice(_extract_listing_tables(spark, data_dir))


def html_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's listing table into cells with their headers. Missing values are null."""
    return extraction.explode_cells(_extract_listing_tables(spark, data_dir))


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's processing status and its page's last successful response, to plan refetches."""
    return fetch_history(
        extraction.summarize_pages(
            extraction.parse_and_validate_pages(_read_responses(spark, data_dir))
        )
    )


def broken_html_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing rows from all responses, including truncated payloads and malformed HTML, and label defects.

    ``source`` identifies the source table, since response IDs are only unique within a table.
    """

    def recover_from_source(source: str) -> DataFrame:
        recovered_df = recover_pages(
            read_table(spark, data_dir, source), scratch_path(spark, "recovery")
        )
        return recovered_df.withColumn("source", lit(source))

    return union_all(map(recover_from_source, ("api_responses", "damaged_responses")))


def resolve_page_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every known title to its final redirect target and that page's stored response."""
    redirects_df = read_table(spark, data_dir, "page_redirects")
    responses_df = _read_responses(spark, data_dir)
    titles_df = redirects_df.select("page_title").union(
        responses_df.select("page_title")
    )
    return resolve_pages(
        titles_df, redirects_df, responses_df, scratch_path(spark, "redirects")
    ).titles


def etl_pages_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and enrich all responses into a CSV, and return its rows."""
    return run_etl(
        _read_responses(spark, data_dir),
        build_place_lookup(spark, data_dir),
        scratch_path(spark, "etl"),
    ).records


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _extract_listing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.choose_table(
        extraction.extract_page_html(_read_responses(spark, data_dir))
    )
