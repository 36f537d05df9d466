"""Queries on scraped tables, each of which has its own headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get

from footfall.functions.headers import normalize_headers
from footfall.jobs.listings import clean_and_report_tables
from footfall.operators.headers import (
    LISTING_COLUMNS,
    POSITIONS,
    listing_rows,
    map_headers,
)
from footfall.operators.history import entry_changes, header_changes
from footfall.scratch import scratch_path
from footfall.sources.tables import read_table


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's raw and normalized headers."""
    return _read_scraped_tables(spark, data_dir).select(
        "table_id", "headers", normalize_headers(col("headers")).alias("normalized")
    )


def resolve_visitor_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and raw header of each table's visitors column, or null if it has none."""
    header = get("headers", col("visitors_pos")).alias("visitors_header")
    return map_headers(_read_scraped_tables(spark, data_dir)).select(
        "table_id", "visitors_pos", header
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table and missing canonical column."""
    return map_headers(_read_scraped_tables(spark, data_dir)).select(
        "table_id", explode("missing_columns").alias("missing_column")
    )


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's name, city, country and visitors column positions, and its validation status."""
    return map_headers(_read_scraped_tables(spark, data_dir)).select(
        "table_id", "normalized", *POSITIONS, "missing_columns", "status"
    )


def select_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the rows of all valid tables to the canonical schema, without cleaning them."""
    return listing_rows(map_headers(_read_scraped_tables(spark, data_dir))).select(
        "table_id", "row_idx", *LISTING_COLUMNS
    )


def clean_scraped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows of all valid tables and write a report of the rejected tables."""
    return clean_and_report_tables(
        _read_scraped_tables(spark, data_dir), scratch_path(spark, "reports")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: scrapes where a page's headers changed, with the validation status before and after."""
    return header_changes(_read_scraped_tables(spark, data_dir))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added and removed museums and updated visitor counts between scrapes of a page."""
    return entry_changes(_read_scraped_tables(spark, data_dir))


def _read_scraped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_tables")
