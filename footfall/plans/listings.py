"""Queries on raw listings: the cleaning pipeline, its individual steps, and data profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.config import ListingRules
from footfall.functions.text import clean_text
from footfall.jobs.listings import split_listings
from footfall.operators import cleaning, profiling
from footfall.plans.inputs import read_cleaned_listings
from footfall.scratch import scratch_path
from footfall.sources.tables import read_table


def strip_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip citation markers and surrounding whitespace from ``city`` and ``visitors``."""
    return _read_raw_museums(spark, data_dir).select(
        "row_ord", *(clean_text(col(name)).alias(name) for name in ("city", "visitors"))
    )


def parse_visitor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the count and year from each ``visitors`` value."""
    return cleaning.parse_visitors(_read_raw_museums(spark, data_dir)).select(
        "row_ord", "visitors_count", "visitors_year"
    )


def parse_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``visitors`` value with its parsed year."""
    return cleaning.parse_visitors(_read_raw_museums(spark, data_dir)).select(
        "row_ord", "visitors", "visitors_year"
    )


def parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``visitors`` value with its parsed count."""
    return cleaning.parse_visitors(_read_raw_museums(spark, data_dir)).select(
        "row_ord", "visitors", "visitors_count"
    )


def drop_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows with a parsed visitor count, without applying the year or threshold filters."""
    return parse_visitor_cells(spark, data_dir).where(cleaning.has_count())


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep visitor counts for the reporting year, without applying the threshold."""
    return drop_unparsed(spark, data_dir).where(cleaning.is_of_year(ListingRules()))


def filter_min_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep visitor counts above the threshold, regardless of year."""
    return parse_visitor_cells(spark, data_dir).where(
        cleaning.is_above_threshold(ListingRules())
    )


def clean_museums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings above the visitor threshold for the reporting year, with cleaned city names."""
    return read_cleaned_listings(spark, data_dir, "row_ord")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass each cleaning stage, per page and in total."""
    return cleaning.funnel_by_page(_read_raw_museums(spark, data_dir))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected rows separately, and return the rejected rows with their rejection reason."""
    return split_listings(
        _read_raw_museums(spark, data_dir), scratch_path(spark, "screening")
    ).rejected


def visitor_cell_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of ``visitors`` values to show which fail to parse or parse incorrectly."""
    return profiling.profile_cell_formats(_read_raw_museums(spark, data_dir))


def conflicting_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return museums with conflicting visitor counts, with the count a load would keep and the consensus count."""
    return profiling.conflicting_counts(
        read_cleaned_listings(spark, data_dir, "row_ord", "page_title")
    )


def approx_scrape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative approximate distinct counts of scraped museums and cities."""
    return profiling.scrape_coverage(_read_raw_museums(spark, data_dir))


def frequent_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities that account for at least 0.2% of rows, as candidates for manual review."""
    return profiling.frequent_cities(_read_raw_museums(spark, data_dir))


def _read_raw_museums(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_museums")
