"""Reports on the stored museums."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.reporting import top_n_rows
from footfall.models.groups import next_year_forecast
from footfall.operators import attendance
from footfall.operators.spelling import duplicate_groups
from footfall.plans.inputs import read_tables
from footfall.sources.tables import read_table


def museums_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each museum row that has a matching city, with the city's name and population."""
    return attendance.museum_listing(*read_tables(spark, data_dir, "museums", "cities"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 50 stored museums by id, with their city's population."""
    return top_n_rows(museums_with_population(spark, data_dir), ["museum_id"], 50)


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly attendance and visits per resident to city, country and world level."""
    return attendance.area_totals(*read_tables(spark, data_dir, "museums", "cities"))


def top_museums_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited museums per country and year, with their share of the country's attendance."""
    return attendance.top_museums(*read_tables(spark, data_dir, "museums", "cities"))


def museum_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each museum's worldwide rank per year, with a year-over-year comparison."""
    return attendance.world_ranking(read_table(spark, data_dir, "museums"))


def visitor_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's attendance from the trend of each museum with at least three years of records."""
    return next_year_forecast(read_table(spark, data_dir, "museums"))


def suspect_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely typos: outlier counts that differ from the museum's median by more than a factor of five."""
    return attendance.find_outlier_counts(read_table(spark, data_dir, "museums"))


def museum_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows that are spelling variants of the same museum, which exact-key deduplication misses."""
    return duplicate_groups(read_table(spark, data_dir, "museums"))
