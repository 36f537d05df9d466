"""Input helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models.features import model_features
from footfall.models.scoring import SavedModel, get_latest_model, score
from footfall.operators.cleaning import clean_rows
from footfall.operators.enrichment import PlaceLookup, gazetteer_lookup
from footfall.scratch import scratch_path
from footfall.sources.tables import read_table, resolve_table_source
from footfall.sources.warehouse import MAIN_TABLES, Warehouse


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_cleaned_listings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return clean_rows(read_table(spark, data_dir, "raw_museums"), keep=extra_columns)


def build_place_lookup(spark: SparkSession, data_dir: str) -> PlaceLookup:
    return gazetteer_lookup(read_table(spark, data_dir, "gazetteer"))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the stored cities and museums as read-only base tables."""
    tables = (resolve_table_source(spark, data_dir, name) for name in MAIN_TABLES)
    return Warehouse(spark, scratch_path(spark, "warehouse")).create(*tables)


def features(
    spark: SparkSession, data_dir: str, *extra_columns: str, reused: bool = False
) -> DataFrame:
    return model_features(
        *read_tables(spark, data_dir, "museums", "cities"), extra_columns, reused
    )


def load_latest_model(spark: SparkSession, data_dir: str) -> SavedModel | None:
    return get_latest_model(read_table(spark, data_dir, "saved_models"))


def build_scored_features(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return score(
        features(spark, data_dir, *extra_columns), load_latest_model(spark, data_dir)
    )
