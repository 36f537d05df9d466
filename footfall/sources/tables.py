"""Read input tables with their declared schemas and write results as plain Parquet."""

from pyspark.sql import DataFrame, SparkSession

from footfall.files import Folder
from footfall.sources.schemas import SCHEMAS
from footfall.sources.store import TableStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or the table of that name if ``data_dir`` is a warehouse."""
    return _read_from_store(spark, data_dir, name) or _read_from_parquet(
        spark, f"{data_dir}/{name}.parquet", name
    )


def resolve_table_source(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | str:
    """Return the source that ``read_table`` uses: a path for plain Parquet, or a DataFrame for a store table."""
    return _read_from_store(spark, data_dir, name) or f"{data_dir}/{name}.parquet"


def open_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``path``, which may be a table store or a Parquet file or folder."""
    return _read_from_store(spark, path, name) or _read_from_parquet(spark, path, name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous result, and return a DataFrame that reads it back."""
    Folder(df.sparkSession, path).require_replaceable()
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_from_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_from_store(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    snapshot = TableStore(spark, location, SCHEMAS).begin()
    return snapshot.read(name) if name in snapshot.folders else None
