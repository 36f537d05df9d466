"""Read and write the CSV interchange format for enriched museum records.

Files are UTF-8 and each has a header. Fields with commas, quotes or line breaks are double-quoted, with
embedded quotes doubled. Nulls are written as empty fields.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from footfall.files import Folder
from footfall.operators.csv_files import EMPTY_FILE, parse_lines, parse_whole_files
from footfall.operators.frames import repartition_if_small
from footfall.scratch import materialize
from footfall.sources.schemas import RECORD_TYPES

# Spark cannot split multiline CSV files, so keep output files small.
RECORDS_PER_FILE = 250_000

# Input files up to this size are parsed as a single string, which avoids a shuffle.
WHOLE_FILE_BYTES = 32 * 2**20

# Set charToEscapeQuoteEscaping explicitly: it defaults to NUL, which the reader would then drop from the text.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


class CsvReadResult(NamedTuple):
    """Typed ``records`` from valid files, and ``rejected_files`` with their rejection reasons."""

    records: DataFrame
    rejected_files: DataFrame


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, overwriting previous output, and read it back with the same schema.

    All values round-trip unchanged, except that empty strings become null.
    """
    Folder(df.sparkSession, path).require_replaceable()
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def count_records(spark: SparkSession, path: str) -> int:
    """Count the records in the output of ``write_csv``."""
    return (
        spark.read.schema("first_field string")
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
        .count()
    )


def parse_csv_files(files: DataFrame) -> CsvReadResult:
    """Parse a table of input files (``file_id``, ``csv_text``). CSV columns may appear in any order."""
    return _split_rejected_files(
        parse_whole_files(
            repartition_if_small(files.select("file_id", "csv_text"), "file_id"),
            RECORD_TYPES,
        )
    )


def read_csv_folder(
    spark: SparkSession,
    path: str,
    extra_columns: Mapping[str, str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> CsvReadResult:
    """Read a folder of CSV files. Each file's path is its ``file_id``, which determines the load order.

    ``extra_columns`` maps additional required columns to their types. Files larger than ``whole_file_bytes``
    are read in parallel splits, with the same parsing rules and results.
    """
    column_types = {**RECORD_TYPES, **(extra_columns or {})}
    file_id = _normalize_file_id(col("_metadata.file_path"))
    is_small = col("_metadata.file_size") <= whole_file_bytes
    small_files = (
        spark.read.text(path, wholetext=True)
        .where(is_small)
        .select(file_id, col("value").alias("csv_text"))
    )
    parsed = parse_whole_files(small_files, column_types).unionByName(
        _list_empty_files(spark, path), allowMissingColumns=True
    )

    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("number")
    )
    lines = spark.read.text(path, lineSep="\n").where(~is_small)
    lines = lines.select(
        file_id, position.alias("position"), col("value").alias("line")
    )
    return _split_rejected_files(
        parsed
        if lines.isEmpty()
        else parsed.unionByName(parse_lines(lines, column_types))
    )


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the empty files under ``path`` with a rejection reason.

    Spark lists these files but never reads them, so they would otherwise go unreported. The listing stays in the JVM.
    """
    files = spark.read.format("binaryFile").load(path)
    jvm = spark._jvm
    jvm_paths = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toList()
    paths_dataset = spark._jsparkSession.createDataset(
        jvm_paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed_files = DataFrame(paths_dataset.toDF(), spark)
    empty_files = listed_files.select(_normalize_file_id(col("value"))).subtract(
        files.select(_normalize_file_id(col("_metadata.file_path")))
    )
    return empty_files.withColumn("reason", lit(EMPTY_FILE))


def _normalize_file_id(path: Column) -> Column:
    """Normalize URIs without a host, which Spark reports as either ``file:///a`` or ``file:/a``."""
    return regexp_replace(path, ":///", ":/").alias("file_id")


def _split_rejected_files(parsed: DataFrame) -> CsvReadResult:
    parsed = materialize(parsed, "csv")
    is_rejected = col("reason").isNotNull()
    return CsvReadResult(
        parsed.where(~is_rejected).drop("reason"),
        parsed.where(is_rejected).select("file_id", "reason"),
    )
