"""Warehouse write jobs: insert-only loads, visitor count upserts, city deduplication and population backfill.

Each job commits all of its tables atomically. An interrupted job leaves no changes visible to readers
and can safely be rerun.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from footfall.jobs.etl import CSV_FOLDER, RECORD_ORDER
from footfall.jobs.parallel import run_in_parallel
from footfall.operators import constraints, loading, merging
from footfall.operators.csv_files import FILE_ORDER
from footfall.operators.enrichment import PlaceLookup, resolve_cities
from footfall.operators.frames import require_columns, union_all
from footfall.operators.joins import prefilter_by_keys
from footfall.operators.ordering import NumberedRows
from footfall.scratch import materialize
from footfall.sources.csv import CsvReadResult, read_csv_folder
from footfall.sources.schemas import RECORD_TYPES
from footfall.sources.store import Change
from footfall.sources.tables import write_table
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadCancelledError(Exception):
    """Raised when a load is cancelled. Nothing has been committed."""


@dataclass(frozen=True)
class LoadResult:
    """The rows inserted by a load and their counts. Each row includes its source record's ordering columns."""

    cities: DataFrame
    museums: DataFrame
    cities_added: int
    museums_added: int


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    order_cols: Sequence[str] = loading.LOAD_ORDER,
    should_stop: Callable[[], bool] = lambda: False,
) -> LoadResult:
    """Insert new cities and museums. The load is idempotent and never updates existing rows.

    ``should_stop`` is checked between the two tables, so a shutdown can cancel the job before the larger write.
    """
    txn = warehouse.create().begin()
    result = write_load(txn, records, order_cols, should_stop)
    txn.commit()
    return result


def load_csv_batch(
    warehouse: Warehouse, batch: CsvReadResult, order_cols: Sequence[str] = FILE_ORDER
) -> LoadResult:
    """Load parsed CSV files like ``load_records``, quarantining unreadable files with their rejection reason."""
    txn = warehouse.create().begin()
    rejected = batch.rejected_files.withColumn("file_id", col("file_id").cast("string"))
    result, _ = run_in_parallel(
        warehouse.spark,
        lambda: write_load(txn, batch.records, order_cols),
        lambda: _append_to_quarantine(txn, "rejected_files", rejected),
    )
    txn.commit()
    return result


def load_etl_output(warehouse: Warehouse, output_dir: str) -> LoadResult:
    """Load the CSV output of ``run_etl`` in page order, regardless of how it is partitioned into files."""
    batch = read_csv_folder(warehouse.spark, f"{output_dir}/{CSV_FOLDER}", RECORD_ORDER)
    return load_csv_batch(warehouse, batch, list(RECORD_ORDER))


def report_rejected_files(batch: CsvReadResult, report_dir: str) -> DataFrame:
    """Report a batch's unreadable files in ``rejected_files`` and return its records without loading them."""
    rejected = write_table(batch.rejected_files, f"{report_dir}/rejected_files")
    log.info("%d files are rejected", rejected.count())
    return batch.records


def write_load(
    txn: Change,
    records: DataFrame,
    order_cols: Sequence[str] = loading.LOAD_ORDER,
    should_stop: Callable[[], bool] = lambda: False,
) -> LoadResult:
    """Stage a load's writes in ``txn``. The caller is responsible for committing."""
    cities = _begin_load(txn, records, order_cols)
    if should_stop():
        raise LoadCancelledError("Stopped after writing the cities")
    museums = _validate_new_museums(txn, records, order_cols)
    if museums.size:
        txn.append("museums", museums.rows)
        txn.gather("museums")
    log.info("Adding %d cities and %d museums", cities.size, museums.size)
    return LoadResult(cities.rows, museums.rows, cities.size, museums.size)


def upsert_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert the records, setting each referenced museum to its most recently exported visitor count.

    The latest exports are persisted, so a late-arriving batch cannot overwrite newer data from an earlier run.
    Returns all museums as written, with their ``change_type``.
    """
    txn = warehouse.create().begin()
    cities = _begin_load(txn, records, loading.LOAD_ORDER)
    counts = loading.latest_counts(
        records, txn.read("cities"), txn.read("latest_counts")
    )
    new_museums, latest_counts = run_in_parallel(
        warehouse.spark,
        lambda: _validate_new_museums(txn, records, loading.LOAD_ORDER),
        lambda: txn.replace("latest_counts", counts),
    )
    existing = txn.read("museums")
    updated = txn.replace(
        "museums",
        loading.apply_counts(
            loading.append_rows(existing, new_museums.rows), latest_counts
        ),
    )
    txn.commit()
    log.info(
        "Merged the latest counts, adding %d cities and %d museums",
        cities.size,
        new_museums.size,
    )
    return loading.with_change_type(updated, existing)


def backfill_populations(warehouse: Warehouse, lookup: PlaceLookup) -> DataFrame:
    """Backfill null city populations. Returns all cities as written, with the lookup ``status``."""
    txn = warehouse.create().begin()
    cities = txn.read("cities")
    is_missing = col("population").isNull()
    to_resolve = cities.where(is_missing).select(
        "id", col("name").alias("city"), "country"
    )
    resolved = materialize(
        resolve_cities(to_resolve, lookup).withColumnRenamed("city", "name"), "cities"
    )
    updated = txn.replace(
        "cities", loading.append_rows(cities.where(~is_missing), resolved)
    )
    txn.commit()
    return updated.join(resolved.select("id", "status"), "id", "left").fillna(
        {"status": "KEPT"}
    )


def deduplicate_cities(warehouse: Warehouse, gazetteer: DataFrame) -> DataFrame:
    """Merge cities that resolve to the same gazetteer place, then merge museums left with duplicate keys.

    ``replaced_rows`` maps each removed row to its surviving id. The job is idempotent.
    Returns all museums as written, with ``n_records`` counting the rows merged into each by this run.
    """
    txn = warehouse.create().begin()
    cities = materialize(
        merging.with_surviving_city(txn.read("cities"), gazetteer), "cities"
    )
    museums = materialize(
        merging.with_surviving_museum(txn.read("museums"), cities), "museums"
    )
    is_survivor = col("id") == col("replaced_by")
    tables = {"cities": cities, "museums": museums}
    for table, df in tables.items():
        txn.replace(table, df.where(is_survivor))
    removed = (
        df.where(~is_survivor).select(
            lit(table).alias("table_name"), "id", "replaced_by"
        )
        for table, df in tables.items()
    )
    txn.append("replaced_rows", union_all(removed))
    txn.commit()
    merge_counts = museums.where(is_survivor & (col("n_records") > 1)).select(
        "id", "n_records"
    )
    return txn.read("museums").join(merge_counts, "id", "left").fillna({"n_records": 1})


def _begin_load(
    txn: Change, records: DataFrame, order_cols: Sequence[str]
) -> NumberedRows:
    """Insert new cities and quarantine records that cannot be loaded as museums."""
    require_columns(records, [*order_cols, *RECORD_TYPES], "Loading")
    position = to_json(struct(*order_cols))
    reason = loading.skip_reason()
    skipped = records.where(reason.isNotNull()).select(
        position.alias("position"), reason.alias("reason"), *RECORD_TYPES
    )
    cities, _ = run_in_parallel(
        txn.store.spark,
        lambda: _insert_new_cities(txn, records, order_cols),
        lambda: _append_to_quarantine(txn, "skipped_records", skipped),
    )
    return cities


def _insert_new_cities(
    txn: Change, records: DataFrame, order_cols: Sequence[str]
) -> NumberedRows:
    cities = loading.new_cities(records, txn.read("cities"), order_cols)
    if cities.size:
        constraints.enforce({"cities": cities.rows}, cities.rows)
        txn.append("cities", cities.rows)
        txn.gather("cities")
    return cities


def _validate_new_museums(
    txn: Change, records: DataFrame, order_cols: Sequence[str]
) -> NumberedRows:
    cities = txn.read("cities")
    museums = loading.new_museums(records, cities, txn.read("museums"), order_cols)
    if museums.size:
        constraints.enforce({"museums": museums.rows}, cities)
    return museums


def _append_to_quarantine(txn: Change, table: str, df: DataFrame) -> None:
    """Append rows not already in the quarantine table. The first column must identify each row's source."""
    existing = prefilter_by_keys(txn.read(table), df.select(df.columns[0]))
    txn.append(table, df.distinct().subtract(existing))
    txn.gather(table)
