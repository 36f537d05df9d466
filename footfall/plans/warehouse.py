"""Queries for the interchange CSV and for warehouse loading and maintenance."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footfall.files import TemporaryFolder
from footfall.jobs import load
from footfall.jobs.bootstrap import ARTIFACT_STAGES, Bootstrap
from footfall.jobs.export import (
    export_warehouse,
    load_database,
    read_back,
    seed_database,
)
from footfall.jobs.refresh import refresh_warehouse
from footfall.operators import loading
from footfall.operators.attendance import city_museum_totals
from footfall.operators.constraints import RULES, count_violations
from footfall.operators.frames import other_columns, summary_table, union_all
from footfall.operators.history import fill_population_gaps, population_periods
from footfall.operators.requests import answer_requests
from footfall.plans.inputs import (
    build_place_lookup,
    read_tables,
    create_scratch_warehouse,
)
from footfall.scratch import scratch_path
from footfall.sources.csv import parse_csv_files, write_csv
from footfall.sources.database import Database
from footfall.sources.model_store import ModelStore
from footfall.sources.schemas import RECORD_TYPES
from footfall.sources.tables import read_table
from footfall.sources.warehouse import MAIN_TABLES, Warehouse

_FIRST_ROW = {"row_ord": "first_row_ord"}


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched rows to CSV and read them back."""
    records = read_table(spark, data_dir, "enriched_rows").select(
        "row_ord", *RECORD_TYPES
    )
    return write_csv(records, scratch_path(spark, "csv"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input CSV files into typed records and report rejected files."""
    read_result = parse_csv_files(read_table(spark, data_dir, "csv_files"))
    return load.report_rejected_files(read_result, scratch_path(spark, "reports"))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first incoming record for each city, including cities already in the warehouse."""
    return loading.first_city_records(
        read_table(spark, data_dir, "enriched_rows")
    ).withColumnsRenamed(_FIRST_ROW)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a museum ID to each incoming row, treating all rows as new."""
    records, museums = read_tables(spark, data_dir, "enriched_rows", "museums")
    return loading.assign_next_ids(records.select("row_ord").distinct(), museums).rows


def insert_new_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that a load would insert, with their IDs."""
    records, cities = read_tables(spark, data_dir, "enriched_rows", "cities")
    return (
        loading.new_cities(records, cities)
        .rows.select(*cities.columns, "row_ord")
        .withColumnsRenamed(_FIRST_ROW)
    )


def resolve_city_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid incoming row with the ID of its existing or new city."""
    return loading.with_city_id(
        read_table(spark, data_dir, "enriched_rows"),
        _get_cities_after_load(spark, data_dir),
    )


def insert_new_museums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the museum rows that a load would insert, with their museum and city IDs."""
    records, museums = read_tables(spark, data_dir, "enriched_rows", "museums")
    new_museums = loading.new_museums(
        records, _get_cities_after_load(spark, data_dir), museums
    ).rows
    return new_museums.select(*museums.columns, "row_ord").withColumnsRenamed(
        _FIRST_ROW
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows by load outcome: inserted, invalid, or ignored with a matching or changed count."""
    return loading.batch_counts(
        *read_tables(spark, data_dir, "enriched_rows", "cities", "museums")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each warehouse constraint in the existing and incoming rows."""
    tables = dict(zip(RULES, read_tables(spark, data_dir, *RULES)))
    return count_violations(tables, tables["cities"])


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinitialize an existing warehouse, preserving its rows, and return each table's row count and max ID."""
    snapshot = create_scratch_warehouse(spark, data_dir).create().begin()
    return union_all(
        snapshot.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            F.max("id").alias("last_id"),
        )
        for name in ("cities", "museums")
    )


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new cities to the cities table and return the committed table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    transaction = warehouse.begin()
    transaction.append("cities", insert_new_cities(spark, data_dir))
    transaction.commit()
    return warehouse.read("cities")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the museums table from the warehouse."""
    return create_scratch_warehouse(spark, data_dir).read("museums")


def load_csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input CSV files into the warehouse and return all museums left-joined to their cities."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.load_csv_batch(
        warehouse, parse_csv_files(read_table(spark, data_dir, "csv_files"))
    )
    return loading.with_city(
        warehouse.read("museums"), warehouse.read("cities"), "left"
    )


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel a load between its two table writes, rerun it, and return the museum totals per city."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    records = read_table(spark, data_dir, "enriched_rows")
    with suppress(load.LoadCancelledError):
        load.load_records(warehouse, records, should_stop=lambda: True)
    reopened = Warehouse(spark, warehouse.folder.path)
    load.load_records(reopened, records)
    return city_museum_totals(reopened.read("museums"), reopened.read("cities"))


def upsert_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rows, keeping the latest visitor count per museum and year, and return all museums."""
    return load.upsert_records(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, "enriched_rows"),
    )


def backfill_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing city populations from the gazetteer and return all cities."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return load.backfill_populations(warehouse, build_place_lookup(spark, data_dir))


def city_population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's population history from the incoming rows as validity periods (SCD Type 2)."""
    return population_periods(read_table(spark, data_dir, "enriched_rows"))


def population_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming row missing a population, return its city's last known population as of that row."""
    return fill_population_gaps(read_table(spark, data_dir, "enriched_rows"))


def refresh_warehouse_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse directly from page responses, retrain the model, and return the inserted museums."""
    return refresh_warehouse(
        read_table(spark, data_dir, "api_responses"),
        build_place_lookup(spark, data_dir),
        create_scratch_warehouse(spark, data_dir),
        ModelStore(spark, scratch_path(spark, "model")),
        scratch_path(spark, "reports"),
    ).added


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bootstrap job twice on an initially empty path and report each run's outcomes and artifact row counts."""
    responses = read_table(spark, data_dir, "api_responses")
    output_path = scratch_path(spark, "bootstrap")
    report = []
    for run_no in (1, 2):
        job = Bootstrap(responses, build_place_lookup(spark, data_dir), output_path)
        outcomes, row_counts = job.start(), job.artifact_sizes()
        report += [
            {
                "run_no": run_no,
                "artifact": artifact,
                "outcome": outcomes[stage],
                "n_rows": row_counts[artifact],
            }
            for artifact, stage in ARTIFACT_STAGES.items()
        ]
    return summary_table(
        spark, report, "run_no int, artifact string, outcome string, n_rows bigint"
    )


def rebuild_lost_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bootstrap job, delete both warehouse tables, rerun it, and return the rebuilt museums."""
    responses = read_table(spark, data_dir, "api_responses")
    lookup = build_place_lookup(spark, data_dir)
    output_folder = TemporaryFolder(spark, scratch_path(spark, "bootstrap"))
    Bootstrap(responses, lookup, output_folder.path).start()
    for table in MAIN_TABLES:
        output_folder.remove_part(f"warehouse/{table}")
    restarted_job = Bootstrap(responses, lookup, output_folder.path)
    restarted_job.start()
    return loading.with_city(
        restarted_job.warehouse.read("museums"), restarted_job.warehouse.read("cities")
    )


def warehouse_database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cities and museums to the session's database and read back each museum with its city."""
    database = Database.from_session(spark)
    export_warehouse(
        *read_tables(spark, data_dir, "cities", "museums"),
        database,
        scratch_path(spark, "reports"),
    )
    return loading.with_city(
        read_back(database, "museums"), read_back(database, "cities")
    )


def load_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the session's database from the stored tables, load the incoming rows, and return its museums."""
    database = Database.from_session(spark)
    reports_path = scratch_path(spark, "reports")
    seed_database(*read_tables(spark, data_dir, *MAIN_TABLES), database, reports_path)
    load_result = load_database(
        read_table(spark, data_dir, "enriched_rows"), database, reports_path
    )
    museums = loading.with_city(
        read_back(database, "museums"), read_back(database, "cities")
    )
    return museums.withColumn("is_new", col("museum_id") > load_result.last_stored_id)


def warehouse_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse partitioned by year and sorted by key, then look up museums by incoming city and year."""
    source_tables = read_tables(spark, data_dir, *MAIN_TABLES)
    snapshot = (
        Warehouse(spark, scratch_path(spark, "warehouse"))
        .create(*source_tables)
        .begin()
    )
    return answer_requests(
        read_table(spark, data_dir, "enriched_rows"), *map(snapshot.read, MAIN_TABLES)
    )


def merge_duplicate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cities that match the same gazetteer place and return each remaining museum with its city."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    museums = load.deduplicate_cities(
        warehouse, read_table(spark, data_dir, "gazetteer")
    )
    joined = loading.with_city(museums, warehouse.read("cities"), "left")
    return joined.select(*other_columns(joined, "n_records"), "n_records")


def _get_cities_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.append_rows(
        read_table(spark, data_dir, "cities"), insert_new_cities(spark, data_dir)
    )
