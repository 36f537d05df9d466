"""Queries that replay a stored table through a streaming job in micro-batches and return the job's result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.operators.loading import with_city
from footfall.plans.inputs import (
    build_place_lookup,
    load_latest_model,
    create_scratch_warehouse,
)
from footfall.scratch import scratch_path
from footfall.sources.tables import read_table
from footfall.streaming.base import StreamJob
from footfall.streaming.listings import LatestListings, PageMuseumsJob
from footfall.streaming.monitors import LookupHealth, ModelMonitor, RunningFit
from footfall.streaming.replay import replay
from footfall.streaming.warehouse import WarehouseLoader


def stream_etl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched museums from each page's latest valid response."""
    job = PageMuseumsJob(
        spark, scratch_path(spark, "pages"), build_place_lookup(spark, data_dir)
    )
    _replay_source_table(spark, data_dir, job, "response_id")
    return job.current()


def stream_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each museum's most recently scraped visitor count, regardless of arrival order."""
    job = LatestListings(spark, scratch_path(spark, "listings"))
    _replay_source_table(spark, data_dir, job, "row_ord")
    return job.current()


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse incrementally and return the inserted museums with their cities."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    max_existing_id = warehouse.read("museums").agg(F.max("id")).first()[0] or 0
    _replay_source_table(spark, data_dir, WarehouseLoader(warehouse), "row_ord")
    return with_city(
        warehouse.read("museums").where(col("id") > max_existing_id),
        warehouse.read("cities"),
    )


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population service responses by hour and flag outages."""
    job = LookupHealth(spark, scratch_path(spark, "health"))
    _replay_source_table(spark, data_dir, job, "reply_id")
    return job.current()


def stream_running_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress attendance on population for each year, using all enriched rows received so far."""
    job = RunningFit(spark, scratch_path(spark, "lines"))
    _replay_source_table(spark, data_dir, job, "row_ord")
    return job.current()


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's daily error metrics on incoming enriched rows."""
    job = ModelMonitor(
        spark, scratch_path(spark, "monitor"), load_latest_model(spark, data_dir)
    )
    _replay_source_table(spark, data_dir, job, "row_ord")
    return job.current()


def _replay_source_table(
    spark: SparkSession, data_dir: str, job: StreamJob, arrival: str
) -> None:
    replay(
        read_table(spark, data_dir, job.source_table),
        arrival,
        job,
        scratch_path(spark, "inbox"),
    )
