"""Refresh an existing warehouse and its model directly from page responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.config import Holdout, ListingRules
from footfall.jobs.etl import RECORD_ORDER, extract_records
from footfall.jobs.load import LoadResult, load_records
from footfall.jobs.reporting import log_preview
from footfall.jobs.train import TrainingResult, train_linear_model
from footfall.operators.attendance import museum_listing
from footfall.operators.enrichment import PlaceLookup
from footfall.operators.loading import with_city
from footfall.scratch import materialize
from footfall.sources.model_store import ModelStore
from footfall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``added`` holds the inserted museums with their city population and source response id."""

    added: DataFrame
    load: LoadResult
    first_museums: list[Row]
    training: TrainingResult | None


def refresh_warehouse(
    responses: DataFrame,
    lookup: PlaceLookup,
    warehouse: Warehouse,
    model_store: ModelStore,
    report_dir: str,
    rules: ListingRules = ListingRules(),
    holdout: Holdout = Holdout(),
) -> RefreshResult:
    """Extract, load and retrain without writing an intermediate CSV."""
    records = extract_records(responses, lookup, report_dir, rules).records
    load_result = load_records(
        warehouse, materialize(records, "records"), list(RECORD_ORDER)
    )
    snapshot = warehouse.begin()
    museums = snapshot.read("museums")
    cities = snapshot.read("cities")

    min_new_city_id = load_result.cities.agg(F.min("id")).first()[0]
    flagged_cities = cities.select(
        "id",
        "population",
        (col("id") >= min_new_city_id).eqNullSafe(True).alias("city_is_new"),
    )
    added = with_city(
        museums.join(load_result.museums.select("id", "response_id"), "id"),
        flagged_cities,
    ).select(
        "museum_id",
        "name",
        "visitors_count",
        "visitors_year",
        "city_id",
        "population",
        "city_is_new",
        "response_id",
    )
    preview_rows = log_preview(
        "Stored museums", museum_listing(museums, cities), ["museum_id"], 50
    )
    return RefreshResult(
        added,
        load_result,
        preview_rows,
        train_linear_model(museums, cities, model_store, holdout),
    )
