"""Bootstrap job: build the CSV, warehouse and model on the first run, and rebuild them if they go missing."""

import logging

from pyspark.sql import DataFrame

from footfall.config import Holdout, ListingRules
from footfall.files import Folder
from footfall.functions.columns import total
from footfall.jobs.etl import CSV_FOLDER, run_etl
from footfall.jobs.load import load_etl_output
from footfall.jobs.train import train_linear_model_from_warehouse
from footfall.operators.enrichment import PlaceLookup
from footfall.sources.csv import count_records
from footfall.sources.model_store import ModelStore
from footfall.sources.store import TableStore
from footfall.sources.warehouse import MAIN_TABLES, Warehouse

log = logging.getLogger(__name__)

RAN, SKIPPED = "RAN", "SKIPPED"

# The stage that produces each artifact.
ARTIFACT_STAGES = {
    "csv": "extract",
    "cities": "load",
    "museums": "load",
    "model": "train",
}


class StageFailed(Exception):
    """Raised when a stage fails. Downstream stages are not started, and the next run resumes from this stage."""


class Bootstrap:
    """A three-stage pipeline whose stages exchange data only through output written under a shared root path.

    A stage is marked complete after its output is fully written. Output alone does not prove completion, since a
    stage may have been interrupted or had nothing to write. Neither does the marker alone, since the output may have
    been deleted: a missing warehouse reruns all stages, and a missing model reruns training.
    """

    def __init__(
        self,
        responses: DataFrame,
        lookup: PlaceLookup,
        location: str,
        rules: ListingRules = ListingRules(),
        holdout: Holdout = Holdout(),
    ):
        self.spark = responses.sparkSession
        self.responses = responses
        self.lookup = lookup
        self.rules = rules
        self.holdout = holdout
        self.folder = Folder(self.spark, location)
        self.warehouse = Warehouse(self.spark, self.folder.child("warehouse"))
        self.models = ModelStore(self.spark, self.folder.child("model"))
        self.progress = TableStore(self.spark, self.folder.child("_progress"), {})

    def start(self) -> dict[str, str]:
        """Run the incomplete stages in order and return each stage's status, RAN or SKIPPED."""
        if not self.warehouse.holds(*MAIN_TABLES):
            # Clear the completion markers first, so an interruption cannot leave an empty warehouse marked as loaded.
            self._record({})
            self.warehouse.start_over()
        completed_stages = self.progress.begin().notes
        statuses = {}
        if (
            completed_stages.get("extract")
            and "load" not in completed_stages
            and not self.folder.has(CSV_FOLDER)
        ):
            del completed_stages["extract"]
        if completed_stages.get("train") and not self.models.holds("saved_models"):
            del completed_stages["train"]
        stages = {
            "extract": self.extract,
            "load": lambda: completed_stages["extract"] and self.load(),
            "train": self.train,
        }
        for stage, run_stage in stages.items():
            statuses[stage] = SKIPPED if stage in completed_stages else RAN
            if statuses[stage] == RAN:
                try:
                    completed_stages[stage] = run_stage()
                except Exception as error:
                    raise StageFailed(f"The {stage} stage failed: {error}") from error
                self._record(completed_stages)
            log.info("Stage %s: %s", stage, statuses[stage])
        return statuses

    def extract(self) -> bool:
        return (
            run_etl(self.responses, self.lookup, self.folder.path, self.rules).csv_path
            is not None
        )

    def load(self) -> bool:
        return load_etl_output(self.warehouse, self.folder.path).museums_added > 0

    def train(self) -> bool:
        result = train_linear_model_from_warehouse(
            self.warehouse, self.models, self.holdout
        )
        if result and result.save_error:
            raise OSError(result.save_error)
        return result is not None

    def artifact_sizes(self) -> dict[str, int]:
        """Return each artifact's row count (training rows for the model), or 0 if it is missing."""
        transaction = self.warehouse.begin()
        return {
            "csv": (
                count_records(self.spark, self.folder.child(CSV_FOLDER))
                if self.folder.has(CSV_FOLDER)
                else 0
            ),
            "cities": transaction.read("cities").count(),
            "museums": transaction.read("museums").count(),
            "model": self.models.saved_models().agg(total("n_train")).first()[0],
        }

    def _record(self, completed_stages: dict[str, bool]) -> None:
        """Persist the completed stages and whether each one produced output."""
        transaction = self.progress.begin()
        transaction.notes = completed_stages
        transaction.commit()
