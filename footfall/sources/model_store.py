"""Storage for the trained population regression model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from footfall.operators.frames import summary_table
from footfall.sources.schemas import SCHEMAS
from footfall.sources.store import TableStore


class ModelStore(TableStore):
    """Stores the current model in a single-row ``saved_models`` table for evaluation and scoring."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark,
            location,
            {"saved_models": f"{SCHEMAS['saved_models']}, n_train bigint"},
        )

    def saved_models(self) -> DataFrame:
        return self.read("saved_models")

    def save(self, intercept: float, slope: float, n_train: int) -> None:
        """Overwrite the saved model, assigning the next model id. A failure leaves the previous model intact."""
        change = self.begin()
        model = {
            "model_id": change.version + 1,
            "intercept": intercept,
            "slope": slope,
            "n_train": n_train,
        }
        model_df = summary_table(self.spark, [model], self.schemas["saved_models"])
        change.replace(
            "saved_models", model_df.withColumn("saved_at", current_timestamp())
        )
        change.commit()
