"""Running metrics over streams that may contain late or duplicate rows.

There is no watermark, because late rows must not be dropped. The deduplication state holds every id seen so far.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide

from footfall.functions.times import utc_day
from footfall.models.features import X, Y
from footfall.models.regression import fit_lines
from footfall.models.scoring import SavedModel, score
from footfall.operators.frames import other_columns
from footfall.operators.geocoding import hourly_health
from footfall.scratch import materialize
from footfall.sources.store import Change, TableStore
from footfall.streaming.base import StreamJob, append_updates


class LookupHealth(StreamJob):
    """Counts population service responses by hour and outcome, and flags outages."""

    source_table = "geocoder_replies"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "hour_start timestamp, n_calls bigint, n_found bigint, n_no_data bigint, n_refused bigint, "
            "n_errors bigint, outage boolean"
        )
        super().__init__(TableStore(spark, location, {"hours": schema}))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return hourly_health(
            stream_df.select("reply_id", "replied_at", "ok", X).dropDuplicates(
                ["reply_id"]
            )
        )

    def write(self, change: Change, batch_df: DataFrame) -> None:
        change.replace("hours", batch_df)

    def current(self) -> DataFrame:
        return self.store.read("hours")


class RunningFit(StreamJob):
    """Fits a linear regression of visitors on population per year, over all enriched rows seen so far."""

    source_table = "enriched_rows"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "visitors_year int, n bigint, intercept double, slope double, r2 double"
        )
        super().__init__(TableStore(spark, location, {"lines": schema}))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        training_df = (
            stream_df.select("row_ord", "visitors_year", X, Y)
            .dropna()
            .dropDuplicates(["row_ord"])
        )
        return fit_lines(training_df, ["visitors_year"])

    def write(self, change: Change, batch_df: DataFrame) -> None:
        change.replace("lines", batch_df)

    def current(self) -> DataFrame:
        return self.store.read("lines")


class ModelMonitor(StreamJob):
    """Scores deduplicated enriched rows, writes ``predictions``, and tracks model error per UTC day."""

    source_table = "enriched_rows"

    def __init__(self, spark: SparkSession, location: str, model: SavedModel | None):
        schemas = {
            "predictions": "row_ord bigint, exported_at timestamp, population bigint, visitors_count bigint, "
            "model_id bigint, prediction double, residual double",
            "daily_sums": "export_day date, n_rows bigint, n_scored bigint, n_clamped bigint, "
            "error double, absolute_error double, squared_error double",
        }
        super().__init__(TableStore(spark, location, schemas))
        self.model = model

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("row_ord", "exported_at", X, Y).dropDuplicates(
            ["row_ord"]
        )

    def write(self, change: Change, batch_df: DataFrame) -> None:
        scored_df = score(materialize(batch_df, "rows"), self.model)
        residual = col("residual")
        change.append("predictions", scored_df.where(residual.isNotNull()))
        daily_sums = scored_df.groupBy(
            utc_day(col("exported_at")).alias("export_day")
        ).agg(
            count("*").alias("n_rows"),
            count(residual).alias("n_scored"),
            count_if(col("clamped") & residual.isNotNull()).alias("n_clamped"),
            F.sum(residual).alias("error"),
            F.sum(F.abs(residual)).alias("absolute_error"),
            F.sum(residual * residual).alias("squared_error"),
        )
        append_updates(change, "daily_sums", daily_sums, _aggregate_by_day)

    def current(self) -> DataFrame:
        return _aggregate_by_day(self.store.read("daily_sums")).select(
            "export_day",
            "n_rows",
            "n_scored",
            "n_clamped",
            try_divide("error", "n_scored").alias("mean_residual"),
            try_divide("absolute_error", "n_scored").alias("mae"),
            sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
        )


def _aggregate_by_day(sums: DataFrame) -> DataFrame:
    return sums.groupBy("export_day").agg(
        *(F.sum(name).alias(name) for name in other_columns(sums, "export_day"))
    )
