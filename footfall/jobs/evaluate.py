"""Evaluate the saved model on warehouse data and use it to score places, without retraining."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from footfall.jobs.parallel import run_in_parallel
from footfall.jobs.reporting import log_preview
from footfall.models import plots
from footfall.models.description import profile_features, column_statistics_agg
from footfall.models.features import FEATURE_COLUMNS
from footfall.models.scoring import (
    get_latest_model,
    overall_metrics,
    score,
    score_gazetteer,
)
from footfall.operators.frames import require_columns, summary_table
from footfall.scratch import cached
from footfall.sources.tables import write_table

log = logging.getLogger(__name__)

_METRICS = "model_id bigint, n bigint, n_clamped bigint, r2 double, mae double, mse double, rmse double"


@dataclass(frozen=True)
class Evaluation:
    """A single row of ``metrics`` plus feature and prediction previews. All are empty if ``skipped`` has a reason."""

    metrics: DataFrame
    first_features: list[Row]
    first_predictions: list[Row]
    skipped: str | None = None


def evaluate_model(
    features: DataFrame, saved_models: DataFrame, output_dir: str
) -> Evaluation:
    """Evaluate the latest model on all feature rows.

    Writes ``metrics``, ``feature_profile``, ``predictions``, ``fitted_line`` and ``axis_ranges``.
    """
    require_columns(features, ["museum_id", *FEATURE_COLUMNS], "Evaluation")
    spark = features.sparkSession
    model = get_latest_model(saved_models)
    with cached(features):
        scored = score(features, model)
        summary = overall_metrics(
            scored, column_statistics_agg(features).alias("statistics")
        ).first()
        if summary is None:
            reason = (
                "there are no features" if model else "there is no usable saved model"
            )
            log.warning("Nothing is evaluated: %s", reason)
            return Evaluation(overall_metrics(scored), [], [], reason)

        def write_output(name: str, df: DataFrame) -> DataFrame:
            return write_table(df, f"{output_dir}/{name}")

        axes = plots.Axes.around(
            *(
                limit
                for row in summary.statistics
                for limit in (row.min_value, row.max_value)
            )
        )
        metrics, feature_preview, predictions, *_ = run_in_parallel(
            spark,
            lambda: write_output(
                "metrics", summary_table(spark, [summary.asDict()], _METRICS)
            ),
            lambda: log_preview("Features", features, ["museum_id"], 5),
            lambda: write_output("predictions", plots.actual_vs_predicted(scored)),
            lambda: write_output(
                "feature_profile", profile_features(features, summary.statistics)
            ),
            lambda: write_output("fitted_line", plots.line_points(scored)),
            lambda: write_output(
                "axis_ranges",
                summary_table(spark, [axes.as_doubles()], plots.LIMITS_SCHEMA),
            ),
        )
    log.info(
        "Evaluation: %s",
        ", ".join(f"{name}={summary[name]}" for name in metrics.columns),
    )
    return Evaluation(
        metrics,
        feature_preview,
        log_preview("Predictions", predictions, ["museum_id"], 10),
    )


def publish_place_scores(
    gazetteer: DataFrame, saved_models: DataFrame, table_dir: str
) -> DataFrame:
    """Write the latest model's predictions for all places and return them as read back from storage.

    The table is partitioned by model, so a rerun overwrites only that model's partition.
    """
    model = get_latest_model(saved_models)
    scores = score_gazetteer(gazetteer, model)
    if model is None:
        log.warning("No place is scored: there is no usable saved model")
        return scores
    saved_scores = write_table(
        scores.drop("model_id"), f"{table_dir}/model_id={model.model_id}"
    )
    return saved_scores.withColumn(
        "model_id", lit(model.model_id).cast("bigint")
    ).select(*scores.columns)
