"""Train models on warehouse data and save them."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.config import Holdout
from footfall.jobs.reporting import log_summary
from footfall.models import country_effects
from footfall.models.features import X, Y, model_features, split_features
from footfall.models.forest import AttendanceForest, museum_histories
from footfall.models.regression import MIN_POINTS, Line, fit_summary, line_from_summary
from footfall.models.scoring import (
    error_metrics,
    grade,
    get_latest_model,
    clamp_non_negative,
)
from footfall.operators.frames import empty_table
from footfall.operators.joins import join_dimension
from footfall.operators.loading import MUSEUM_KEY
from footfall.scratch import cached, materialize
from footfall.sources.model_store import ModelStore
from footfall.sources.store import TableStore
from footfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The fitted linear model and its holdout R-squared. ``save_error`` holds the reason if saving failed."""

    n_train: int
    n_test: int
    intercept: float
    slope: float
    r2: float | None
    grade: str
    save_error: str | None


def train_linear_model_from_warehouse(
    warehouse: Warehouse, model_store: ModelStore, holdout: Holdout = Holdout()
) -> TrainingResult | None:
    """Run ``train_linear_model`` on the current warehouse snapshot."""
    snapshot = warehouse.begin()
    return train_linear_model(
        snapshot.read("museums"), snapshot.read("cities"), model_store, holdout
    )


def train_linear_model(
    museums: DataFrame,
    cities: DataFrame,
    model_store: ModelStore,
    holdout: Holdout = Holdout(),
) -> TrainingResult | None:
    """Regress visitors on population using the training split, evaluate on the test split, and save the model.

    With fewer than two feature rows, returns None and leaves any previously saved model in place.
    """
    with cached(model_features(museums, cities, ["museum_id"])) as features:
        split_df = split_features(features, holdout)
        is_test = col("split_name") == "test"
        summary = fit_summary(split_df.where(~is_test))
        if not summary.n:
            log.warning("There are too few features to train on")
            return None
        model, save_error = _save_and_reload(
            model_store, line_from_summary(summary), summary.n
        )
        r2 = error_metrics(col(Y) - model.at(col(X)))["r2"]
        metrics = (
            split_df.where(is_test)
            .agg(count("*").alias("n"), r2)
            .withColumn("grade", grade(col("r2")))
            .first()
        )
    log.info(
        "Fitted %s on %d rows. R² on %d others is %s: %s",
        model,
        summary.n,
        metrics.n,
        metrics.r2,
        metrics.grade,
    )
    return TrainingResult(
        summary.n,
        metrics.n,
        model.intercept,
        model.slope,
        metrics.r2,
        metrics.grade,
        save_error,
    )


def train_country_effects(
    museums: DataFrame, cities: DataFrame, model_dir: str
) -> DataFrame:
    """Tune the linear model with per-country offsets, save the selected model, and return each penalty's score."""
    tuning = country_effects.tune_country_effects(
        model_features(museums, cities, ["city_id", "country"])
    )
    if tuning.model:
        txn = TableStore(
            museums.sparkSession, model_dir, country_effects.MODEL_SCHEMAS
        ).begin()
        for table, df in tuning.model.items():
            txn.replace(table, df)
        txn.commit()
    else:
        log.warning("Cross-validation needs features in at least two folds")
    return tuning.scores


def train_forest(museums: DataFrame, cities: DataFrame, model_dir: str) -> DataFrame:
    """Train the forest and linear models on all years but the latest, and return their predictions for that year.

    The forest is saved and reloaded before predicting. Error metrics are logged for both models.
    """
    spark = museums.sparkSession
    year = col("visitors_year")
    features = materialize(
        model_features(museums, cities, ["museum_id", *MUSEUM_KEY, "country"]),
        "features",
    )
    latest_year = features.agg(F.max(year)).first()[0]
    summary = fit_summary(features.where(year < latest_year))
    if summary.n < MIN_POINTS:
        log.warning("There are too few features before the latest year to train on")
        return empty_table(
            spark,
            "museum_id bigint, actual_visitors bigint, line_prediction double, prediction double",
        )

    histories = materialize(museum_histories(features), "histories")
    AttendanceForest.fit(histories.where(year < latest_year)).save(model_dir)
    predictions = AttendanceForest.load(spark, model_dir).predict(
        histories.where(year == latest_year)
    )
    comparison = join_dimension(
        features.where(year == latest_year), predictions, MUSEUM_KEY
    ).select(
        "museum_id",
        Y,
        clamp_non_negative(line_from_summary(summary).at(col(X))).alias(
            "line_prediction"
        ),
        "prediction",
    )
    comparison = materialize(comparison, "predictions")
    for title, column in (("Line", "line_prediction"), ("Forest", "prediction")):
        log_summary(
            f"{title} on {latest_year}",
            comparison.agg(*error_metrics(col(Y) - col(column)).values()),
        )
    return comparison.withColumnRenamed(Y, "actual_visitors")


def _save_and_reload(
    model_store: ModelStore, model: Line, n_train: int
) -> tuple[Line, str | None]:
    try:
        model_store.save(model.intercept, model.slope, n_train)
        reloaded = get_latest_model(model_store.saved_models())
        if reloaded and reloaded.line == model:
            return reloaded.line, None
        save_error = f"it reads back as {reloaded}"
    except (OSError, Py4JJavaError, PySparkException) as error:
        save_error = str(error)
    log.error("The model could not be saved: %s", save_error)
    return model, save_error
