"""Scoring, evaluation and grading of saved linear models."""

from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    inline,
    isnan,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from footfall.functions.numbers import is_finite, round_half_even
from footfall.functions.places import positive
from footfall.models.features import X, Y
from footfall.models.regression import Line
from footfall.operators.frames import empty_table, union_all
from footfall.operators.ordering import number_rows

# Grades for an R-squared above each threshold, then the fallbacks for other non-negative values and for the rest.
GRADES = ((0.8, "Good"), (0.5, "Moderate"), (0.2, "Low"))
GRADE_FROM_ZERO = "Terrible"
WORST_GRADE = "CATASTROPHIC :("

# Batch size that keeps each aggregation within the limits of whole-stage code generation.
MODELS_PER_PASS = 16


class SavedModel(NamedTuple):
    model_id: int
    line: Line


def filter_valid_models(saved_models: DataFrame) -> DataFrame:
    has_finite_coefs = is_finite(col("intercept")) & is_finite(col("slope"))
    return saved_models.where(has_finite_coefs).select("model_id", "intercept", "slope")


def get_latest_model(saved_models: DataFrame) -> SavedModel | None:
    """Return the valid model with the highest id, or None if there is none."""
    row = filter_valid_models(saved_models).orderBy(desc("model_id")).first()
    return row and SavedModel(row.model_id, Line(row.intercept, row.slope))


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def with_predictions(df: DataFrame, model: SavedModel | None) -> DataFrame:
    """Add ``model_id``, a non-negative ``prediction`` and a ``clamped`` flag. Return no rows if ``model`` is None."""
    model_id, line = model or SavedModel(0, Line(0.0, 0.0))
    y_pred = line.at(col(X))
    return df.where(lit(model is not None)).withColumns(
        {
            "model_id": lit(model_id).cast("bigint"),
            "prediction": clamp_non_negative(y_pred),
            "clamped": y_pred < 0,
        }
    )


def score(features: DataFrame, model: SavedModel | None) -> DataFrame:
    """Apply ``with_predictions`` and add the ``residual`` (actual minus predicted)."""
    return with_predictions(features, model).withColumn(
        "residual", col(Y) - col("prediction")
    )


def score_gazetteer(gazetteer: DataFrame, model: SavedModel | None) -> DataFrame:
    """Predict museum attendance for each gazetteer place, or null where the population is unknown."""
    has_population = positive(col(X)).isNotNull()
    predicted = when(has_population, round_half_even(col("prediction"))).alias(
        "predicted_visitors"
    )
    return with_predictions(gazetteer, model).select(
        "place_id", "city", "country", X, "model_id", predicted
    )


def error_metrics(error: Column) -> dict[str, Column]:
    """Return the ``r2``, ``mae``, ``mse`` and ``rmse`` aggregates for errors against ``visitors_count``.

    R-squared is 1 - SSE/SST and may be negative. It is null for a single row. For a constant target it is 1 if
    the predictions are exact, and 0 otherwise.
    """
    mse = avg(error * error)
    r2 = (
        when(count("*") < 2, None)
        .when(F.min(Y) == F.max(Y), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(Y)))
    )
    metrics = {"r2": r2, "mae": avg(F.abs(error)), "mse": mse, "rmse": sqrt(mse)}
    return {name: value.alias(name) for name, value in metrics.items()}


def grade(r2: Column) -> Column:
    """Map ``r2`` to a grade label. NaN is checked first, because Spark treats it as greater than any number."""
    grade_expr = when(isnan(r2), WORST_GRADE)
    for threshold, label in GRADES:
        grade_expr = grade_expr.when(r2 > threshold, label)
    return grade_expr.when(r2 >= 0, GRADE_FROM_ZERO).otherwise(WORST_GRADE)


def overall_metrics(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row of counts, error metrics and any ``extra_aggs`` for the model that scored the rows."""
    counts = count("*").alias("n"), count_if("clamped").alias("n_clamped")
    return scored.groupBy("model_id").agg(
        *counts, *error_metrics(col("residual")).values(), *extra_aggs
    )


def rank_models(features: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Evaluate, grade and rank all valid models by ascending RMSE, breaking ties in favour of the newer model.

    Models are fetched in batches and inlined as literals in one aggregation per batch, to avoid duplicating rows.
    """

    def build_metrics(model_id: int, intercept: float, slope: float) -> Column:
        metrics = error_metrics(
            col(Y) - clamp_non_negative(Line(intercept, slope).at(col(X)))
        )
        return struct(
            lit(model_id).cast("bigint").alias("model_id"),
            *map(metrics.get, ("mae", "rmse", "r2"))
        )

    results = [
        empty_table(
            features.sparkSession, "model_id bigint, mae double, rmse double, r2 double"
        )
    ]
    for batch in batched(
        filter_valid_models(saved_models).toLocalIterator(), MODELS_PER_PASS
    ):
        wide = features.agg(
            count("*").alias("n"),
            array(*(build_metrics(*model) for model in batch)).alias("all"),
        )
        results.append(wide.where(col("n") > 0).select(inline("all")))
    graded = union_all(results).withColumns(
        {"grade": grade(col("r2")), "age": bitwise_not("model_id")}
    )
    ranked = number_rows(graded, ["rmse", "age"], "model_rank").rows
    return ranked.withColumn("model_rank", col("model_rank").cast("int")).drop("age")
