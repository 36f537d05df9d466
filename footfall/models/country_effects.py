"""Linear regression on population with an L2-regularized offset per country, tuned by cross-validation.

The model minimizes mean squared error plus penalty * sum(offset^2). For a given line, the offset of a country with
n of the N training rows is its mean residual times the shrinkage factor n / (n + penalty * N). The problem then
reduces to weighted least squares, where that country's mean has weight n * (1 - factor). A single pass that computes
the moments per country and fold is therefore enough for every fold and penalty, and no one-hot encoding is needed
regardless of the number of countries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_keys,
    pmod,
    sqrt,
)

from footfall.models.features import X
from footfall.models.regression import (
    line_from_summary,
    moments,
    pool_moments,
    with_linear_fit,
)
from footfall.models.scoring import clamp_non_negative
from footfall.operators.frames import summary_table
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize

PENALTIES = (0.00001, 0.0001, 0.001, 0.01, 0.1, 1.0)
FOLDS = 5

MODEL_SCHEMAS = {
    "line": "penalty double, intercept double, slope double",
    "offsets": "country string, offset double",
}

_NO_FOLD = -1
_MODEL_KEY = ["held_out", "penalty"]


class TuningResult(NamedTuple):
    """Cross-validation ``scores`` for all penalties, and the ``model`` tables for the best one, fitted on all rows."""

    scores: DataFrame
    model: dict[str, DataFrame] | None


def tune_country_effects(
    features: DataFrame, penalties: Sequence[float] = PENALTIES, n_folds: int = FOLDS
) -> TuningResult:
    """Cross-validate positive ``penalties``. Folds are grouped by city to prevent data leakage."""
    if min(penalties) <= 0:
        raise ValueError(
            "Penalties must be positive, or the offsets cannot be told from the intercept"
        )
    moments_df = features.groupBy(
        pmod("city_id", lit(n_folds)).cast("int").alias("fold"), "country"
    ).agg(*moments())
    moments_df = materialize(moments_df, "folds")
    fold_sizes = dict(moments_df.groupBy("fold").agg(F.sum("n")).collect())
    schema = "candidate int, penalty double, cv_rmse double, chosen boolean"
    if len(fold_sizes) < 2:
        return TuningResult(summary_table(features.sparkSession, [], schema), None)

    fits_df, offsets_df = _fit_all(moments_df, fold_sizes, penalties)
    cv_rmse = dict(_held_out_rmse(moments_df, fits_df, offsets_df).collect())
    best_penalty = min(penalties, key=lambda penalty: (cv_rmse[penalty], -penalty))
    scores = [
        {
            "candidate": candidate_id,
            "penalty": penalty,
            "cv_rmse": cv_rmse[penalty],
            "chosen": penalty == best_penalty,
        }
        for candidate_id, penalty in enumerate(penalties, start=1)
    ]
    is_final_model = (col("held_out") == _NO_FOLD) & (col("penalty") == best_penalty)
    model = {
        "line": fits_df.where(is_final_model),
        "offsets": offsets_df.where(is_final_model),
    }
    return TuningResult(summary_table(features.sparkSession, scores, schema), model)


def predict_with_offsets(
    df: DataFrame, fit_df: DataFrame, offsets_df: DataFrame
) -> DataFrame:
    """Add a saved model's non-negative ``prediction`` to rows with a country and a population."""
    prediction = line_from_summary(fit_df.first()).at(col(X)) + coalesce(
        "offset", lit(0.0)
    )
    joined_df = join_dimension(df, offsets_df, ["country"], "left")
    return joined_df.select(
        *df.columns, clamp_non_negative(prediction).alias("prediction")
    )


def _fit_all(
    moments_df: DataFrame, fold_sizes: dict[int, int], penalties: Sequence[float]
) -> tuple[DataFrame, DataFrame]:
    """Fit the coefficients and country offsets for each penalty, once per held-out fold and once on all rows."""
    train_sizes = {
        fold: sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
        for fold in (_NO_FOLD, *fold_sizes)
    }
    train_size_map = map_from_arrays(
        lit(list(train_sizes)), lit(list(train_sizes.values()))
    )
    train_df = moments_df.select(
        "*", explode(map_keys(train_size_map)).alias("held_out")
    ).where("held_out != fold")
    n = col("n")
    scaled_penalty = col("penalty") * train_size_map[col("held_out")]
    country_df = materialize(
        pool_moments(train_df, ["held_out", "country"]), "countries"
    ).withColumn("penalty", explode(lit([float(penalty) for penalty in penalties])))
    fitted_df = with_linear_fit(
        pool_moments(
            country_df.withColumn("n", n * scaled_penalty / (n + scaled_penalty)),
            _MODEL_KEY,
        )
    )
    # Safe to collect: there is one row per fold and penalty, regardless of input size.
    rows = [
        row.asDict()
        for row in fitted_df.select(*_MODEL_KEY, "intercept", "slope").collect()
    ]
    fits_df = broadcast(
        summary_table(
            moments_df.sparkSession, rows, f"held_out int, {MODEL_SCHEMAS['line']}"
        )
    )
    offset = n / (n + scaled_penalty) * _mean_residual()
    return fits_df, country_df.join(fits_df, _MODEL_KEY).select(
        *_MODEL_KEY, "country", offset.alias("offset")
    )


def _held_out_rmse(
    moments_df: DataFrame, fits_df: DataFrame, offsets_df: DataFrame
) -> DataFrame:
    validation_df = (
        moments_df.withColumnRenamed("fold", "held_out")
        .join(fits_df, "held_out")
        .join(offsets_df, [*_MODEL_KEY, "country"], "left")
    )
    slope = col("slope")
    bias = _mean_residual() - coalesce("offset", lit(0.0))
    centered_sse = col("syy") - 2 * slope * col("sxy") + slope * slope * col("sxx")
    squared_error = greatest(centered_sse, lit(0.0)) + col("n") * bias * bias
    return validation_df.groupBy("penalty").agg(sqrt(F.sum(squared_error) / F.sum("n")))


def _mean_residual() -> Column:
    return col("mean_y") - col("intercept") - col("slope") * col("mean_x")
