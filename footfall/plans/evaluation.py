"""Queries that profile the features and evaluate the saved models on them."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.evaluate import evaluate_model, publish_place_scores
from footfall.models import description, plots, scoring
from footfall.models.features import sample_by_country
from footfall.plans.inputs import features, read_tables, build_scored_features
from footfall.scratch import scratch_path
from footfall.sources.tables import read_table


def feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each feature column."""
    return description.column_statistics(features(spark, data_dir)).select(
        "column_name", "data_type", "n"
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, count, mean, dispersion and exact quartiles of each feature column."""
    return description.profile_features(features(spark, data_dir, reused=True))


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the feature profile to one row per statistic and one column per feature."""
    return description.transpose_profile(feature_profile(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and tail percentiles of both feature columns, per year and overall."""
    return description.approximate_percentiles(
        features(spark, data_dir, "visitors_year")
    )


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between attendance and city population for each year."""
    return description.yearly_correlation(features(spark, data_dir, "visitors_year"))


def padded_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis limits for the scatter plot of population against visitors."""
    return plots.axis_limits(features(spark, data_dir))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the scatter plot points into a 100 x 100 grid of counts."""
    return plots.density_grid(features(spark, data_dir, reused=True))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified random sample of up to 100 feature rows per country for plotting."""
    return sample_by_country(
        features(spark, data_dir, "museum_id", "country", reused=True)
    )


def predict_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's prediction for each feature row, and whether it was clamped to zero."""
    return build_scored_features(spark, data_dir, "museum_id").select(
        "museum_id", "population", "prediction", "clamped"
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction and its residual (actual minus predicted) for the residual plot."""
    return build_scored_features(spark, data_dir, "museum_id").select(
        "museum_id", "prediction", "residual"
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted visitors for each feature row."""
    return plots.actual_vs_predicted(
        build_scored_features(spark, data_dir, "museum_id")
    )


def fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points on the latest model's regression line, numbered in population order."""
    return plots.line_points(build_scored_features(spark, data_dir, "museum_id"))


def residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals in ten bins of increasing prediction to check for bias and heteroscedasticity."""
    return plots.residuals_by_band(build_scored_features(spark, data_dir, "museum_id"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's R-squared and mean errors over all feature rows, without writing any output."""
    return scoring.overall_metrics(build_scored_features(spark, data_dir))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest model's full evaluation and return its metrics."""
    saved_models = read_table(spark, data_dir, "saved_models")
    output_dir = scratch_path(spark, "evaluation")
    return evaluate_model(
        features(spark, data_dir, "museum_id"), saved_models, output_dir
    ).metrics


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, grade and rank all saved models on the current features."""
    return scoring.rank_models(
        features(spark, data_dir), read_table(spark, data_dir, "saved_models")
    )


def score_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish predicted museum attendance for each gazetteer place and return the table."""
    return publish_place_scores(
        *read_tables(spark, data_dir, "gazetteer", "saved_models"),
        scratch_path(spark, "scores")
    )
