"""Queries that fit attendance models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.jobs import train
from footfall.models import diagnostics, groups, robust
from footfall.models.features import split_features
from footfall.models.polynomial import fit_polynomials
from footfall.models.regression import fit_lines
from footfall.models.scoring import grade
from footfall.operators.frames import summary_table
from footfall.plans.inputs import (
    read_cleaned_listings,
    features,
    build_place_lookup,
    read_tables,
)
from footfall.scratch import scratch_path
from footfall.sources.model_store import ModelStore
from footfall.sources.tables import read_table


def raw_population_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress attendance on city population, starting from the raw listings."""
    return groups.fit_listing_line(
        read_cleaned_listings(spark, data_dir), build_place_lookup(spark, data_dir)
    )


def metro_population_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare city population and metro population (within 20 km) as predictors of listed attendance."""
    return groups.compare_city_and_metro_fits(
        read_cleaned_listings(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population and visitor count for each museum row with a known city population."""
    return features(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with a deterministic 80/20 train/test split."""
    return split_features(features(spark, data_dir, "museum_id", reused=True))


def train_visitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, grade and save the linear model. The result is empty with fewer than two feature rows."""
    model_store = ModelStore(spark, scratch_path(spark, "model"))
    result = train.train_linear_model(
        *read_tables(spark, data_dir, "museums", "cities"), model_store
    )
    schema = "n_train bigint, n_test bigint, intercept double, slope double, r2 double, grade string"
    return summary_table(spark, [asdict(result)] if result else [], schema)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression on the training set and return it with its in-sample R-squared."""
    return fit_lines(
        train_test_split(spark, data_dir).where(col("split_name") == "train")
    )


def holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained linear model's R-squared on the holdout set."""
    return train_visitor_model(spark, data_dir).select("n_test", "r2")


def r2_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model for each year and grade it by R-squared."""
    yearly_fits = fit_lines(
        features(spark, data_dir, "visitors_year"), ["visitors_year"]
    )
    return yearly_fits.select(
        "visitors_year", "n", "r2", grade(col("r2")).alias("grade")
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear model, then reload it from the same path as a downstream job would."""
    model_path = scratch_path(spark, "model")
    train.train_linear_model(
        *read_tables(spark, data_dir, "museums", "cities"),
        ModelStore(spark, model_path)
    )
    return ModelStore(spark, model_path).saved_models().drop("saved_at")


def fit_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and grade a linear model for each country, plus a global model."""
    return groups.fit_country_lines(features(spark, data_dir, "country"))


def city_total_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total city attendance on city population for each year."""
    return groups.fit_city_total_lines(
        *read_tables(spark, data_dir, "museums", "cities")
    )


def polynomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit polynomials of degree 1 to 3 to check whether higher degrees improve on the linear model."""
    return fit_polynomials(features(spark, data_dir))


def huber_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression to limit the influence of outliers and mistyped visitor counts."""
    return robust.fit_huber_line(features(spark, data_dir))


def quantile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lower, median and upper quantile regressions to provide a prediction interval for attendance."""
    return robust.fit_quantile_lines(features(spark, data_dir))


def trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the linear fit changes as outliers are iteratively removed."""
    return robust.fit_trimmed_lines(features(spark, data_dir))


def country_effects_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regularization strength for per-country offsets and save the best model."""
    return train.train_country_effects(
        *read_tables(spark, data_dir, "museums", "cities"), scratch_path(spark, "model")
    )


def tree_visitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest and the linear model on the latest year, training both on earlier years."""
    return train.train_forest(
        *read_tables(spark, data_dir, "museums", "cities"), scratch_path(spark, "model")
    )


def influential_museums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the museum rows with the most influence on the linear fit, by Cook's distance."""
    return diagnostics.influential_points(
        features(spark, data_dir, "museum_id", reused=True)
    )


def leave_city_out_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model with leave-one-city-out cross-validation."""
    return diagnostics.leave_one_city_out(
        *read_tables(spark, data_dir, "museums", "cities")
    )


def bootstrap_slope_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population slope with a standard error and 95% confidence interval from 200 bootstrap resamples."""
    return diagnostics.slope_interval(
        features(spark, data_dir, "museum_id", reused=True)
    )
