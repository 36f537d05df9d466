"""A random forest that predicts attendance from city population, country and the museum's attendance history.

The model uses a museum's ``standing``: its log visitor count minus that year's mean log count. This limits the
impact of order-of-magnitude data entry errors and removes year effects shared by all museums. The label is the
offset from a baseline, which is the museum's latest standing, or its country's mean if it has no history.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    exp,
    lag,
    lit,
    log,
    max_by,
    when,
)

from footfall.models.features import X, Y
from footfall.operators.frames import shuffle_partitions
from footfall.operators.joins import join_dimension
from footfall.operators.loading import MUSEUM_KEY
from footfall.scratch import cached, materialize
from footfall.sources.store import TableStore

# Placeholder for missing feature values. It is below every valid value, so a single split isolates it.
_MISSING_SENTINEL = -100.0

_SCHEMAS = {"countries": "country string, country_standing double"}


def museum_histories(features: DataFrame) -> DataFrame:
    """Return one row per museum and year with its ``standing`` (null if it had no visitors) and lag features.

    Duplicate rows are averaged first, so each window partition has at most one row per year.
    """
    log_count = _deterministic_mean(log(when(col(Y) > 0, col(Y))))
    year_means = features.groupBy("visitors_year").agg(log_count.alias("year_level"))
    museums = features.groupBy(*MUSEUM_KEY, "country", X).agg(
        log_count.alias("log_count")
    )
    joined = join_dimension(
        museums, materialize(year_means, "years"), ["visitors_year"]
    )

    museum_window = Window.partitionBy("city_id", "name").orderBy("visitors_year")
    prior_years_window = museum_window.rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(
        "standing", col("log_count") - col("year_level")
    ).withColumns(
        {
            "previous": lag("standing").over(museum_window),
            "years_since": col("visitors_year").cast("double")
            - lag("visitors_year").over(museum_window),
            "usual": avg("standing").over(prior_years_window),
        }
    )


@dataclass(frozen=True)
class AttendanceForest:
    """A fitted random forest, each country's mean standing, and the last training year's mean log count.

    Predictions assume that this mean log count stays constant. Countries are target-encoded by mean standing,
    which supports any cardinality and treats an unseen country as average.
    """

    trees: RandomForestRegressionModel
    countries: DataFrame
    year_level: float | None

    @classmethod
    def fit(
        cls, histories: DataFrame, n_trees: int = 10, depth: int = 5, seed: int = 42
    ) -> "AttendanceForest":
        countries = histories.groupBy("country").agg(
            _deterministic_mean(col("standing")).alias("country_standing")
        )
        countries = materialize(countries, "countries")
        year_level = (
            histories.dropna(subset="year_level")
            .agg(max_by("year_level", "visitors_year"))
            .first()[0]
        )
        regressor = RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=depth,
            maxBins=256,
            minInstancesPerNode=5,
            featureSubsetStrategy="all",
            predictionCol="step",
            seed=seed,
        )
        # Bagging samples by row position, so fix the partitioning and sort order to make training reproducible.
        training_data = (
            _with_feature_vector(histories, countries)
            .repartition(shuffle_partitions(histories), *MUSEUM_KEY)
            .sortWithinPartitions(*MUSEUM_KEY)
            .select(
                "features",
                coalesce(col("standing") - col("baseline"), lit(0.0)).alias("label"),
            )
        )
        with cached(training_data):
            return cls(regressor.fit(training_data), countries, year_level)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "AttendanceForest":
        snapshot = TableStore(spark, location, _SCHEMAS).begin()
        trees = RandomForestRegressionModel.load(
            f"{location}/{snapshot.notes['trees']}"
        )
        return cls(trees, snapshot.read("countries"), snapshot.notes["year_level"])

    def save(self, location: str) -> None:
        """Overwrite the model at ``location``. A failed save leaves the previous model intact."""
        transaction = TableStore(
            self.countries.sparkSession, location, _SCHEMAS
        ).begin()
        transaction.notes.update(
            trees=transaction.new_folder("trees"), year_level=self.year_level
        )
        self.trees.save(f"{location}/{transaction.notes['trees']}")
        transaction.replace("countries", self.countries)
        transaction.commit()

    def predict(self, histories: DataFrame) -> DataFrame:
        """Return a ``prediction`` per museum and year, excluding that year's counts to avoid target leakage."""
        inputs = histories.drop("log_count", "year_level", "standing")
        scored = self.trees.transform(_with_feature_vector(inputs, self.countries))
        visitors = coalesce(
            exp(col("baseline") + col("step") + self.year_level), lit(0.0)
        )
        return scored.select(*MUSEUM_KEY, visitors.alias("prediction"))


def _with_feature_vector(histories: DataFrame, countries: DataFrame) -> DataFrame:
    country_standing = coalesce("country_standing", lit(0.0))
    baseline = coalesce("previous", "usual", country_standing)
    feature_array = array(
        col(X).cast("double"),
        country_standing,
        coalesce("previous", lit(_MISSING_SENTINEL)),
        coalesce("years_since", lit(_MISSING_SENTINEL)),
        baseline - coalesce("usual", baseline),
    )
    joined = join_dimension(histories, countries, ["country"], "left")
    return joined.withColumns(
        {"baseline": baseline, "features": array_to_vector(feature_array)}
    )


def _deterministic_mean(value: Column) -> Column:
    """Return the mean, rounded to remove floating-point noise that depends on summation order."""
    return bround(avg(value), 10)
