"""The model's input: one feature row per museum record whose city has a population."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, shiftright, when, xxhash64

from footfall.config import Holdout
from footfall.functions.columns import all_not_null
from footfall.operators.frames import fits_broadcast
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import top_per_group
from footfall.scratch import materialize

X, Y = "population", "visitors_count"
FEATURE_COLUMNS = (X, Y)

_HISTOGRAM_BITS = 12
_MAX_SORT_ROWS = 100_000


def model_features(
    museums: DataFrame,
    cities: DataFrame,
    extra_cols: Sequence[str] = (),
    reused: bool = False,
) -> DataFrame:
    """Return ``extra_cols``, such as ``museum_id`` or ``country``, followed by ``population`` and ``visitors_count``.

    If ``reused`` is set, the result is materialized when the join requires a shuffle. Recomputing a broadcast
    join is cheaper than materializing it.
    """
    required_cols = {*extra_cols, *FEATURE_COLUMNS, "city_id"}
    museums = museums.withColumnRenamed("id", "museum_id").where(all_not_null([Y]))
    cities = cities.withColumnsRenamed({"id": "city_id", "name": "city"}).where(
        all_not_null([X])
    )
    museums, cities = (
        df.select(*(c for c in df.columns if c in required_cols))
        for df in (museums, cities)
    )
    features = join_dimension(museums, cities, ["city_id"]).select(
        *extra_cols, *FEATURE_COLUMNS
    )
    return (
        materialize(features, "features")
        if reused and not fits_broadcast(cities)
        else features
    )


def draw(seed: int) -> Column:
    """Hash the seed and ``museum_id`` to a deterministic pseudo-random bigint. Distinct ids never collide."""
    return xxhash64(lit(seed), col("museum_id").cast("bigint"))


def split_features(features: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
    """Add ``split_name``: 'test' for the exact test fraction of rows (rounded up) with the lowest hashes, else 'train'.

    Unlike ``randomSplit``, this does not depend on how the rows are partitioned.
    """
    test_fraction = Fraction(str(holdout.test_share))
    cutoff = lowest_share_cutoff(
        features.select(draw(holdout.seed).alias("draw")), test_fraction
    )
    return features.withColumn(
        "split_name", when(draw(holdout.seed) <= cutoff, "test").otherwise("train")
    )


def lowest_share_cutoff(
    df: DataFrame, fraction: Fraction, sort_limit: int = _MAX_SORT_ROWS
) -> int | None:
    """Return the largest ``draw`` in the lowest ``fraction`` of rows, without sorting the whole table.

    Each pass builds a 4,096-bucket histogram and narrows the search to the bucket containing the cutoff.
    """
    rank = None
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        prefix = shiftright("draw", shift)
        histogram = sorted(df.groupBy(prefix).count().collect())
        if not histogram:
            return None
        rank = rank or math.ceil(fraction * sum(count for _, count in histogram))
        for bucket, count in histogram:
            if rank <= count:
                df = df.where(prefix == bucket)
                break
            rank -= count
        if rank <= sort_limit:
            break
    return df.orderBy("draw").limit(rank).agg(F.max("draw")).first()[0]


def sample_by_country(
    features: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Take a reproducible uniform sample of up to ``size`` rows per country, with inverse-probability weights."""
    sample_df = top_per_group(features, ["country"], [draw(seed)], size, "_rank")
    weights_df = features.groupBy("country").agg(
        (F.count("*") / least(F.count("*"), lit(size))).alias("weight")
    )
    return sample_df.join(weights_df, "country").select(*features.columns, "weight")
