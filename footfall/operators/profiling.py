"""Data profiling for raw listings: cell formats, conflicting counts, coverage and frequent cities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from footfall.functions.columns import all_not_null
from footfall.functions.times import utc_day
from footfall.functions.visitors import cell_format_pattern
from footfall.operators.cleaning import parse_visitors
from footfall.operators.frames import union_all
from footfall.operators.headers import TEXT_COLUMNS
from footfall.operators.joins import has_frequent_key, has_hot_key
from footfall.operators.ordering import OrderedGroups, RunningAggregate
from footfall.scratch import materialize

# 2^15 registers per HyperLogLog sketch give a standard error of about 0.6%.
SKETCH_BITS = 15

# Sample 1 in N rows and 1 in N names to estimate the distribution of the listings.
_SAMPLE_STEP = 100

# Pre-aggregating listings takes three shuffles, which together move about twice the bytes of the aggregated rows.
_REPEATS_WORTH_COMBINING = 2

_FIGURE = (*TEXT_COLUMNS, "visitors_count")


def profile_cell_formats(rows: DataFrame) -> DataFrame:
    """Return the frequency, parse results and first example of each attendance cell format."""
    return (
        parse_visitors(rows)
        .groupBy(cell_format_pattern(col("visitors")).alias("shape"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("visitors_count").isNull()).alias("n_unparsed"),
            F.min("visitors_count").alias("min_count"),
            F.max("visitors_count").alias("max_count"),
            min_by("visitors", "row_ord").alias("example"),
        )
    )


def conflicting_counts(cleaned: DataFrame) -> DataFrame:
    """Return museums with conflicting visitor counts, with the first count and the one reported by the most pages.

    Most museums have few listings, which are shuffled once without pre-aggregation. Where that would cause skew or
    shuffle many duplicates, the listings are aggregated in stages instead.
    """
    listed = cleaned.where(all_not_null(TEXT_COLUMNS))
    should_combine = _worth_combining(listed)
    branches = _ranked_listings(listed.where(~should_combine)), _combined_listings(
        listed.where(should_combine)
    )
    return union_all(map(_aggregate_per_museum, branches)).where(col("n_values") > 1)


def _worth_combining(listed: DataFrame) -> Column:
    """Build a predicate for rows to pre-aggregate: hot names, or all rows if partitions hold mostly duplicates."""
    # Unlike ``DataFrame.sample``, these filters are pushed down to the scan, so unsampled rows are not parsed.
    by_row, by_name = (xxhash64(key) % _SAMPLE_STEP == 0 for key in ("row_ord", "name"))
    listing_hash = xxhash64(spark_partition_id(), *_FIGURE, "page_title").alias(
        "listing"
    )
    sample = materialize(
        listed.where(by_row | by_name).select("row_ord", "name", listing_hash), "sample"
    )
    is_hot = has_hot_key(sample.where(by_row), ["name"])
    n_rows, n_distinct = (
        sample.where(by_name & ~is_hot)
        .agg(count("*"), approx_count_distinct("listing"))
        .first()
    )
    return lit(True) if n_rows > _REPEATS_WORTH_COMBINING * n_distinct else is_hot


def _ranked_listings(listed: DataFrame) -> DataFrame:
    """Add a running distinct page count per museum and visitor count. Rows stay partitioned and sorted by museum."""
    window = Window.partitionBy(*_FIGURE).orderBy(asc_nulls_last("page_title"))
    return listed.repartition(*TEXT_COLUMNS).select(
        *_FIGURE,
        lit(1).alias("listings"),
        when(col("page_title").isNull(), 0)
        .otherwise(dense_rank().over(window))
        .cast("bigint")
        .alias("pages"),
        col("row_ord").alias("first_row"),
        (row_number().over(window) == 1).alias("opens_figure"),
    )


def _combined_listings(listed: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per museum and visitor count, with the same columns as ``_ranked_listings``."""
    return listed.groupBy(*_FIGURE).agg(
        count("*").alias("listings"),
        count_distinct("page_title").alias("pages"),
        F.min("row_ord").alias("first_row"),
        lit(True).alias("opens_figure"),
    )


def _aggregate_per_museum(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*TEXT_COLUMNS).agg(
        F.sum("listings").alias("n_listings"),
        count_if("opens_figure").alias("n_values"),
        F.min("visitors_count").alias("min_count"),
        F.max("visitors_count").alias("max_count"),
        min_by("visitors_count", "first_row").alias("first_count"),
        min_by("visitors_count", struct(-col("pages"), "visitors_count")).alias(
            "consensus_count"
        ),
        F.max("pages").alias("consensus_pages"),
    )


def scrape_coverage(rows: DataFrame) -> DataFrame:
    """Estimate distinct museums and cities per UTC day and cumulatively. Only daily sketches are shuffled."""

    def build_sketch(*key_cols: str) -> Column:
        return hll_sketch_agg(
            when(all_not_null(key_cols), xxhash64(*key_cols)), SKETCH_BITS
        )

    daily = rows.groupBy(utc_day(col("scraped_at")).alias("scrape_day")).agg(
        count("*").alias("n_rows"),
        build_sketch("name", "city", "country").alias("museums_seen"),
        build_sketch("city", "country").alias("cities_seen"),
    )
    running = OrderedGroups.of(daily, [], ["scrape_day"]).with_columns(
        museums_to_date=RunningAggregate(col("museums_seen"), hll_union_agg, hll_union),
        cities_to_date=RunningAggregate(col("cities_seen"), hll_union_agg, hll_union),
    )
    sketches = ("museums_seen", "cities_seen", "museums_to_date", "cities_to_date")
    return running.rows.select(
        "scrape_day",
        "n_rows",
        *(hll_sketch_estimate(name).alias(name) for name in sketches),
    )


def frequent_cities(rows: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the (city, country) pairs that make up at least ``min_share`` of the rows, with their row counts.

    The first pass finds heavy-hitter candidates with a fixed number of counters. The second counts those
    exactly and groups all other rows under a null key, so the long tail of names is never shuffled.
    """
    city_cols = ("city", "country")
    cities = rows.where(all_not_null(city_cols)).select(*city_cols)
    is_candidate = has_frequent_key(cities, city_cols, min_share / 2)
    counts = cities.groupBy(
        *(when(is_candidate, col(name)).alias(name) for name in city_cols)
    ).agg(count("*").alias("estimated_rows"))
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.where(
        col("city").isNotNull() & (col("estimated_rows") / total_rows >= min_share)
    )
