"""Compute the inserts and updates that a batch of enriched records makes to the stored cities and museums.

Keys are matched exactly, deduplication keeps the first record per key, and new ids follow the stored ones in
record order. ``order`` names the sort columns that define that order; records that tie on them are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from footfall.functions.columns import all_not_null
from footfall.operators.frames import other_columns
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import (
    NumberedRows,
    first_per_key,
    last_per_key,
    number_rows,
)
from footfall.operators.sifting import sift
from footfall.scratch import materialize

CITY_KEY = ("name", "country")
MUSEUM_KEY = ("city_id", "visitors_year", "name")
LOAD_ORDER = ("row_ord",)
EXPORT_ORDER = ("exported_at", "row_ord")
MAX_LISTED_YEARS = 10_000

_PLACE = ("city", "country")
_FIGURE = ("name", "visitors_count", "visitors_year")


def skip_reason() -> Column:
    """Return ``MISSING_<COLUMN>`` for a record's first null required column, or null for a valid museum record."""
    return coalesce(
        *(
            when(col(name).isNull(), f"MISSING_{name.upper()}")
            for name in _PLACE + _FIGURE
        )
    )


def first_city_records(
    records: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first record for each city, keeping its population even if it is null."""
    city_records = records.where(all_not_null(_PLACE))
    return first_per_key(
        city_records.select(col("city").alias("name"), "country", "population", *order),
        CITY_KEY,
        order,
    )


def assign_next_ids(
    rows: DataFrame, stored: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> NumberedRows:
    """Assign consecutive ids to ``rows`` in ``order``, starting one above the highest stored id."""
    numbered = number_rows(rows, order, "id")
    max_id = stored.agg(F.max("id")).first()[0] or 0
    return numbered._replace(rows=numbered.rows.withColumn("id", col("id") + max_id))


def new_cities(
    records: DataFrame, cities: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> NumberedRows:
    """Return the cities that are not stored yet, with new ids and the ``order`` columns of their first record."""
    incoming = first_city_records(records, order)
    stored = sift(cities, records.select(*_PLACE).toDF(*CITY_KEY))
    return assign_next_ids(_absent(incoming, stored, CITY_KEY), cities, order)


def with_city_id(
    records: DataFrame, cities: DataFrame, keep: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Convert valid records to museum rows with the ``keep`` columns, replacing city and country with ``city_id``."""
    valid_records = records.where(all_not_null(_PLACE + _FIGURE)).select(
        *keep, *_FIGURE, *_PLACE
    )
    stored = sift(
        cities.withColumnRenamed("name", "city"), valid_records.select(*_PLACE)
    )
    city_ids = stored.groupBy(*_PLACE).agg(F.min("id").alias("city_id"))
    return join_dimension(valid_records, city_ids, _PLACE).drop(*_PLACE)


def new_museums(
    records: DataFrame,
    cities: DataFrame,
    museums: DataFrame,
    order: Sequence[str] = LOAD_ORDER,
) -> NumberedRows:
    """Return the museum rows that are not stored yet, with new ids. ``cities`` must include the new cities."""
    incoming = first_per_key(with_city_id(records, cities, order), MUSEUM_KEY, order)
    return assign_next_ids(
        _absent(incoming, _prefilter_museums(museums, records), MUSEUM_KEY),
        museums,
        order,
    )


def append_rows(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the union of ``stored`` and ``new_rows``, using the stored table's columns."""
    return stored.unionByName(new_rows.select(*stored.columns))


def batch_counts(
    records: DataFrame, cities: DataFrame, museums: DataFrame
) -> DataFrame:
    """Count distinct records by load outcome for each ``batch_id``, as if all batches were loaded together."""
    record_key = (*LOAD_ORDER, "batch_id")
    added_cities = new_cities(records, cities, record_key).rows
    valid_records = materialize(
        with_city_id(records, append_rows(cities, added_cities), record_key).distinct(),
        "records",
    )
    stored = first_per_key(_prefilter_museums(museums, records), MUSEUM_KEY, ["id"])
    incoming = first_per_key(valid_records.drop("batch_id"), MUSEUM_KEY, LOAD_ORDER)
    retained_museums = incoming.join(
        stored.withColumnRenamed("visitors_count", "stored_count"),
        list(MUSEUM_KEY),
        "left",
    ).select(
        *MUSEUM_KEY,
        when(col("id").isNull(), col("row_ord")).alias("adding_row"),
        coalesce("stored_count", "visitors_count").alias("kept_count"),
    )
    outcome = (
        when(col("row_ord") == col("adding_row"), "museums_added")
        .when(col("visitors_count") == col("kept_count"), "rows_same")
        .otherwise("rows_changed")
    )
    invalid_records = (
        records.where(skip_reason().isNotNull()).select(*record_key).distinct()
    )
    events = (
        join_dimension(valid_records, retained_museums, MUSEUM_KEY)
        .select("batch_id", outcome.alias("event"))
        .union(invalid_records.select("batch_id", lit("rows_invalid")))
        .union(added_cities.select("batch_id", lit("cities_added")))
    )
    event_types = (
        "rows_invalid",
        "cities_added",
        "museums_added",
        "rows_same",
        "rows_changed",
    )
    return events.groupBy("batch_id").agg(
        count_if(col("event") != "cities_added").alias("rows_read"),
        *(
            count_if(col("event") == event_type).alias(event_type)
            for event_type in event_types
        ),
    )


def latest_counts(
    records: DataFrame, cities: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Return each museum's most recently exported count across ``records`` and the counts from previous merges."""
    incoming = with_city_id(records, cities, EXPORT_ORDER)
    return last_per_key(previous_counts.unionByName(incoming), MUSEUM_KEY, EXPORT_ORDER)


def apply_counts(museums: DataFrame, updates: DataFrame) -> DataFrame:
    """Update visitor counts from ``updates``, keeping the current count where there is no update."""
    counts = updates.select(*MUSEUM_KEY, col("visitors_count").alias("latest_count"))
    joined = join_dimension(museums, counts, MUSEUM_KEY, "left")
    return joined.withColumn(
        "visitors_count", coalesce("latest_count", "visitors_count")
    ).select(*museums.columns)


def with_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Label each museum as INSERTED, UPDATED or UNCHANGED relative to the ``before`` snapshot."""
    previous_count = col("earlier_count")
    change_type = (
        when(previous_count.isNull(), "INSERTED")
        .when(previous_count != col("visitors_count"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    joined = after.join(
        before.select("id", col("visitors_count").alias("earlier_count")), "id", "left"
    )
    return joined.select(*after.columns, change_type.alias("change_type"))


def with_city(museums: DataFrame, cities: DataFrame, how: str = "inner") -> DataFrame:
    """Join museums to their cities, renaming the museum id to ``museum_id`` and the city name to ``city``."""
    museums = museums.withColumnRenamed("id", "museum_id")
    cities = cities.withColumnsRenamed({"id": "city_id", "name": "city"})
    joined = join_dimension(museums, cities, ["city_id"], how)
    return joined.select(*museums.columns, *other_columns(cities, "city_id"))


def filter_by_years(museums: DataFrame, years_df: DataFrame) -> DataFrame:
    """Filter museums to exactly the years in ``years_df``, using partition pruning to skip other years' files.

    Above ``MAX_LISTED_YEARS`` years, a semi-join replaces the IN filter and dynamic partition pruning applies.
    """
    years = years_df.select("visitors_year").dropna().distinct()
    year_values = [
        row[0] for row in years.orderBy("visitors_year").take(MAX_LISTED_YEARS + 1)
    ]
    if len(year_values) <= MAX_LISTED_YEARS:
        return museums.where(col("visitors_year").isin(year_values))
    # Dynamic partition pruning only applies if the other side of the join has a filter.
    years = materialize(years, "years").where(col("visitors_year") >= year_values[0])
    return join_dimension(museums, years, ["visitors_year"], "left_semi").select(
        *museums.columns
    )


def _prefilter_museums(museums: DataFrame, records: DataFrame) -> DataFrame:
    return sift(
        filter_by_years(museums, records), records.select("name", "visitors_year")
    )


def _absent(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.join(stored.select(*key).distinct(), list(key), "left_anti")
