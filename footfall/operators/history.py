"""Track changes to pages and cities over time. The input may be arbitrarily skewed by page or city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from footfall.config import ListingRules
from footfall.functions.columns import all_not_null
from footfall.functions.places import positive
from footfall.operators.cleaning import clean_rows
from footfall.operators.headers import OK, TEXT_COLUMNS, listing_rows, map_headers
from footfall.operators.ordering import OrderedGroups, last_per_key

PAGE_KEY = ("page_title",)
SCRAPE_ORDER = ("scraped_at", "table_id")
FETCH_ORDER = ("fetched_at", "response_id")


def fetch_history(summaries: DataFrame) -> DataFrame:
    """Return each response's outcome and, as a fallback, the page's latest successful response as of that fetch."""
    outcomes = summaries.select(
        *PAGE_KEY,
        *FETCH_ORDER,
        "outcome",
        "rows_extracted",
        col("after_threshold").cast("int").alias("rows_kept")
    )
    fetches = OrderedGroups.of(outcomes, PAGE_KEY, FETCH_ORDER)
    successful_id = when(col("outcome") == OK, col("response_id"))
    return fetches.with_columns(
        last_good_response_id=fetches.latest(successful_id)
    ).rows.select(
        "response_id",
        "page_title",
        "outcome",
        "rows_extracted",
        "rows_kept",
        "last_good_response_id",
    )


def header_changes(
    tables: DataFrame, rules: ListingRules = ListingRules()
) -> DataFrame:
    """Detect schema drift: return the scrapes whose normalized headers differ from the page's previous scrape."""
    mapped_tables = map_headers(tables, rules).select(
        *PAGE_KEY, *SCRAPE_ORDER, "normalized", "status"
    )
    scrapes = OrderedGroups.of(mapped_tables, PAGE_KEY, SCRAPE_ORDER)
    with_previous = scrapes.with_columns(
        before=scrapes.previous(struct("table_id", "normalized", "status"))
    ).rows
    return with_previous.where(col("normalized") != col("before.normalized")).select(
        "table_id",
        "page_title",
        col("before.table_id").alias("previous_table_id"),
        sort_array(array_except("normalized", "before.normalized")).alias("added"),
        sort_array(array_except("before.normalized", "normalized")).alias("removed"),
        col("before.status").alias("status_before"),
        col("status").alias("status_after"),
    )


def entry_changes(tables: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Return the museums added, removed or with a changed count between consecutive usable scrapes of a page.

    Only the table ids are sorted. Each cleaned row is then emitted as the new side of its own scrape's diff and
    as the old side of the next, so a single aggregation compares them, including rows with null names.
    """
    usable_tables = map_headers(tables, rules).where(col("status") == OK)
    scrapes = OrderedGroups.of(
        usable_tables.select(*PAGE_KEY, *SCRAPE_ORDER), PAGE_KEY, SCRAPE_ORDER
    )
    table_id = col("table_id")
    linked_scrapes = scrapes.with_columns(
        previous_id=scrapes.previous(table_id), next_id=scrapes.following(table_id)
    )
    comparisons = linked_scrapes.rows.select(
        "table_id",
        array("next_id", when(col("previous_id").isNotNull(), table_id)).alias("sides"),
    )
    entries = (
        clean_rows(listing_rows(usable_tables), rules, keep=("table_id", "row_idx"))
        .join(comparisons, "table_id")
        .select("*", posexplode("sides").alias("side", "later_id"))
        .where(col("later_id").isNotNull())
    )
    counts = entries.groupBy(col("later_id").alias("table_id"), *TEXT_COLUMNS).agg(
        *(
            min_by("visitors_count", when(col("side") == side, col("row_idx"))).alias(
                name
            )
            for side, name in enumerate(("old_count", "new_count"))
        )
    )
    old_count = col("old_count")
    new_count = col("new_count")
    change_type = (
        when(old_count.isNull(), "ADDED")
        .when(new_count.isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    return counts.where(~old_count.eqNullSafe(new_count)).select(
        "table_id",
        *TEXT_COLUMNS,
        change_type.alias("change_type"),
        old_count,
        new_count
    )


def fill_population_gaps(records: DataFrame) -> DataFrame:
    """Return each distinct record without a population, forward-filled with its city's last known value, if any.

    ``known_since`` is the export time of that value. Later records are never used.
    """
    city_key = ("city", "country")
    order = ("exported_at", "row_ord")
    city_records = records.where(all_not_null(city_key)).select(
        *city_key, *order, positive(col("population")).alias("population")
    )
    timeline = OrderedGroups.of(city_records.distinct(), city_key, order)
    known_value = when(
        col("population").isNotNull(),
        struct("population", col("exported_at").alias("known_since")),
    )
    filled = timeline.with_columns(last_known=timeline.latest(known_value)).rows
    return filled.where(col("population").isNull()).select(
        "row_ord", *city_key, "last_known.*"
    )


def population_periods(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of unchanged city population, valid until the next run."""
    city_key = ("city", "country")
    population = col("population")
    valid_records = records.where(all_not_null(city_key) & (population > 0))
    observations = last_per_key(
        valid_records.select(*city_key, "exported_at", "row_ord", "population"),
        (*city_key, "exported_at"),
        ["row_ord"],
    )
    timeline = OrderedGroups.of(observations.drop("row_ord"), city_key, ["exported_at"])
    period_starts = timeline.with_columns(before=timeline.previous(population)).where(
        ~population.eqNullSafe(col("before"))
    )
    periods = period_starts.with_columns(
        version_no=period_starts.running_sum(lit(1)),
        valid_to=period_starts.following(col("exported_at")),
    )
    return periods.rows.select(
        *city_key,
        col("version_no").cast("int"),
        population,
        col("exported_at").alias("valid_from"),
        "valid_to"
    )
