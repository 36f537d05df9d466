"""Clean listing rows and report how many are dropped at each stage. Cleaning itself requires no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from footfall.config import ListingRules
from footfall.functions.columns import total
from footfall.functions.numbers import truncate_to_bigint
from footfall.functions.text import clean_text, remove_citations
from footfall.functions.visitors import (
    extract_number_text,
    parse_visitor_count,
    extract_year,
)
from footfall.operators.frames import require_columns, with_columns_evaluated_once
from footfall.operators.headers import (
    LISTING_COLUMNS,
    TEXT_COLUMNS,
    listing_rows,
    map_headers,
)

CLEANED_COLUMNS = (*TEXT_COLUMNS, "visitors_count", "visitors_year")
FUNNEL_COLUMNS = (
    "rows_read",
    "dropped_at_parsing",
    "after_year_filter",
    "after_threshold",
)

# Drop reasons, in order of precedence.
OTHER_YEAR = "OTHER_YEAR"
UNPARSED = "UNPARSED"
BELOW_THRESHOLD = "BELOW_THRESHOLD"


def parse_visitors(df: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Parse ``visitors`` into ``visitors_count`` (null if unparseable) and ``visitors_year``."""
    cell = col("_cell")
    parsed_df = with_columns_evaluated_once(
        df.withColumn("_cell", remove_citations(col("visitors"))).withColumn(
            "_number", extract_number_text(cell)
        ),
        visitors_count=parse_visitor_count(cell, col("_number")),
        visitors_year=extract_year(cell, rules.year),
    )
    return parsed_df.withColumn(
        "visitors_count", truncate_to_bigint(col("visitors_count"))
    ).drop("_cell", "_number")


def is_of_year(rules: ListingRules) -> Column:
    return col("visitors_year") == rules.year


def has_count() -> Column:
    return col("visitors_count").isNotNull()


def is_above_threshold(rules: ListingRules) -> Column:
    return col("visitors_count") > rules.min_visitors


def with_drop_reason(df: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Parse each row and add its drop ``reason``, which is null for valid rows."""
    require_columns(df, LISTING_COLUMNS, "Cleaning")
    reason = (
        when(~is_of_year(rules), OTHER_YEAR)
        .when(~has_count(), UNPARSED)
        .when(~is_above_threshold(rules), BELOW_THRESHOLD)
    )
    return parse_visitors(df, rules).withColumn("reason", reason)


def select_valid_rows(validated_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows from ``with_drop_reason`` with ``city`` cleaned. Name and country are unchanged."""
    valid_df = validated_df.where(col("reason").isNull()).withColumnRenamed(
        "city", "_printed"
    )
    return with_columns_evaluated_once(
        valid_df, city=clean_text(col("_printed"))
    ).select(*keep, *CLEANED_COLUMNS)


def clean_rows(
    df: DataFrame, rules: ListingRules = ListingRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and ``CLEANED_COLUMNS`` for target-year rows above the visitor threshold."""
    return select_valid_rows(with_drop_reason(df, rules), keep)


def clean_tables(
    tables_df: DataFrame, rules: ListingRules = ListingRules()
) -> DataFrame:
    """Return the cleaned rows of the scraped tables, mapping each table's headers independently."""
    return clean_rows(
        listing_rows(map_headers(tables_df, rules)), rules, keep=("table_id", "row_idx")
    )


def funnel_counts(row_filter: Column) -> list[Column]:
    """Build aggregates over ``with_drop_reason`` output that count the rows at each funnel stage."""
    passes_year_filter = col("reason").isNull() | (col("reason") == BELOW_THRESHOLD)
    stage_filters = (
        lit(True),
        ~passes_year_filter,
        passes_year_filter,
        col("reason").isNull(),
    )
    return [
        count_if(row_filter & condition).alias(name)
        for condition, name in zip(stage_filters, FUNNEL_COLUMNS)
    ]


def funnel_by_page(df: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Return funnel counts per ``page_title``, plus a grand total row with a null title."""
    page_counts_df = (
        with_drop_reason(df, rules).groupBy("page_title").agg(*funnel_counts(lit(True)))
    )
    totals_df = page_counts_df.agg(
        *(total(name).alias(name) for name in FUNNEL_COLUMNS)
    )
    return page_counts_df.unionByName(totals_df, allowMissingColumns=True)
