"""Map source-specific headers to the standard listing schema."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from footfall.config import ListingRules
from footfall.functions.columns import any_of
from footfall.functions.headers import (
    find_column_index,
    normalize_headers,
    find_visitors_column_index,
)
from footfall.operators.frames import (
    other_columns,
    summary_table,
    with_columns_evaluated_once,
)

TEXT_COLUMNS = ("name", "city", "country")
LISTING_COLUMNS = (*TEXT_COLUMNS, "visitors")
POSITIONS = tuple(f"{column}_pos" for column in LISTING_COLUMNS)

# Header mapping statuses, which determine whether a table can be cleaned.
OK = "OK"
NO_VISITOR_COLUMN = "NO_VISITOR_COLUMN"
AMBIGUOUS = "AMBIGUOUS"


class UnusableHeadersError(ValueError):
    """Raised when a table has no visitors column, or one source column maps to multiple standard columns."""


def map_headers(tables: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Add ``normalized`` headers, the four column positions, ``missing_columns`` and ``status`` to each table.

    A table without a name, city or country column is still usable: that column will be null.
    """
    normalized = col("normalized")
    with_positions = with_columns_evaluated_once(
        tables.withColumn("normalized", normalize_headers(col("headers"))),
        **{
            f"{column}_pos": find_column_index(normalized, column)
            for column in TEXT_COLUMNS
        },
        visitors_pos=find_visitors_column_index(normalized, rules.year),
    )
    missing_columns = array(
        *(when(col(f"{column}_pos").isNull(), column) for column in LISTING_COLUMNS)
    )
    is_ambiguous = any_of(
        col(f"{a}_pos") == col(f"{b}_pos") for a, b in combinations(TEXT_COLUMNS, 2)
    )
    status = (
        when(col("visitors_pos").isNull(), NO_VISITOR_COLUMN)
        .when(is_ambiguous, AMBIGUOUS)
        .otherwise(OK)
    )
    return with_positions.withColumns(
        {"missing_columns": array_compact(missing_columns), "status": status}
    )


def listing_rows(
    mapped_tables: DataFrame, keep_empty_tables: bool = False
) -> DataFrame:
    """Explode the body of each usable table into rows with ``row_idx`` and the standard columns.

    With ``keep_empty_tables``, a table that yields no rows is kept as a single row with a null ``row_idx``.
    """
    explode = posexplode_outer if keep_empty_tables else posexplode
    passthrough_columns = other_columns(
        mapped_tables, "headers", "normalized", "body", *POSITIONS
    )
    body = when(col("status") == OK, col("body"))
    rows = mapped_tables.select(
        *passthrough_columns, *POSITIONS, explode(body).alias("row_idx", "cells")
    )
    cells = (
        get("cells", col(f"{column}_pos")).alias(column) for column in LISTING_COLUMNS
    )
    return rows.select(*passthrough_columns, "row_idx", *cells)


def standardize_columns(
    table: DataFrame, rules: ListingRules = ListingRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and the standard columns from a flat table whose column names are the source headers."""
    headers = [None if name in keep else name for name in table.columns]
    headers_df = summary_table(
        table.sparkSession, [{"headers": headers}], "headers array<string>"
    )
    mapping = map_headers(headers_df, rules).first()
    if mapping.status != OK:
        raise UnusableHeadersError(f"{mapping.status}: {table.columns}")
    positional_df = table.toDF(*(f"_{position}" for position in range(len(headers))))

    def get_column_at(position: int | None):
        return lit(None) if position is None else positional_df[position]

    return positional_df.select(
        *(get_column_at(table.columns.index(name)).alias(name) for name in keep),
        *(
            get_column_at(mapping[f"{name}_pos"]).cast("string").alias(name)
            for name in LISTING_COLUMNS
        ),
    )
