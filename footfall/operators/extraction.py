"""From stored page responses to table rows. Every step works within one page, so none of them shuffles."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from footfall.config import ListingRules
from footfall.functions.columns import any_of
from footfall.functions.grids import (
    profile_tables,
    expand_to_columns,
    build_grid_headers,
    build_grid_rows,
)
from footfall.functions.markup import parse_page
from footfall.functions.payloads import (
    is_page_truncated,
    is_complete_json,
    extract_page_text,
    parse_response,
    extract_partial_page_text,
)
from footfall.functions.text import null_if_empty, null_if_missing
from footfall.operators.cleaning import funnel_counts, with_drop_reason
from footfall.operators.frames import (
    other_columns,
    repartition_if_small,
    with_columns_evaluated_once,
)
from footfall.operators.headers import LISTING_COLUMNS, OK, listing_rows, map_headers

PAGE_COLUMNS = ("response_id", "page_title", "fetched_at")

# The headers that a listing normally has, as printed.
EXPECTED_HEADERS = ("Name", "City")

# The stage at which each outcome of a page is decided.
FAILED_STAGES = {
    "FETCH_FAILED": "fetch",
    "NO_TABLE": "extract",
    "NO_VISITOR_COLUMN": "map_headers",
    "AMBIGUOUS": "map_headers",
    "NO_ROWS_LEFT": "clean",
}

_MAX_INT, _COLUMNS_AT_ONCE = 2**31 - 1, 2**16
_SHAPE_FIELDS = (
    "matched",
    "n_header_rows",
    "n_rows",
    "n_cols",
    "is_oversized",
    "edges",
)


def unwrap_payloads(responses: DataFrame) -> DataFrame:
    """Add each response's ``fetch_status`` and its ``html``, which is null unless the status is OK."""
    payload, html = col("payload"), col("html")
    parsed = with_columns_evaluated_once(
        responses, _whole=is_complete_json(payload), _reply=parse_response(payload)
    )
    status = (
        when(
            col("http_status").isNull() | col("http_status").between(400, 599),
            "HTTP_ERROR",
        )
        .when(~col("_whole"), "BAD_JSON")
        .when(html.isNull(), "NO_TEXT")
        .when(html == "", "EMPTY")
        .otherwise(OK)
    )
    return (
        with_columns_evaluated_once(
            parsed, html=extract_page_text(payload, col("_reply"))
        )
        .withColumns({"fetch_status": status, "html": when(status == OK, html)})
        .drop("_whole", "_reply")
    )


def extract_page_html(responses: DataFrame) -> DataFrame:
    """The responses without their payload but with ``html``, spread out for parsing."""
    spread = repartition_if_small(responses, "response_id")
    return unwrap_payloads(spread).select(*PAGE_COLUMNS, "fetch_status", "html")


def extract_tables(pages: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """One row per table in each page's ``html``: ``table_idx``, ``matched``, ``headers`` and a rectangular ``body``.

    A table that no row can hold ``is_oversized``. It keeps its number, ``n_rows`` and ``n_cols``, has null for its
    headers and body, and does not affect any other table.
    """
    shapes = _with_table_shapes(pages, rules).select(
        "*", posexplode("_shapes").alias("table_idx", "_shape")
    )
    tables = _with_table_strips(shapes)
    edges = col("edges")
    fits = ~col("is_oversized")
    numbers = sequence(lit(0), col("n_cols").cast("int") - 1).cast("array<string>")
    headers = when(col("n_header_rows") == 0, numbers).otherwise(
        expand_to_columns(col("headers"), edges)
    )
    body = transform("body", lambda row: expand_to_columns(row, edges))
    return tables.withColumns(
        {"headers": when(fits, headers), "body": when(fits, body)}
    )


def choose_table(
    pages: DataFrame,
    rules: ListingRules = ListingRules(),
    is_cut: Column | bool = False,
) -> DataFrame:
    """Each page with its listing: the first table that matches the pattern, else the one with most cells.

    The choice goes by sizes worked out from the spans, and no other table is written out. ``headers`` and the rows
    of ``body`` have one text for each strip of equal columns, and ``edges`` says where those start and end. They are
    null only if no row can hold even that. A page without tables stays, with a null ``table_idx``.
    ``oversized_tables`` has the numbers of the page's tables that ``all_tables`` cannot write out.
    """

    def preference(shape: Column, index: Column) -> Column:
        cells = shape["n_rows"] * shape["n_cols"]
        return struct(
            ~shape["matched"], when(~shape["matched"], -cells), index.alias("index")
        )

    index = array_min(transform("_shapes", preference))["index"]
    oversized = array_compact(
        transform("_shapes", lambda shape, number: when(shape["is_oversized"], number))
    )
    chosen = {
        "table_idx": index,
        "_shape": get("_shapes", index),
        "oversized_tables": oversized,
    }
    return _with_table_strips(
        _with_table_shapes(pages, rules, is_cut).withColumns(chosen)
    )


def describe_choice(chosen: DataFrame) -> DataFrame:
    """For each page with a table: why it was chosen, its size, and the expected headers that it lacks.

    No body is written out for this. ``n_cols`` is null if an int cannot hold it.
    """
    return chosen.where(col("table_idx").isNotNull()).select(
        "response_id",
        "table_idx",
        when(col("matched"), "MATCH").otherwise("LARGEST").alias("chosen_by"),
        "n_rows",
        col("n_cols").try_cast("int").alias("n_cols"),
        array_except(lit(list(EXPECTED_HEADERS)), "headers").alias("missing_columns"),
    )


def explode_cells(chosen: DataFrame) -> DataFrame:
    """One row per body cell, under its header, with missing-value tokens as null.

    Strips are widened cell by cell, so no row has to hold the table in full. One that has more cells than an int can
    number gives none.
    """
    body = when(col("n_rows") * col("n_cols") <= _MAX_INT, col("body"))
    carried = "response_id", "n_header_rows", "headers", "edges"
    rows = chosen.select(*carried, posexplode(body).alias("row_idx", "cells"))
    strips = rows.select("*", posexplode("cells").alias("strip", "cell"))
    first, end = (get("edges", col("strip") + side).cast("bigint") for side in (0, 1))
    blocks = strips.withColumn(
        "block", explode(sequence(first, end - 1, lit(_COLUMNS_AT_ONCE)))
    )
    columns = sequence("block", least(col("block") + _COLUMNS_AT_ONCE, end) - 1)
    header = when(col("n_header_rows") > 0, get("headers", col("strip")))
    return blocks.withColumn("column", explode(columns)).select(
        "response_id",
        "row_idx",
        col("column").cast("int").alias("col_idx"),
        header.otherwise(col("column").cast("string")).alias("column_name"),
        null_if_missing(col("cell")).alias("cell"),
    )


def parse_and_validate_pages(
    responses: DataFrame, rules: ListingRules = ListingRules()
) -> DataFrame:
    """Every row of every page's listing, parsed and screened, together with what is known of its page.

    A response that yields no row leaves one with a null ``row_idx``. So the kept rows and the account of
    failed pages both come from this result, and the HTML is parsed once.
    """
    chosen = choose_table(extract_page_html(responses), rules).withColumn(
        "rows_extracted", coalesce(array_size("body"), lit(0))
    )
    return with_drop_reason(_extract_records(chosen.drop("repairs"), rules), rules)


def summarize_pages(screened: DataFrame) -> DataFrame:
    """One row per response of ``screen_pages``: its ``outcome``, the ``failed_stage`` and its funnel."""
    pages = screened.groupBy(
        *PAGE_COLUMNS,
        "fetch_status",
        "oversized_tables",
        "status",
        "missing_columns",
        "rows_extracted"
    ).agg(*funnel_counts(col("row_idx").isNotNull()))
    outcome = (
        when(col("fetch_status") != OK, "FETCH_FAILED")
        .when(col("rows_extracted") == 0, "NO_TABLE")
        .when(col("status") != OK, col("status"))
        .when(col("after_threshold") == 0, "NO_ROWS_LEFT")
        .otherwise(OK)
    )
    stages = map_from_arrays(
        lit(list(FAILED_STAGES)), lit(list(FAILED_STAGES.values()))
    )
    return (
        pages.withColumn("outcome", outcome)
        .withColumn(
            "missing_columns", when(col("rows_extracted") > 0, col("missing_columns"))
        )
        .withColumn("failed_stage", try_element_at(stages, col("outcome")))
        .drop("status")
    )


def page_problems(summaries: DataFrame) -> DataFrame:
    """The responses that failed, whose listing lacks a standard column, or that have an oversized table."""
    flaws = ("missing_columns", "oversized_tables")
    problems = summaries.where(
        (col("outcome") != OK) | any_of(size(name) > 0 for name in flaws)
    )
    return problems.select(
        *PAGE_COLUMNS, "outcome", "failed_stage", "fetch_status", *flaws
    )


def recover_listings(
    responses: DataFrame, rules: ListingRules = ListingRules()
) -> DataFrame:
    """The raw listing rows of every response, sound or not, with the ``damage`` found.

    The page is taken from cut or misshapen payloads too. ``damage`` is CUT for a cut payload, MISSHAPEN for one that
    holds its page as a plain string, and else lists the repairs to the listing's markup, if any. A response that
    gives no row leaves one with a null ``row_idx`` and the ``reason``.
    """
    status = col("fetch_status")
    payload = col("payload")
    pages = with_columns_evaluated_once(
        unwrap_payloads(repartition_if_small(responses, "response_id")),
        page=when(
            status != "HTTP_ERROR", coalesce("html", extract_partial_page_text(payload))
        ),
        is_cut=(status == "BAD_JSON") & is_page_truncated(payload),
    ).select(
        "response_id",
        status,
        "is_cut",
        col("page").alias("html"),
        (col("page") != "").alias("has_page"),
    )
    damage = (
        when(status == "BAD_JSON", "CUT")
        .when(status == "NO_TEXT", "MISSHAPEN")
        .otherwise(null_if_empty(array_join("repairs", ",")))
    )
    lack = (
        when(status == "HTTP_ERROR", status)
        .when(~col("has_page").eqNullSafe(True), "NO_PAGE")
        .when(col("table_idx").isNull(), "NO_TABLE")
        .when(col("n_rows") == 0, "NO_ROWS")
    )
    rows = _extract_records(
        choose_table(pages, rules, col("is_cut")).withColumns(
            {"damage": damage, "lack": lack}
        ),
        rules,
    )
    reason = when(
        col("row_idx").isNull(),
        coalesce("lack", nullif("status", lit(OK)), lit("TOO_LARGE")),
    )
    return rows.select(
        "response_id", "row_idx", *LISTING_COLUMNS, "damage", reason.alias("reason")
    )


def _extract_records(chosen: DataFrame, rules: ListingRules) -> DataFrame:
    """The columns of a strip are equal, so the first strip with a header stands for the first such column."""
    rows = listing_rows(
        map_headers(chosen.drop(*_SHAPE_FIELDS), rules), keep_empty_tables=True
    )
    return rows.withColumns(
        {column: null_if_missing(col(column)) for column in LISTING_COLUMNS}
    )


def _with_table_shapes(
    pages: DataFrame, rules: ListingRules, is_cut: Column | bool = False
) -> DataFrame:
    """Replace ``html`` by the parsed ``_page`` and the ``_shapes`` of its tables."""
    parsed = with_columns_evaluated_once(
        pages, _page=parse_page(col("html"), lit(is_cut))
    ).drop("html")
    return with_columns_evaluated_once(
        parsed, _shapes=profile_tables(col("_page"), rules.table_regex)
    )


def _with_table_strips(tables: DataFrame) -> DataFrame:
    """Replace the parsed page by what is known of its table number ``table_idx``, whose ``_shape`` is given."""
    picked = with_columns_evaluated_once(
        tables, _table=get("_page.tables", col("table_idx")), _own=col("_shape")
    )
    carried = other_columns(tables, "_page", "_shapes", "_shape")
    return picked.select(
        *carried, "_own.*", "_table.edges", "_table.repairs", *_headers_and_body()
    )


@cache
def _headers_and_body() -> tuple[Column, Column]:
    """These take long to build, and a stream needs them for every micro-batch."""
    table = col("_table")
    texts = col("_page.texts")
    n_header_rows = col("_own.n_header_rows")
    body = build_grid_rows(table, texts, n_header_rows, col("_own.n_rows"))
    return build_grid_headers(table, texts, n_header_rows).alias("headers"), body.alias(
        "body"
    )
