"""The schemas of the input tables."""

# An enriched museum record, as produced by extraction and loaded into the warehouse.
RECORD_TYPES = {
    "name": "string",
    "city": "string",
    "country": "string",
    "visitors_count": "bigint",
    "visitors_year": "int",
    "population": "bigint",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

_RESPONSE_SCHEMA = "response_id bigint, page_title string, fetched_at timestamp, http_status int, payload string"

SCHEMAS = {
    # Wiki page API responses, one per fetch. ``http_status`` is null if no response was received.
    "api_responses": _RESPONSE_SCHEMA,
    # Responses for other pages, quarantined for malformed markup. They have a separate id sequence.
    "damaged_responses": _RESPONSE_SCHEMA,
    # Wiki redirect change log, one row per creation or update. A null target removes the redirect.
    "page_redirects": "redirect_id bigint, page_title string, target_title string, changed_at timestamp",
    # Listing tables already extracted from their pages, each with its own headers.
    "scraped_tables": (
        "table_id bigint, page_title string, scraped_at timestamp, headers array<string>, "
        "body array<array<string>>"
    ),
    # Unparsed listing rows, ordered by ``row_ord``.
    "raw_museums": (
        "row_ord bigint, page_title string, scraped_at timestamp, name string, city string, "
        "country string, visitors string"
    ),
    # Known places, with the population of the city proper and coordinates in degrees.
    "gazetteer": (
        "place_id bigint, city string, country string, population bigint, latitude double, longitude double"
    ),
    # Population service response log. ``ok`` is null if the call raised an exception. May contain duplicates.
    "geocoder_replies": (
        "reply_id bigint, city string, country string, replied_at timestamp, ok boolean, "
        "reply_text string, population bigint"
    ),
    # Additional cities that need a population lookup, as spelled in other sources.
    "city_requests": "request_id bigint, city string, country string",
    # Free-text place search response log, with the same semantics as ``geocoder_replies``.
    "search_replies": (
        "reply_id bigint, query string, replied_at timestamp, ok boolean, reply_text string, population bigint"
    ),
    # Full contents of each incoming CSV file, ordered by ``file_id``.
    "csv_files": "file_id bigint, exported_at timestamp, csv_text string",
    # Typed records staged for loading, ordered by ``row_ord``. May contain duplicates.
    "enriched_rows": f"row_ord bigint, batch_id bigint, exported_at timestamp, {RECORD_SCHEMA}",
    # Warehouse tables: cities, and one row per museum per year.
    "cities": "id bigint, name string, country string, population bigint",
    "museums": "id bigint, name string, visitors_count bigint, visitors_year int, city_id bigint",
    # Linear regression models of visitors on population. The highest id is the latest.
    "saved_models": "model_id bigint, saved_at timestamp, intercept double, slope double",
}
