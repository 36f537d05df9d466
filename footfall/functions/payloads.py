"""Parse JSON responses from a wiki's page API, which store the page at ``parse`` > ``text`` > ``*``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "mismatch",
}

# The page's JSON string. Captures its content, excluding a truncated escape sequence, and its closing quote if any.
_PAGE_STRING = r'(?s)"parse"\s*:\s*\{.*?"text"\s*:\s*(?:\{[^{}]*?"\*"\s*:\s*)?"((?:[^"\\]++|\\u[0-9a-fA-F]{4}|\\[^u])*+)("?)'

# A JSON string. Group 1 captures a key; groups 2 and 3 capture the quotes around a value.
_KEY_OR_VALUE = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'


def is_complete_json(payload: Column) -> Column:
    """Return whether the payload is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the payload is wrapped in
    an object both as array content and as a field value; only a single value is valid in both positions. The payload
    is complete if the parser reaches its hash, which is appended as the object's last field.
    """
    marker = xxhash64(payload)
    parts = (
        '{"items":[',
        payload,
        '],"value":',
        payload,
        ',"marker":',
        marker.cast("string"),
        "}",
    )
    return from_json(concat(*map(lit, parts)), "marker bigint", _STRICT_JSON_OPTIONS)[
        "marker"
    ].eqNullSafe(marker)


def parse_response(payload: Column) -> Column:
    """Parse the payload into a struct for ``extract_page_text``."""
    return from_json(
        payload,
        "parse struct<text:struct<`*`:string>>, mismatch string",
        _STRICT_JSON_OPTIONS,
    )


def extract_page_text(payload: Column, response: Column) -> Column:
    """Extract the page from a parsed response, or null if it is not a string. Duplicate keys use the last value.

    Spark returns non-string values as JSON text, and keeps the earlier value when a duplicate key has a different
    type. When either may have happened, the path is checked again with all string values emptied.
    """
    page = response["parse"]["text"].getField("*")
    blanked_json = regexp_replace(payload, _KEY_OR_VALUE, "$1$2$3")
    is_string = (
        when(
            response["mismatch"].isNotNull(),
            _get_json_field(
                _get_json_field(_get_json_field(blanked_json, "parse"), "text"), "*"
            )
            == "",
        )
        .when(
            left(page, lit(1)).rlike(r"[-\[{0-9tf]"),
            parse_response(blanked_json)["parse"]["text"].getField("*") == "",
        )
        .otherwise(True)
    )
    return when(page.isNotNull() & is_string, page)


def extract_partial_page_text(payload: Column) -> Column:
    """Extract the available page text from a truncated payload. Also supports ``text`` as a plain string."""
    escaped_text = regexp_extract(payload, _PAGE_STRING, 1)
    return _get_json_field(concat(lit('{"page":"'), escaped_text, lit('"}')), "page")


def is_page_truncated(payload: Column) -> Column:
    """Return whether a truncated payload ends before the page string is closed."""
    return regexp_extract(payload, _PAGE_STRING, 2) == ""


def _get_json_field(json_object: Column, key: str) -> Column:
    return from_json(json_object, f"`{key}` string", _STRICT_JSON_OPTIONS).getField(key)
