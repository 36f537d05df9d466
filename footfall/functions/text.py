"""Text cleaning functions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, when

# Every character with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A numeric citation marker such as [12].
CITATION_PATTERN = r"\[[0-9]+\]"

# Placeholders for missing values in web tables and CSV files.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def remove_citations(text: Column) -> Column:
    """Remove numeric citation markers in a single pass. Alphabetic markers such as [a] are preserved."""
    return when(
        text.contains("["), regexp_replace(text, CITATION_PATTERN, "")
    ).otherwise(text)


def clean_text(text: Column) -> Column:
    """Remove citation markers, then trim whitespace."""
    return trim(remove_citations(text))


def match_key(text: Column) -> Column:
    """Build a key for matching names, ignoring case and surrounding whitespace."""
    return lower(trim(text))


def normalize_text(text: Column) -> Column:
    """Remove citation markers, convert to lowercase, and collapse and trim whitespace."""
    return F.trim(
        regexp_replace(lower(remove_citations(text)), r"\p{IsWhite_Space}+", " ")
    )


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)
