"""SQL fragments shared across query modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_key_sql(expr: str) -> str:
    return f"lower({trim_sql(expr)})"


def strip_citations_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '\[[0-9]+\]', '', 'g')"


def plain(expr: str) -> str:
    return f"trim(regexp_replace(lower({strip_citations_sql(expr)}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def parse_visitors_sql(relation: str) -> str:
    """Build a query that adds the count and year parsed from the ``visitors`` column of ``relation``."""
    return rf"""
    SELECT * EXCLUDE (cell, run, value),
           CASE WHEN value < 2.0 ** 63 THEN trunc(value)::BIGINT END AS visitors_count,
           coalesce(try_cast(regexp_extract(cell, '\(([0-9]{{4}})\)', 1) AS INTEGER), 2024) AS visitors_year
    FROM (
        SELECT *, {strip_citations_sql("visitors")} AS cell, regexp_extract(cell, '[0-9,.]+') AS run,
               CASE WHEN contains(lower(cell), 'million') THEN try_cast(replace(run, ',', '.') AS DOUBLE) * 1e6
                    ELSE try_cast(replace(run, ',', '') AS DOUBLE) END AS value
        FROM {relation})
    """


def clean_listings_sql(relation: str) -> str:
    return f"""
    SELECT * REPLACE ({trim_sql(strip_citations_sql("city"))} AS city)
    FROM ({parse_visitors_sql(relation)}) WHERE visitors_year = 2024 AND visitors_count > 1250000
    """


def grade_r2_sql(r2: str) -> str:
    return f"""
    CASE WHEN {r2} > 0.8 THEN 'Good' WHEN {r2} > 0.5 THEN 'Moderate' WHEN {r2} > 0.2 THEN 'Low'
         WHEN {r2} >= 0 THEN 'Terrible' ELSE 'CATASTROPHIC :(' END
    """


CLEANED_LISTINGS = clean_listings_sql("raw_museums")

FEATURES = """
SELECT m.id AS museum_id, m.name, m.visitors_year, m.city_id, c.country, c.population, m.visitors_count
FROM museums m JOIN cities c ON c.id = m.city_id WHERE c.population IS NOT NULL
"""

VALID_MODELS = "SELECT model_id, intercept, slope FROM saved_models WHERE isfinite(intercept) AND isfinite(slope)"

LATEST_MODEL = f"{VALID_MODELS} ORDER BY model_id DESC LIMIT 1"

# Aggregate expressions for an ordinary least squares regression of visitors_count on population.
OLS_COEFFICIENTS = """
CASE WHEN min(population) = max(population) THEN avg(visitors_count)
     ELSE regr_intercept(visitors_count, population) END AS intercept,
CASE WHEN min(population) = max(population) THEN 0 ELSE regr_slope(visitors_count, population) END AS slope
"""

OLS_COEFFICIENTS_AND_R2 = f"""
{OLS_COEFFICIENTS},
CASE WHEN min(visitors_count) = max(visitors_count) THEN 1 WHEN min(population) = max(population) THEN 0
     ELSE regr_r2(visitors_count, population) END AS r2
"""
