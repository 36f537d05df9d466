"""SQL equivalents of the queries on raw listings."""

from footfall.plans.inputs_sql import (
    CLEANED_LISTINGS,
    parse_visitors_sql,
    plain,
    trim_sql,
    strip_citations_sql,
)

_PARSED_LISTINGS = parse_visitors_sql("raw_museums")

STRIP_CITATIONS = f"""
SELECT row_ord, {trim_sql(strip_citations_sql("city"))} AS city, {trim_sql(strip_citations_sql("visitors"))} AS visitors FROM raw_museums
"""

PARSE_VISITOR_CELLS = (
    f"SELECT row_ord, visitors_count, visitors_year FROM ({_PARSED_LISTINGS})"
)

PARSE_YEAR = f"SELECT row_ord, visitors, visitors_year FROM ({_PARSED_LISTINGS})"

PARSE_COUNT = f"SELECT row_ord, visitors, visitors_count FROM ({_PARSED_LISTINGS})"

DROP_UNPARSED = f"{PARSE_VISITOR_CELLS} WHERE visitors_count IS NOT NULL"

FILTER_YEAR = f"{DROP_UNPARSED} AND visitors_year = 2024"

FILTER_MIN_VISITORS = f"{PARSE_VISITOR_CELLS} WHERE visitors_count > 1250000"

CLEAN_MUSEUMS = f"SELECT row_ord, name, city, country, visitors_count, visitors_year FROM ({CLEANED_LISTINGS})"

CLEANING_FUNNEL = f"""
SELECT page_title, count(*) AS rows_read,
       count(*) FILTER (visitors_count IS NULL OR visitors_year <> 2024) AS dropped_at_parsing,
       count(visitors_count) FILTER (visitors_year = 2024) AS after_year_filter,
       count(*) FILTER (visitors_year = 2024 AND visitors_count > 1250000) AS after_threshold
FROM ({_PARSED_LISTINGS}) GROUP BY ROLLUP (page_title)
"""

CLEANING_REJECTS = f"""
SELECT row_ord,
       CASE WHEN visitors_year <> 2024 THEN 'OTHER_YEAR' WHEN visitors_count IS NULL THEN 'UNPARSED'
            WHEN visitors_count <= 1250000 THEN 'BELOW_THRESHOLD' END AS reason,
       page_title, name, visitors
FROM ({_PARSED_LISTINGS}) WHERE reason IS NOT NULL
"""

VISITOR_CELL_SHAPES = f"""
SELECT coalesce(regexp_replace({plain("visitors")}, '[0-9]+', '9', 'g'), '') AS shape, count(*) AS n_rows,
       count(*) - count(visitors_count) AS n_unparsed, min(visitors_count) AS min_count,
       max(visitors_count) AS max_count, first(visitors ORDER BY row_ord) AS example
FROM ({_PARSED_LISTINGS}) GROUP BY ALL
"""

CONFLICTING_VISITOR_COUNTS = f"""
SELECT name, city, country, count(*) AS n_listings, count(DISTINCT visitors_count) AS n_values,
       min(visitors_count) AS min_count, max(visitors_count) AS max_count,
       arg_min(visitors_count, row_ord) AS first_count,
       first(visitors_count ORDER BY pages DESC, visitors_count) AS consensus_count, max(pages) AS consensus_pages
FROM (
    SELECT *, count(DISTINCT page_title) OVER (PARTITION BY name, city, country, visitors_count) AS pages
    FROM ({CLEANED_LISTINGS}) WHERE name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL)
GROUP BY name, city, country HAVING n_values > 1
"""

FREQUENT_CITY_KEYS = """
SELECT city, country, count(*) AS estimated_rows
FROM raw_museums WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY city, country QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
"""
