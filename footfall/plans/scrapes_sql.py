"""SQL equivalents of the queries on scraped tables."""

from footfall.plans.inputs_sql import clean_listings_sql, normalize_key_sql

NORMALIZE_COLUMNS = f"""
SELECT table_id, headers,
       [replace({normalize_key_sql("coalesce(h, '')")}, ' ', '_') FOR h IN coalesce(headers, [])] AS normalized
FROM scraped_tables
"""


def _header_position_sql(keyword: str) -> str:
    return f"""
    coalesce(list_position(normalized, '{keyword}'), list_position([contains(h, '{keyword}') FOR h IN normalized], true)) - 1
    """


HEADER_MAPPING = f"""
SELECT *,
       list_filter([if(name_pos IS NULL, 'name', NULL), if(city_pos IS NULL, 'city', NULL),
                    if(country_pos IS NULL, 'country', NULL), if(visitors_pos IS NULL, 'visitors', NULL)],
                   lambda c: c IS NOT NULL) AS missing_columns,
       CASE WHEN visitors_pos IS NULL THEN 'NO_VISITOR_COLUMN'
            WHEN name_pos = city_pos OR name_pos = country_pos OR city_pos = country_pos THEN 'AMBIGUOUS'
            ELSE 'OK' END AS status
FROM (
    SELECT table_id, normalized, {_header_position_sql("name")} AS name_pos, {_header_position_sql("city")} AS city_pos,
           {_header_position_sql("country")} AS country_pos,
           coalesce(list_position(normalized, 'visitors_in_2024'), list_position(normalized, 'visitors'),
                    list_position([h LIKE '%visitors%' AND (h LIKE '%2024%' OR h LIKE '%year%')
                                   FOR h IN normalized], true)) - 1 AS visitors_pos
    FROM ({NORMALIZE_COLUMNS}))
"""

_MAPPED_TABLES = f"scraped_tables JOIN ({HEADER_MAPPING}) USING (table_id)"

RESOLVE_VISITOR_COLUMN = f"""
SELECT table_id, visitors_pos, headers[visitors_pos + 1] AS visitors_header FROM {_MAPPED_TABLES}
"""

REQUIRED_COLUMNS = f"SELECT table_id, unnest(missing_columns) AS missing_column FROM ({HEADER_MAPPING})"

SELECT_CANONICAL = f"""
SELECT table_id, row_idx, cells[name_pos + 1] AS name, cells[city_pos + 1] AS city,
       cells[country_pos + 1] AS country, cells[visitors_pos + 1] AS visitors
FROM (SELECT *, unnest(body) AS cells, (generate_subscripts(body, 1) - 1)::INTEGER AS row_idx
      FROM {_MAPPED_TABLES} WHERE status = 'OK')
"""

CLEAN_SCRAPED_TABLES = (
    f"SELECT * EXCLUDE (visitors) FROM ({clean_listings_sql(f'({SELECT_CANONICAL})')})"
)

HEADER_DRIFT = f"""
SELECT table_id, page_title, previous_table_id,
       list_sort(list_distinct([h FOR h IN normalized IF NOT list_contains(earlier, h)])) AS added,
       list_sort(list_distinct([h FOR h IN earlier IF NOT list_contains(normalized, h)])) AS removed,
       status_before, status AS status_after
FROM (
    SELECT *, lag(table_id) OVER page AS previous_table_id, lag(normalized) OVER page AS earlier,
           lag(status) OVER page AS status_before
    FROM {_MAPPED_TABLES} WINDOW page AS (PARTITION BY page_title ORDER BY scraped_at, table_id))
WHERE earlier <> normalized
"""

LISTING_CHANGES = f"""
WITH pairs AS (
    SELECT table_id, lag(table_id) OVER (PARTITION BY page_title ORDER BY scraped_at, table_id) AS earlier_id
    FROM {_MAPPED_TABLES} WHERE status = 'OK' QUALIFY earlier_id IS NOT NULL),
entries AS (
    SELECT table_id, name, city, country, arg_min(visitors_count, row_idx) AS visitors_count
    FROM ({CLEAN_SCRAPED_TABLES}) GROUP BY ALL),
earlier AS (SELECT p.table_id, e.* EXCLUDE (table_id) FROM pairs p JOIN entries e ON e.table_id = p.earlier_id),
later AS (SELECT e.* FROM pairs JOIN entries e USING (table_id))
SELECT coalesce(l.table_id, e.table_id) AS table_id, coalesce(l.name, e.name) AS name,
       coalesce(l.city, e.city) AS city, coalesce(l.country, e.country) AS country,
       CASE WHEN e.table_id IS NULL THEN 'ADDED' WHEN l.table_id IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_type,
       e.visitors_count AS old_count, l.visitors_count AS new_count
FROM earlier e FULL JOIN later l
  ON e.table_id = l.table_id AND e.name IS NOT DISTINCT FROM l.name AND e.city IS NOT DISTINCT FROM l.city
 AND e.country IS NOT DISTINCT FROM l.country
WHERE e.visitors_count IS DISTINCT FROM l.visitors_count
"""
