"""SQL equivalents of the warehouse loading and maintenance queries."""

from footfall.plans.inputs_sql import normalize_key_sql
from footfall.plans.populations_sql import lookup_keys_sql, resolve_cities_sql

CSV_SINK = """
SELECT row_ord, nullif(name, '') AS name, nullif(city, '') AS city, nullif(country, '') AS country,
       visitors_count, visitors_year, population
FROM enriched_rows
"""

FIRST_ROW_PER_KEY = """
SELECT city AS name, country, row_ord AS first_row_ord, population
FROM enriched_rows WHERE city IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY row_ord) = 1
"""

ASSIGN_IDS = """
SELECT row_ord, (SELECT coalesce(max(id), 0) FROM museums) + row_number() OVER (ORDER BY row_ord) AS id
FROM (SELECT DISTINCT row_ord FROM enriched_rows)
"""

INSERT_NEW_CITIES = f"""
SELECT (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY first_row_ord) AS id,
       name, country, population, first_row_ord
FROM ({FIRST_ROW_PER_KEY}) ANTI JOIN cities USING (name, country)
"""

TABLE_SINK = f"SELECT * FROM cities UNION ALL SELECT * EXCLUDE (first_row_ord) FROM ({INSERT_NEW_CITIES})"

TABLE_SCAN = "SELECT * FROM museums"

WAREHOUSE_INIT = """
SELECT 'cities' AS table_name, count(*) AS n_rows, max(id) AS last_id FROM cities
UNION ALL SELECT 'museums', count(*), max(id) FROM museums
"""

_VALID_ROWS = f"""
SELECT * FROM enriched_rows
JOIN (SELECT name AS city, country, min(id) AS city_id FROM ({TABLE_SINK}) GROUP BY ALL) USING (city, country)
WHERE name IS NOT NULL AND visitors_count IS NOT NULL AND visitors_year IS NOT NULL
"""

RESOLVE_CITY_ID = (
    f"SELECT row_ord, name, visitors_count, visitors_year, city_id FROM ({_VALID_ROWS})"
)

INSERT_NEW_MUSEUMS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM museums) + row_number() OVER (ORDER BY row_ord) AS id,
       name, visitors_count, visitors_year, city_id, row_ord AS first_row_ord
FROM (SELECT * FROM ({_VALID_ROWS}) ANTI JOIN museums USING (city_id, visitors_year, name)
      QUALIFY row_number() OVER (PARTITION BY city_id, visitors_year, name ORDER BY row_ord) = 1)
"""

_ALL_MUSEUMS = f"SELECT * FROM museums UNION ALL BY NAME ({INSERT_NEW_MUSEUMS})"

LOAD_COUNTS = f"""
WITH kept AS (SELECT DISTINCT ON (city_id, visitors_year, name) * FROM ({_ALL_MUSEUMS}) ORDER BY id),
fates AS (
    SELECT DISTINCT row_ord, CASE WHEN first_row_ord = row_ord THEN 'added'
                                  WHEN kept.visitors_count = v.visitors_count THEN 'same' ELSE 'changed' END AS fate
    FROM ({_VALID_ROWS}) v JOIN kept USING (city_id, visitors_year, name))
SELECT batch_id, count(*) AS rows_read, count(*) - count(fate) AS rows_invalid, count(id) AS cities_added,
       count(*) FILTER (fate = 'added') AS museums_added, count(*) FILTER (fate = 'same') AS rows_same,
       count(*) FILTER (fate = 'changed') AS rows_changed
FROM (SELECT DISTINCT row_ord, batch_id FROM enriched_rows)
LEFT JOIN fates USING (row_ord) LEFT JOIN ({INSERT_NEW_CITIES}) ON first_row_ord = row_ord
GROUP BY batch_id
"""


def _table_violations_sql(
    table: str, required_columns: str, primary_key: str, unique_key: str
) -> str:
    def count_duplicates_sql(key: str) -> str:
        non_null_keys = (
            f"SELECT * FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL"
        )
        return f"(SELECT count(*) FROM ({non_null_keys})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({non_null_keys})))"

    null_condition = " OR ".join(
        f"{column} IS NULL" for column in required_columns.split()
    )
    return f"""
    SELECT '{table}' AS table_name, 'not_null' AS rule_name, count(*) AS violations FROM {table} WHERE {null_condition}
    UNION ALL SELECT '{table}', 'primary_key', {count_duplicates_sql(primary_key)}
    UNION ALL SELECT '{table}', 'unique', {count_duplicates_sql(unique_key)}
    """


_RECORD_COLUMNS = (
    "row_ord batch_id exported_at name city country visitors_count visitors_year"
)

CONSTRAINT_VIOLATIONS = f"""
{_table_violations_sql("cities", "id name country", "id", "country, name")}
UNION ALL
{_table_violations_sql("museums", "id name visitors_count visitors_year city_id", "id", "city_id, visitors_year, name")}
UNION ALL
{_table_violations_sql("enriched_rows", _RECORD_COLUMNS, "row_ord", "city, country, visitors_year, name")}
UNION ALL
SELECT 'museums', 'foreign_key', count(*) FROM museums m ANTI JOIN cities c ON c.id = m.city_id
WHERE city_id IS NOT NULL
UNION ALL
SELECT 'enriched_rows', 'foreign_key', count(*)
FROM enriched_rows e ANTI JOIN cities c ON c.name = e.city AND c.country = e.country
WHERE city IS NOT NULL AND e.country IS NOT NULL
"""

LOAD_RESUME_AFTER_STOP = f"""
SELECT c.id AS city_id, c.name, c.country, c.population, count(m.id) AS museum_rows,
       coalesce(sum(visitors_count), 0)::BIGINT AS visitors, max(m.id) AS last_museum_id
FROM ({TABLE_SINK}) c LEFT JOIN ({_ALL_MUSEUMS}) m ON m.city_id = c.id GROUP BY ALL
"""

UPSERT_VISITOR_COUNTS = f"""
WITH latest AS (
    SELECT city_id, visitors_year, name, first(visitors_count ORDER BY exported_at DESC, row_ord DESC) AS latest_count
    FROM ({_VALID_ROWS}) GROUP BY ALL)
SELECT id, name, coalesce(latest_count, m.visitors_count) AS visitors_count, visitors_year, city_id,
       CASE WHEN first_row_ord IS NOT NULL THEN 'INSERTED' WHEN latest_count <> m.visitors_count THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS change_type
FROM ({_ALL_MUSEUMS}) m LEFT JOIN latest USING (city_id, visitors_year, name)
"""

BACKFILL_CITY_POPULATION = f"""
SELECT id, name, c.country, coalesce(c.population, r.population) AS population,
       if(c.population IS NULL, r.status, 'KEPT') AS status
FROM cities c JOIN ({resolve_cities_sql("SELECT DISTINCT name AS city, country FROM cities")}) r
  ON r.city = c.name AND r.country = c.country
"""

CITY_POPULATION_HISTORY = """
WITH observations AS (
    SELECT city, country, exported_at, arg_max(population, row_ord) AS population
    FROM enriched_rows WHERE city IS NOT NULL AND country IS NOT NULL AND population > 0 GROUP BY ALL),
starts AS (
    SELECT * FROM observations
    QUALIFY population IS DISTINCT FROM lag(population) OVER (PARTITION BY city, country ORDER BY exported_at))
SELECT city, country, (row_number() OVER timeline)::INTEGER AS version_no, population, exported_at AS valid_from,
       lead(exported_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY city, country ORDER BY exported_at)
"""

POPULATION_AS_OF = """
SELECT DISTINCT ON (gap.row_ord) gap.row_ord, gap.city, gap.country, known.population, known.exported_at AS known_since
FROM enriched_rows gap LEFT JOIN enriched_rows known
  ON known.city = gap.city AND known.country = gap.country AND known.population > 0
 AND (known.exported_at, known.row_ord) < (gap.exported_at, gap.row_ord)
WHERE gap.city IS NOT NULL AND gap.country IS NOT NULL AND coalesce(gap.population, 0) <= 0
ORDER BY known.exported_at DESC, known.row_ord DESC
"""

WAREHOUSE_DATABASE_COPY = """
SELECT m.id AS museum_id, m.name, visitors_count, visitors_year, city_id, c.name AS city, country, population
FROM museums m JOIN cities c ON c.id = m.city_id
"""

WAREHOUSE_KEY_LOOKUP = """
SELECT r.city, r.country, asked_year, museum_id, a.name, visitors_year, visitors_count, population
FROM (SELECT DISTINCT city, country, visitors_year AS asked_year FROM enriched_rows
      WHERE city IS NOT NULL AND country IS NOT NULL) r
LEFT JOIN (SELECT m.id AS museum_id, m.name, visitors_year, visitors_count, c.name AS city, country, population
           FROM museums m JOIN cities c ON c.id = city_id) a
  ON a.city = r.city AND a.country = r.country AND visitors_year = coalesce(asked_year, visitors_year)
"""

MERGE_DUPLICATE_CITIES = f"""
WITH places AS (
    SELECT DISTINCT ON (k.city, k.country) k.city AS name, k.country, place_id, population AS place_population
    FROM ({lookup_keys_sql("SELECT name AS city, country FROM cities")}) k
    JOIN gazetteer g
      ON {normalize_key_sql("g.city")} = {normalize_key_sql("lookup_city")} AND {normalize_key_sql("g.country")} = {normalize_key_sql("lookup_country")}
    WHERE population > 0 ORDER BY population DESC, place_id),
judged AS (
    SELECT id, name, country, coalesce(place_population, population) AS population,
           if(place_id IS NULL, id, min(id) OVER (PARTITION BY place_id)) AS survivor
    FROM cities LEFT JOIN places USING (name, country)),
merged AS (
    SELECT min(m.id) AS museum_id, m.name, arg_min(visitors_count, m.id) AS visitors_count, visitors_year,
           coalesce(survivor, m.city_id) AS city_id, count(*) AS n_records
    FROM museums m LEFT JOIN judged c ON c.id = m.city_id GROUP BY 2, 4, 5)
SELECT m.* EXCLUDE (n_records), c.name AS city, country, population, n_records
FROM merged m LEFT JOIN judged c ON c.id = city_id
"""
