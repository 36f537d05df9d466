"""Reference SQL for the reports on the stored museums."""

from footfall.plans.inputs_sql import plain
from footfall.plans.populations_sql import edits

_MUSEUMS_WITH_CITY = """
SELECT m.id AS museum_id, m.name, visitors_count, visitors_year, city_id, c.name AS city, country, population
FROM museums m JOIN cities c ON c.id = m.city_id
"""

MUSEUMS_WITH_POPULATION = f"""
SELECT museum_id, name AS museum_name, visitors_count, nullif(city, '') AS city_name, population FROM ({_MUSEUMS_WITH_CITY})
"""

PREVIEW_ROWS = f"{MUSEUMS_WITH_POPULATION} ORDER BY museum_id LIMIT 50"

ATTENDANCE_ROLLUP = f"""
SELECT visitors_year, ['CITY', 'COUNTRY', NULL, 'WORLD'][grouping(country, city) + 1] AS area_level, country, city,
       count(*) AS n_museums, sum(visitors_count)::BIGINT AS visitors,
       (sum(population) FILTER (population > 0 AND nth = 1))::BIGINT AS residents,
       sum(visitors_count) FILTER (population > 0) / residents AS visits_per_resident
FROM (SELECT *, row_number() OVER (PARTITION BY city_id, visitors_year) AS nth FROM ({_MUSEUMS_WITH_CITY}))
GROUP BY visitors_year, ROLLUP (country, city)
"""

TOP_MUSEUMS_PER_COUNTRY = f"""
SELECT country, visitors_year,
       (row_number() OVER (nation ORDER BY visitors_count DESC, museum_id))::INTEGER AS country_rank,
       museum_id, name, city, visitors_count,
       visitors_count / nullif(sum(visitors_count) OVER nation, 0) AS visitor_share
FROM ({_MUSEUMS_WITH_CITY}) WINDOW nation AS (PARTITION BY country, visitors_year) QUALIFY country_rank <= 10
"""

MUSEUM_YEAR_RANKING = """
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY visitors_year ORDER BY visitors_count DESC) AS world_rank FROM museums)
SELECT r.id AS museum_id, r.visitors_year, r.visitors_count, r.world_rank, p.visitors_count AS previous_count,
       p.world_rank AS previous_rank,
       (r.visitors_count::HUGEINT - p.visitors_count) / nullif(p.visitors_count, 0) AS growth
FROM ranked r LEFT JOIN (SELECT DISTINCT ON (city_id, name, visitors_year) * FROM ranked ORDER BY id) p
  ON p.city_id = r.city_id AND p.name = r.name AND p.visitors_year = r.visitors_year - 1
"""

VISITOR_TREND_FORECAST = """
SELECT city_id, name, count(DISTINCT visitors_year)::INTEGER AS n_years, max(visitors_year) + 1 AS forecast_year,
       first(visitors_count ORDER BY visitors_year DESC, id) AS last_count,
       greatest(0, avg(visitors_count)
                   + regr_slope(visitors_count, visitors_year) * (forecast_year - avg(visitors_year))) AS forecast
FROM museums GROUP BY city_id, name HAVING n_years >= 3
"""

SUSPECT_VISITOR_COUNTS = """
WITH years AS (SELECT DISTINCT ON (city_id, name, visitors_year) * FROM museums WHERE visitors_count > 0 ORDER BY id),
usual AS (SELECT city_id, name, median(visitors_count) AS usual_count FROM years GROUP BY ALL HAVING count(*) >= 3)
SELECT id AS museum_id, name, city_id, visitors_year, visitors_count, usual_count, visitors_count / usual_count AS ratio
FROM years JOIN usual USING (city_id, name)
WHERE greatest(visitors_count, usual_count) > 5 * least(visitors_count, usual_count)
"""

MUSEUM_DUPLICATE_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT *, min(id) OVER (PARTITION BY city_id, plain) AS node
    FROM (SELECT *, {plain("name")} AS plain FROM museums)),
nodes AS (SELECT DISTINCT city_id, plain, node FROM named),
links AS (
    SELECT a.node AS member, b.node AS neighbour FROM nodes a JOIN nodes b USING (city_id)
    WHERE CASE WHEN a.node <> b.node AND abs(length(a.plain) - length(b.plain)) <= 1
               THEN {edits("a.plain", "b.plain")} <= 1 END),
reached AS (
    SELECT node, node AS member FROM nodes UNION SELECT node, neighbour FROM reached JOIN links USING (member))
SELECT id AS museum_id, entity_id, count(DISTINCT name) OVER (PARTITION BY entity_id) AS n_spellings
FROM named JOIN (SELECT node, min(member) AS entity_id FROM reached GROUP BY node) USING (node)
"""
