"""SQL equivalents of the model fits that have a closed-form solution."""

from footfall.plans.inputs_sql import (
    CLEANED_LISTINGS,
    FEATURES,
    OLS_COEFFICIENTS,
    OLS_COEFFICIENTS_AND_R2,
    normalize_key_sql,
    grade_r2_sql,
)
from footfall.plans.populations_sql import (
    CITY_LOOKUP_KEYS,
    ENRICH_MUSEUMS,
    METRO_POPULATION,
)

RAW_POPULATION_FIT = f"""
SELECT count(*) AS n, {OLS_COEFFICIENTS_AND_R2} FROM ({ENRICH_MUSEUMS}) WHERE population IS NOT NULL HAVING n >= 2
"""

METRO_POPULATION_FIT = f"""
WITH chosen AS (
    SELECT DISTINCT ON (k.city, k.country) k.city, k.country, place_id, g.population AS city_population
    FROM ({CITY_LOOKUP_KEYS}) k JOIN gazetteer g
      ON {normalize_key_sql("g.city")} = {normalize_key_sql("lookup_city")} AND {normalize_key_sql("g.country")} = {normalize_key_sql("lookup_country")}
    WHERE g.population > 0 ORDER BY g.population DESC, place_id),
points AS (
    SELECT visitors_count, unnest(['city_population', 'metro_population']) AS predictor,
           unnest([city_population, metro_population]) AS population
    FROM ({CLEANED_LISTINGS}) JOIN chosen USING (city, country) JOIN ({METRO_POPULATION}) USING (place_id))
SELECT predictor, count(*) AS n, {OLS_COEFFICIENTS_AND_R2} FROM points GROUP BY predictor HAVING n >= 2
"""

MODEL_FEATURES = f"SELECT population, visitors_count FROM ({FEATURES})"

R2_GRADE = f"""
SELECT visitors_year, n, r2, {grade_r2_sql("r2")} AS grade
FROM (SELECT visitors_year, count(*) AS n, {OLS_COEFFICIENTS_AND_R2} FROM ({FEATURES}) GROUP BY visitors_year HAVING n >= 2)
"""

FIT_BY_COUNTRY = f"""
SELECT *, {grade_r2_sql("r2")} AS grade
FROM (SELECT country, count(*) AS n, {OLS_COEFFICIENTS_AND_R2} FROM ({FEATURES}) GROUP BY ROLLUP (country) HAVING n >= 2)
"""

CITY_TOTAL_FIT = f"""
SELECT visitors_year, count(*) AS n_cities, {OLS_COEFFICIENTS_AND_R2}
FROM (SELECT visitors_year, city_id, population, sum(visitors_count) AS visitors_count FROM ({FEATURES}) GROUP BY ALL)
GROUP BY visitors_year HAVING n_cities >= 2
"""

INFLUENTIAL_MUSEUMS = f"""
WITH features AS ({FEATURES}),
fit AS (
    SELECT count(*) AS n, avg(population) AS mean_x, var_pop(population) * n AS sxx, {OLS_COEFFICIENTS}
    FROM features HAVING n >= 3 AND min(population) < max(population)),
measured AS (
    SELECT museum_id, n, visitors_count - intercept - slope * population AS residual,
           1 / n + (population - mean_x) ** 2 / sxx AS leverage
    FROM features, fit)
SELECT museum_id, residual, leverage,
       residual ** 2 * leverage / (2 * sse / (n - 2) * (1 - leverage) ** 2) AS cooks_distance
FROM measured, (SELECT sum(residual ** 2) AS sse FROM measured)
WHERE sse > 1e-9 AND leverage < 1 - 1e-12 AND cooks_distance > 4 / n
"""

LEAVE_CITY_OUT_VALIDATION = f"""
WITH features AS ({FEATURES}),
lines AS (
    SELECT held_out AS city_id, {OLS_COEFFICIENTS}
    FROM (SELECT DISTINCT city_id AS held_out FROM features) JOIN features ON features.city_id <> held_out
    GROUP BY held_out HAVING count(*) >= 2)
SELECT city_id, count(*) AS n, intercept, slope, prediction, avg(abs(visitors_count - prediction)) AS mae
FROM (SELECT *, greatest(0, intercept + slope * population) AS prediction FROM features JOIN lines USING (city_id))
GROUP BY ALL
"""
