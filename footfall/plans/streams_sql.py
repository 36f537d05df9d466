"""Batch SQL equivalents of the streaming jobs' final results."""

from footfall.plans.inputs_sql import (
    CLEANED_LISTINGS,
    OLS_COEFFICIENTS_AND_R2,
    LATEST_MODEL,
)
from footfall.plans.warehouse_sql import INSERT_NEW_MUSEUMS, TABLE_SINK

STREAM_LATEST_LISTING = f"""
SELECT name, city, country, last(visitors_count ORDER BY scraped_at, row_ord) AS visitors_count,
       last(page_title ORDER BY scraped_at, row_ord) AS page_title, min(scraped_at) AS first_seen,
       max(scraped_at) AS last_seen, count(*) AS n_listings
FROM ({CLEANED_LISTINGS}) WHERE name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""

STREAM_LOAD_WAREHOUSE = f"""
SELECT m.id AS museum_id, m.name, visitors_count, visitors_year, city_id, c.name AS city, country, population
FROM ({INSERT_NEW_MUSEUMS}) m JOIN ({TABLE_SINK}) c ON c.id = m.city_id
"""

STREAM_LOOKUP_HEALTH = """
SELECT to_timestamp(floor(epoch(replied_at) / 3600) * 3600) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (ok AND population > 0) AS n_found, count(*) FILTER (ok) - n_found AS n_no_data,
       count(*) FILTER (NOT ok) AS n_refused, count(*) FILTER (ok IS NULL) AS n_errors,
       n_calls >= 5 AND n_refused + n_errors > n_calls / 2 AS outage
FROM (SELECT DISTINCT * FROM geocoder_replies) GROUP BY hour_start
"""

STREAM_RUNNING_FIT = f"""
SELECT visitors_year, count(*) AS n, {OLS_COEFFICIENTS_AND_R2}
FROM (SELECT DISTINCT row_ord, visitors_year, visitors_count, population FROM enriched_rows)
WHERE COLUMNS(*) IS NOT NULL GROUP BY visitors_year HAVING n >= 2
"""

STREAM_MODEL_MONITOR = f"""
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS n_rows, count(residual) AS n_scored,
       count(residual) FILTER (value < 0) AS n_clamped, avg(residual) AS mean_residual, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse
FROM (SELECT DISTINCT *, intercept + slope * population AS value, visitors_count - if(value < 0, 0, value) AS residual
      FROM enriched_rows, ({LATEST_MODEL}))
GROUP BY ALL
"""
