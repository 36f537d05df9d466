"""SQL equivalents of the population queries."""

from footfall.plans.inputs_sql import CLEANED_LISTINGS, normalize_key_sql, trim_sql


def _split_city_sql(city: str) -> str:
    return f"list_filter([{trim_sql('p')} FOR p IN string_split({city}, ',')], lambda p: p <> '')"


def _apply_aliases_sql(cities_query: str) -> str:
    return f"""
    SELECT city, country, coalesce(['Rome', 'London'][alias_rule], city) AS lookup_city,
           coalesce(['Italy', 'United Kingdom'][alias_rule], country) AS lookup_country, alias_rule
    FROM (SELECT *, CASE WHEN city ILIKE '%vatican%' AND country ILIKE '%vatican%' THEN 1
                         WHEN city ILIKE '%london%' AND city ILIKE '%south kensington%' THEN 2 END AS alias_rule
          FROM ({cities_query}))
    """


def lookup_keys_sql(cities_query: str) -> str:
    return f"""
    SELECT city, country, part_no::INTEGER AS part_no, parts[part_no] AS lookup_city, lookup_country, alias_rule
    FROM (SELECT *, unnest(generate_series(least(len(parts), 1), len(parts))) AS part_no
          FROM (SELECT *, {_split_city_sql("lookup_city")} AS parts FROM ({_apply_aliases_sql(cities_query)})))
    """


def _gazetteer_lookup_sql(keys_query: str) -> str:
    return f"""
    SELECT lookup_city, lookup_country, count(place_id) AS n_matches,
           CASE WHEN max(g.population) > 0 THEN 'OK' WHEN n_matches > 0 THEN 'NO_DATA_FOR_CITY'
                ELSE 'FETCH_ERROR' END AS status,
           max(g.population) FILTER (g.population > 0) AS population
    FROM (SELECT DISTINCT lookup_city, lookup_country FROM ({keys_query}) WHERE lookup_city IS NOT NULL)
    LEFT JOIN gazetteer g
      ON {normalize_key_sql("g.city")} = {normalize_key_sql("lookup_city")} AND {normalize_key_sql("g.country")} = {normalize_key_sql("lookup_country")}
    GROUP BY lookup_city, lookup_country
    """


def _most_populous_part_sql(keys_query: str, results_query: str) -> str:
    return f"""
    SELECT city, country, count(lookup_city)::INTEGER AS n_parts,
           CASE WHEN max(r.population) > 0 THEN 'OK' WHEN n_parts = 1 THEN max(r.status)
                ELSE 'NO_DATA_FOR_COMPOUND_CITY' END AS status,
           max(r.population) AS population,
           first(lookup_city ORDER BY r.population DESC, part_no) FILTER (r.status = 'OK') AS winning_part
    FROM ({keys_query}) LEFT JOIN ({results_query}) r USING (lookup_city, lookup_country) GROUP BY city, country
    """


def resolve_cities_sql(cities_query: str) -> str:
    """Build a query that resolves each distinct (city, country) pair in ``cities_query`` against the gazetteer."""
    return _most_populous_part_sql(
        lookup_keys_sql(cities_query),
        _gazetteer_lookup_sql(lookup_keys_sql(cities_query)),
    )


DISTINCT_CITY_KEYS = f"""
SELECT DISTINCT city, country FROM ({CLEANED_LISTINGS}) WHERE city IS NOT NULL AND country IS NOT NULL
"""

CITY_ALIAS_RULES = _apply_aliases_sql(DISTINCT_CITY_KEYS)

SPLIT_COMPOUND_CITY = (
    f"SELECT *, {_split_city_sql('city')} AS parts FROM ({DISTINCT_CITY_KEYS})"
)

CITY_LOOKUP_KEYS = lookup_keys_sql(DISTINCT_CITY_KEYS)

POPULATION_LOOKUP = _gazetteer_lookup_sql(CITY_LOOKUP_KEYS)

COMPOUND_CITY_POPULATION = resolve_cities_sql(DISTINCT_CITY_KEYS)

ENRICH_POPULATION = f"""
SELECT row_ord, name, city, country, visitors_count, visitors_year, status, population
FROM ({CLEANED_LISTINGS}) LEFT JOIN ({COMPOUND_CITY_POPULATION}) USING (city, country)
"""

ENRICH_MUSEUMS = f"SELECT * EXCLUDE (status) FROM ({ENRICH_POPULATION})"

ENRICHMENT_SUMMARY = f"""
SELECT count(*) AS total_rows, count(population) AS valid_rows,
       count(*) FILTER (city IS NULL OR country IS NULL) AS keyless_rows,
       count(*) FILTER (status = 'NO_DATA_FOR_CITY') AS no_data_rows,
       count(*) FILTER (status = 'FETCH_ERROR') AS fetch_error_rows,
       count(*) FILTER (status = 'NO_DATA_FOR_COMPOUND_CITY') AS no_compound_rows,
       no_data_rows + fetch_error_rows + no_compound_rows AS failed_rows, failed_rows + keyless_rows AS missing_rows
FROM ({ENRICH_POPULATION})
"""

MISSING_POPULATION_CITIES = f"""
SELECT city, country, status, count(*) AS n_rows FROM ({ENRICH_POPULATION}) WHERE population IS NULL GROUP BY ALL
"""

# DuckDB's levenshtein counts bytes, so map each pair of names to single-byte characters first.
_ASCII_CHARS = "array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '')"


def edits(a: str, b: str) -> str:
    """Build an expression for the Levenshtein distance between ``a`` and ``b``, measured in code points."""
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    return f"""
    CASE WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b})
         ELSE levenshtein(translate({a}, {alphabet}, {_ASCII_CHARS}), translate({b}, {alphabet}, {_ASCII_CHARS})) END
    """


FUZZY_CITY_MATCH = f"""
WITH missed AS (
    SELECT lookup_city, lookup_country, {normalize_key_sql("lookup_city")} AS asked, {normalize_key_sql("lookup_country")} AS country_key
    FROM ({POPULATION_LOOKUP}) WHERE status = 'FETCH_ERROR'),
places AS (
    SELECT *, {normalize_key_sql("city")} AS offered, {normalize_key_sql("country")} AS country_key FROM gazetteer WHERE population > 0),
best AS (
    SELECT lookup_city, lookup_country, place_id, city AS matched_city, population,
           ({edits("asked", "offered")})::INTEGER AS edits
    FROM missed JOIN places USING (country_key)
    WHERE abs(length(asked) - length(offered)) <= 2 AND edits <= 2
    QUALIFY row_number() OVER (PARTITION BY lookup_city, lookup_country ORDER BY edits, population DESC, place_id) = 1)
SELECT * EXCLUDE (asked, country_key) FROM missed LEFT JOIN best USING (lookup_city, lookup_country)
"""

METRO_POPULATION = """
WITH places AS (
    SELECT place_id, population, radians(latitude) AS lat, radians(longitude) AS lon FROM gazetteer
    WHERE population > 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT a.place_id, count(*) AS n_places, sum(b.population)::BIGINT AS metro_population,
       first(b.place_id ORDER BY b.population DESC, b.place_id) AS core_place_id
FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.004 AND a.lat + 0.004
WHERE 2 * 6371 * asin(least(1, sqrt(
          sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 20
GROUP BY a.place_id
"""

NEAREST_POPULATED_PLACE = """
WITH places AS (
    SELECT place_id, city, population, radians(latitude) AS lat, radians(longitude) AS lon FROM gazetteer
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
nearest AS (
    SELECT DISTINCT ON (a.place_id) a.place_id, b.place_id AS nearest_place_id, b.city AS nearest_city,
           b.population AS nearest_population,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))))::BIGINT
               AS distance_m
    FROM places a, places b WHERE coalesce(a.population, 0) <= 0 AND b.population > 0
    ORDER BY distance_m, b.population DESC, b.place_id)
SELECT place_id, city, country, nearest_place_id, nearest_city, nearest_population, distance_m
FROM gazetteer LEFT JOIN nearest USING (place_id) WHERE coalesce(population, 0) <= 0
"""

METRO_GROUPS = f"""
WITH RECURSIVE parts AS (
    SELECT city, country, {normalize_key_sql("lookup_city")} AS city_key, {normalize_key_sql("lookup_country")} AS country_key, population
    FROM ({CITY_LOOKUP_KEYS}) JOIN ({POPULATION_LOOKUP}) USING (lookup_city, lookup_country) WHERE status = 'OK'),
links AS (
    SELECT DISTINCT a.country_key, a.city_key AS member, b.city_key AS neighbour, b.population
    FROM parts a JOIN parts b USING (city, country)),
reached AS (
    SELECT city_key, country_key, city_key AS member, population FROM parts
    UNION
    SELECT city_key, country_key, neighbour, links.population FROM reached JOIN links USING (country_key, member))
SELECT city_key, country_key, first(member ORDER BY population DESC, member) AS core_city,
       count(*) AS group_size, sum(population)::BIGINT AS group_population
FROM reached GROUP BY ALL
"""

LOOKUP_STATUS = """
SELECT reply_id, city, country,
       CASE WHEN ok AND population > 0 THEN 'OK' WHEN ok THEN 'NO_DATA_FOR_CITY' ELSE 'FETCH_ERROR' END AS status
FROM geocoder_replies
"""

FAILURES_TO_NULL = """
SELECT reply_id, city, country, if(ok AND population > 0, population, NULL) AS population FROM geocoder_replies
"""

LOOKUP_WITH_RETRY = """
WITH calls AS (
    SELECT *, dense_rank() OVER (PARTITION BY city, country ORDER BY replied_at, reply_id) AS attempt
    FROM geocoder_replies),
endings AS (
    SELECT DISTINCT ON (city, country) * FROM calls WHERE ok AND attempt <= 3 ORDER BY attempt)
SELECT city, country, coalesce(attempt, 3)::INTEGER AS attempts,
       CASE WHEN population > 0 THEN 'OK' WHEN ok THEN 'NO_DATA_FOR_CITY' ELSE 'FETCH_ERROR' END AS status,
       if(population > 0, population, NULL) AS population
FROM (SELECT DISTINCT city, country FROM geocoder_replies) LEFT JOIN endings USING (city, country)
"""

_SEARCHED_CITIES = f"""
{DISTINCT_CITY_KEYS} UNION SELECT city, country FROM city_requests WHERE city IS NOT NULL AND country IS NOT NULL
"""

LIVE_POPULATION_SEARCH = f"""
WITH keys AS (
    SELECT *, lower({trim_sql("lookup_city")} || ', ' || {trim_sql("lookup_country")}) AS query
    FROM ({lookup_keys_sql(_SEARCHED_CITIES)})),
calls AS (
    SELECT *, row_number() OVER in_turn AS call_no,
           count(*) FILTER (ok IS NULL OR NOT ok AND reply_text IS DISTINCT FROM 'quota used up')
               OVER in_turn AS failures
    FROM (SELECT DISTINCT * REPLACE (lower(query) AS query) FROM search_replies)
    WINDOW in_turn AS (PARTITION BY query ORDER BY replied_at, reply_id)),
endings AS (SELECT DISTINCT ON (query) * FROM calls WHERE ok OR failures = 3 ORDER BY call_no),
unended AS (SELECT query, max(call_no) + 3 - max(failures) AS n_calls FROM calls GROUP BY query),
results AS (
    SELECT DISTINCT lookup_city, lookup_country, query, coalesce(call_no, n_calls, 3) AS n_calls,
           CASE WHEN ok AND population > 0 THEN 'OK' WHEN ok THEN 'NO_DATA_FOR_CITY' ELSE 'FETCH_ERROR' END AS status,
           if(ok AND population > 0, population, NULL) AS population
    FROM keys LEFT JOIN endings USING (query) LEFT JOIN unended USING (query) WHERE query IS NOT NULL),
spent AS (
    SELECT city, country, coalesce(sum(n_calls), 0)::BIGINT AS n_calls
    FROM (SELECT DISTINCT city, country, query, n_calls FROM keys LEFT JOIN results USING (query)) GROUP BY ALL)
SELECT * FROM ({_most_populous_part_sql("FROM keys", "FROM results")}) JOIN spent USING (city, country)
"""

LOOKUP_CACHE_REFRESH = f"""
WITH needed AS (
    SELECT DISTINCT {normalize_key_sql("lookup_city")} AS city_key, {normalize_key_sql("lookup_country")} AS country_key
    FROM ({CITY_LOOKUP_KEYS}) WHERE lookup_city IS NOT NULL),
entries AS (
    SELECT {normalize_key_sql("city")} AS city_key, {normalize_key_sql("country")} AS country_key, replied_at, population
    FROM geocoder_replies WHERE ok
    QUALIFY row_number() OVER (PARTITION BY city_key, country_key ORDER BY replied_at DESC, reply_id DESC) = 1)
SELECT city_key, country_key,
       CASE WHEN replied_at IS NULL THEN 'MISS'
            WHEN (SELECT epoch_us(max(replied_at)) FROM geocoder_replies) - epoch_us(replied_at) > 720 * 3600000000
            THEN 'STALE' ELSE 'HIT' END AS cache_state,
       replied_at AS cached_at, if(population > 0, population, NULL) AS population
FROM needed LEFT JOIN entries USING (city_key, country_key)
"""
