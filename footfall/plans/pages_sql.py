"""SQL equivalents of the queries on stored page responses, where expressible in SQL."""

RESOLVE_PAGE_REDIRECTS = """
WITH RECURSIVE redirects AS (
    FROM (SELECT DISTINCT ON (page_title) page_title AS title, target_title FROM page_redirects
          ORDER BY changed_at DESC, redirect_id DESC)
    WHERE target_title IS NOT NULL),
titles AS (SELECT page_title FROM page_redirects UNION SELECT page_title FROM api_responses),
walks AS (
    SELECT page_title, [page_title] AS seen FROM titles
    UNION ALL
    SELECT page_title, list_append(seen, target_title) FROM walks JOIN redirects ON title = seen[-1]
    WHERE NOT list_contains(seen, target_title)),
ends AS (
    SELECT page_title, seen[-1] AS final_title, len(seen) - 1 AS hops
    FROM walks ANTI JOIN redirects ON title = seen[-1]),
pages AS (
    SELECT DISTINCT ON (page_title) page_title AS final_title, response_id
    FROM (SELECT *, json_extract(try_cast(payload AS JSON), '/parse/text/*') AS page FROM api_responses)
    WHERE http_status NOT BETWEEN 400 AND 599 AND json_type(page) = 'VARCHAR' AND (page ->> '$') <> ''
    ORDER BY fetched_at DESC, response_id DESC)
SELECT page_title, final_title, hops,
       CASE WHEN final_title IS NULL THEN 'LOOP' WHEN response_id IS NULL THEN 'NO_PAGE' ELSE 'OK' END AS status,
       response_id
FROM titles LEFT JOIN ends USING (page_title) LEFT JOIN pages USING (final_title)
"""
