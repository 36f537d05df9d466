"""Simple DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id, translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_LOWER}) AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT DISTINCT ON (page_id) u.*, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
ORDER BY length(r.host || r.path) DESC
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [bare, lead(bare) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM lines) WHERE bare <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS is_removed
    FROM (FROM windows WHERE last_line IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1))
SELECT doc_id,
       if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), ''))
           AS text,
       count(is_removed) AS n_lines_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(translate(text, {_LOWER}), '[^ \t-\r]+') AS words FROM documents)
    WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)),
reach(doc_id, reached) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(translate(text, {_LOWER}), '[.,;:!?\n-\r]')) AS piece FROM documents)),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30),
nested AS (
    SELECT lang, words[i:j] AS words, a AS longer FROM candidates, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)),
scored AS (
    SELECT DISTINCT ON (c.lang, c.words) c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
           (2000000 * a::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    ANTI JOIN nested ON nested.lang = c.lang AND nested.words = c.words AND 100 * longer >= 80 * a
    ORDER BY score, k)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""

# Collects each conversation's turns into a list. Used as a CTE ahead of TRIE_OF_TURN_LISTS.
TURN_LISTS = """
SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
FROM (SELECT conv_id, turn, {'role': coalesce(role, ''), 'text': coalesce(text, '')} AS said FROM conversations)
WHERE conv_id IS NOT NULL GROUP BY conv_id
"""

TRIE_OF_TURN_LISTS = """
WITH members AS (SELECT conv_id, turns, unnest([turns[:d] FOR d IN range(len(turns) + 1)]) AS prefix FROM turn_lists),
nodes AS (
    SELECT prefix, len(prefix) AS depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (turns = prefix), '') AS ends
    FROM members GROUP BY prefix),
children AS (SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY ALL),
subtrees AS (
    SELECT top AS prefix, count_if(n_children IS NULL)::BIGINT AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT unnest([prefix[:d] FOR d IN range(depth + 1)]) AS top, n_children,
                 (n_convs - 1) * coalesce(strlen(prefix[-1].text), 0) AS saved
          FROM nodes LEFT JOIN children USING (prefix))
    GROUP BY top)
SELECT n.conv_id, n.depth, p.conv_id AS parent_conv_id, n.n_convs, coalesce(n_children, 0) AS n_children, n_leaves,
       saved_tokens, sha256(n.ends) AS ends_sha256
FROM nodes n JOIN subtrees USING (prefix) LEFT JOIN children USING (prefix)
LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.prefix = n.prefix[:n.depth - 1]
"""

TRIE_REPORT = f"WITH turn_lists AS ({TURN_LISTS}) FROM ({TRIE_OF_TURN_LISTS})"

AUDITED_CONVERSATIONS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), escaped AS (
    SELECT *, list_sum([
        length(regexp_replace(
            replace(said, '\', '\\'), '<(turn>|says>|/turn>|(/?(t|tu|tur|turn)?|s|sa|say|says)$)', '\\u{3c}\1', 'g'
        )) FOR said IN [role, text]]) + length('<turn><says></turn>') + 1 AS n_chars
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
    sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
    sum(n_chars)::BIGINT AS formatted_chars
FROM escaped GROUP BY conv_id
"""
