"""What three of the corpus jobs return, stated in plain DuckDB SQL with no regard for scale.

The statements take ids to be unique, and the tests compare them with the jobs.
"""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, ifnull(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(ifnull(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), passages AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS passage
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM passages) ON size <= len(words) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT *, unnest(range(start, start + size)) AS word FROM stretches JOIN passages USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(n_hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
       sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[n + 1 : n + 4], ' ') FOR n IN range(greatest(len(words) - 3, 1))]) AS s
    FROM texts WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, ifnull(max(len(s)), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sets USING (doc_id) GROUP BY doc_id
"""
