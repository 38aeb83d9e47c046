"""Brute-force DuckDB reference implementations of the functions in `queries` that can be expressed in SQL."""

_FOLDED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
),
places AS (
    SELECT doc_id, start, array_to_string(ahead[1:n], ' ') AS phrase
    FROM (
        SELECT doc_id, start,
            list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    ), (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM places JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EXACT_COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_COPY_COMPONENTS = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    QUALIFY start <= greatest(n - 4, 1)
),
sets AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (SELECT * FROM sets JOIN shingles USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, any_value(size) AS n_shingles, min(other_id) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""
