"""DuckDB reference implementations of the corpus queries that can be expressed in SQL over the input tables."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[i + 1:i + size], ' ') for i in range(len(words) - size + 1)])
           AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0)
),
passages AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ') for i in range(len(words) - size + 1)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1:i + 5], ' ') for i in range(greatest(len(words) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
