"""DuckDB SQL reference implementations of the exact text queries, used to compute expected results in tests."""

DEDUPLICATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
               AS passage
    FROM positions
    QUALIFY place + 19 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM positions ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 2, sign(len(words))) + 1)]
    ) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = other
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id
FROM sets
"""
