"""DuckDB SQL reference queries that reproduce the results of two jobs from their input tables."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([words[start:start + 9] FOR start IN range(1, len(words) - width + 2)]) AS passage
    FROM worded WHERE kind = 'item' AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word_no
        FROM stretches JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = id
WHERE kind = 'document'
"""

SIMILARITY_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id,
            unnest([words[n:n + 2] FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM worded WHERE len(words) > 0)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS linked
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, linked FROM reached JOIN links ON links.doc_id = other_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""
