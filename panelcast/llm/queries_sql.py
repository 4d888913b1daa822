"""Brute-force DuckDB SQL reference implementations of the two deduplication queries."""

_COMPONENTS_SQL = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
classes AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, 1))])
        AS shingle
    FROM words WHERE len(w) > 0
),
items AS (SELECT id, count(shingle) AS n FROM words LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.id, other FROM shared JOIN items a ON a.id = shared.id JOIN items b ON b.id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),{_COMPONENTS_SQL}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM items JOIN classes USING (id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
),{_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = classes.id) AS n_links, component_id,
    id = component_id AS kept
FROM classes
"""
