"""Brute-force (all-pairs) DuckDB equivalents of the two near-duplicate queries."""

_REACHABILITY_CTE = """
reached(id, other) AS (
    SELECT id, other FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
), classes AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

DOCUMENT_CLASSES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT id, other FROM common JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
), {_REACHABILITY_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(component_id, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN classes ON id = doc_id
"""

EMBEDDING_CLASSES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_REACHABILITY_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id AND other <> vec_id) AS n_links,
       coalesce(component_id, vec_id) AS component_id, coalesce(component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN classes ON id = vec_id
"""
