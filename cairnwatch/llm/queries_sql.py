"""Brute-force DuckDB implementations of the corpus queries that can be expressed in plain SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n + 1:n + 4], ' ') FOR n IN range(greatest(len(words) - 3, 1))]
    ) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id,
        list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""
