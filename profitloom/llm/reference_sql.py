"""Plain DuckDB statements of what some corpus queries return. The tests compare the two."""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), weights AS (
    SELECT
        vec_id,
        generate_subscripts(embedding, 1) AS term,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM usable
), scores AS (
    SELECT
        asking.vec_id AS query_id,
        other.vec_id,
        sum(asking.weight * other.weight)::BIGINT AS score
    FROM weights AS asking JOIN weights AS other USING (term)
    WHERE asking.vec_id % 100 = 0 AND other.vec_id <> asking.vec_id
    GROUP BY ALL
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 10
"""

EXACT_COPIES_SQL = """
WITH normalized AS (
    SELECT
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS content
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY content)
"""
