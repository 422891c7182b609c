"""DuckDB reference queries that define the expected results for tests."""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), distances AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_distance(query.vector, other.vector) AS score
    FROM usable query JOIN usable other
      ON query.vec_id <> other.vec_id AND len(query.vector) = len(other.vector)
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
       vec_id, score
FROM distances
QUALIFY rank <= 10
"""
