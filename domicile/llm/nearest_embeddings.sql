WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), queries AS (
    SELECT DISTINCT vec_id AS query_id, vector AS wanted FROM vectors WHERE vec_id % 50 = 0
), scored AS (
    SELECT query_id, wanted, vec_id, list_inner_product(wanted, vector)::BIGINT AS score
    FROM queries JOIN vectors ON vec_id <> query_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id, wanted ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
