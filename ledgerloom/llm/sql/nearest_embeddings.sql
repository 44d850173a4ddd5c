WITH codes AS (
    SELECT vec_id, [bit FOR bit IN range(len(embedding)) IF embedding[bit + 1] > 0] AS set_bits
    FROM embeddings WHERE embedding IS NOT NULL),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           len(q.set_bits) + len(c.set_bits) - 2 * len(list_intersect(q.set_bits, c.set_bits)) AS apart
    FROM codes q, codes c WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY apart, vec_id))::INT AS rank,
       vec_id, apart::INT AS distance
FROM pairs QUALIFY rank <= 10
