-- uses: usable_vectors
SELECT
    txn_id,
    entry_id,
    learned_at IS NULL OR learned_at < encoded_at AS visible,
    1 + list_dot_product(v.embedding, e.vector)
        - (list_dot_product(v.embedding, v.embedding) + list_dot_product(e.vector, e.vector)) / 2 AS score
FROM usable_vectors AS v
JOIN (SELECT *, embedding::DOUBLE[] AS vector FROM kb_entries) AS e ON len(e.vector) = len(v.embedding)
WHERE len([x FOR x IN e.vector IF isfinite(x)]) = 64
