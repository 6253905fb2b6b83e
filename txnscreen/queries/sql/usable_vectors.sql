SELECT DISTINCT ON (txn_id) txn_id, encoded_at, embedding::DOUBLE[] AS embedding
FROM transfer_vectors
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
