-- uses: transfer_words
SELECT
    txn_id,
    list(word ORDER BY word) AS words,
    list(n::INTEGER ORDER BY word) AS word_counts,
    sqrt(sum(n * n)) AS vector_norm
FROM transfer_words
GROUP BY txn_id
