-- uses: entry_scores
SELECT
    txn_id,
    (row_number() OVER (PARTITION BY txn_id ORDER BY score DESC, entry_id))::INTEGER AS match_rank,
    entry_id,
    typology,
    score AS similarity
FROM entry_scores
JOIN kb_entries USING (entry_id)
QUALIFY match_rank <= 5
