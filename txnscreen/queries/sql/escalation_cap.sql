-- uses: match_typologies, assign_batches
SELECT
    txn_id,
    batch_number,
    (row_number() OVER in_batch)::INTEGER AS escalation_no,
    row_number() OVER in_batch <= 29 AS llm_called
FROM match_typologies
JOIN assign_batches USING (txn_id)
WHERE escalated_to_llm = 1
WINDOW in_batch AS (PARTITION BY batch_number ORDER BY txn_id)
