-- uses: parse_replies
WITH retries AS (
    SELECT DISTINCT ON (txn_id) *
    FROM parse_replies
    JOIN distinct_calls USING (call_id, txn_id)
    WHERE reply IS NOT NULL
    ORDER BY txn_id, called_at DESC, call_id DESC
)
SELECT
    result_id,
    txn_id,
    call_id IS NOT NULL AS repaired,
    call_id,
    coalesce(r.detection_status, s.detection_status) AS detection_status,
    coalesce(r.typology, s.typology) AS typology,
    coalesce(r.risk_level, s.risk_level) AS risk_level,
    coalesce(r.llm_reasoning, s.llm_reasoning) AS llm_reasoning
FROM transaction_results AS s
LEFT JOIN retries AS r USING (txn_id)
WHERE upper(s.detection_status) = 'LLM_ERROR'
