-- uses: rule_cascade, match_typologies, escalation_cap, parse_replies
WITH answers AS (
    SELECT
        txn_id,
        coalesce(detection_status, 'LLM_ERROR') AS detection_status,
        coalesce(typology, 'UNKNOWN') AS typology,
        coalesce(risk_level, 'Medium') AS risk_level,
        coalesce(llm_reasoning, 'LLM call failed: ') AS llm_reasoning
    FROM escalation_cap
    LEFT JOIN (SELECT DISTINCT ON (txn_id) * FROM parse_replies ORDER BY txn_id, call_id) USING (txn_id)
    WHERE llm_called
)
SELECT
    txn_id,
    batch_number,
    coalesce(a.detection_status, m.detection_status, r.detection_status) AS detection_status,
    coalesce(a.typology, m.typology, r.typology) AS typology,
    coalesce(a.risk_level, m.risk_level, r.risk_level) AS risk_level,
    CASE WHEN rule_no IS NULL THEN similarity ELSE 1.0 END AS similarity,
    rule_triggered,
    coalesce(escalated_to_llm, 0) AS escalated_to_llm,
    llm_reasoning
FROM assign_batches
JOIN rule_cascade AS r USING (txn_id)
LEFT JOIN match_typologies AS m USING (txn_id)
LEFT JOIN answers AS a USING (txn_id)
