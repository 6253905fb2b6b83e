-- uses: current_decisions, screen_frozen
WITH applied AS (
    SELECT
        txn_id,
        CASE WHEN c.result_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action,
        s.* EXCLUDE (txn_id, batch_number)
    FROM screen_frozen AS s
    LEFT JOIN current_decisions AS c USING (txn_id)
    WHERE c.detection_status IS NULL OR upper(c.detection_status) IN ('LLM_ESCALATION', 'LLM_ERROR')
)
SELECT * FROM applied
UNION ALL
SELECT
    txn_id, 'kept', detection_status, typology, risk_level, similarity, rule_triggered, escalated_to_llm,
    llm_reasoning
FROM current_decisions
ANTI JOIN applied USING (txn_id)
