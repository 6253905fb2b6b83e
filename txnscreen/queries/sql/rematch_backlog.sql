-- uses: nearest_entry
SELECT
    result_id,
    txn_id,
    CASE n.detection_status
        WHEN 'RAG_MATCH' THEN 'matched'
        WHEN 'LLM_ESCALATION' THEN 'still_waiting'
        ELSE 'no_vector'
    END AS outcome,
    entry_id,
    n.similarity,
    n.typology,
    n.risk_level
FROM transaction_results AS s
LEFT JOIN nearest_entry AS n USING (txn_id)
WHERE upper(s.detection_status) = 'LLM_ESCALATION'
