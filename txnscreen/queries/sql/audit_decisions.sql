SELECT result_id, txn_id, CASE
    WHEN NOT coalesce(settled OR escalated, false) THEN 'bad_status'
    WHEN CASE
        WHEN self_transfer THEN verdict IS DISTINCT FROM ['CLEAN', 'Self-Transfer', 'Low']
        WHEN structuring THEN verdict IS DISTINCT FROM ['RAG_MATCH', 'Fan-Out Micro', 'High']
        ELSE status = 'CLEAN'
    END THEN 'bad_rule'
    WHEN similarity IS NULL OR NOT isfinite(similarity)
        OR (settled AND similarity < 0.45) OR (escalated AND similarity > 0.45) THEN 'bad_score'
    WHEN escalated_to_llm IS DISTINCT FROM escalated::INT THEN 'bad_flag'
END AS reason
FROM (
    SELECT
        *,
        upper(detection_status) AS status,
        [status, typology, risk_level] AS verdict,
        status IN ('CLEAN', 'RAG_MATCH') AS settled,
        status IN ('LLM_ESCALATION', 'LLM_ANALYZED', 'LLM_ERROR') AS escalated,
        from_bank IS NOT DISTINCT FROM to_bank AND from_account IS NOT DISTINCT FROM to_account
            AS self_transfer,
        from_bank IS DISTINCT FROM to_bank AND amount_paid BETWEEN 9000 AND 9999 AS structuring
    FROM transaction_results
)
WHERE reason IS NOT NULL
