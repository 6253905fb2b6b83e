-- uses: nearest_typology
SELECT
    txn_id,
    entry_id,
    round(score, 4) AS similarity,
    CASE WHEN accepted THEN 'RAG_MATCH' ELSE 'LLM_ESCALATION' END AS detection_status,
    CASE WHEN accepted THEN typology END AS typology,
    CASE WHEN accepted THEN risk_level END AS risk_level,
    CASE WHEN accepted THEN 0 ELSE 1 END AS escalated_to_llm
FROM (SELECT *, score >= 0.45 - 1e-12 AS accepted FROM nearest_typology)
LEFT JOIN typologies USING (entry_id)
