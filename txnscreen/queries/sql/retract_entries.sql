-- uses: nearest_entry
WITH withdrawn AS (
    SELECT
        entry_id AS withdrawn_entry_id,
        CASE
            WHEN typology NOT IN (SELECT typology FROM typologies) THEN 'off_menu'
            WHEN risk_level NOT IN ('Low', 'Medium', 'High', 'Critical') THEN 'bad_risk'
        END AS reason
    FROM kb_entries
    WHERE entry_source = 'llm_discovered' AND reason IS NOT NULL
),
affected AS (
    SELECT txn_id, withdrawn.*
    FROM nearest_entry
    JOIN withdrawn ON entry_id = withdrawn_entry_id
    WHERE detection_status = 'RAG_MATCH'
),
nearest_remaining AS (
    SELECT DISTINCT ON (txn_id) txn_id, entry_id, score
    FROM entry_scores
    WHERE entry_id NOT IN (SELECT withdrawn_entry_id FROM withdrawn)
    ORDER BY txn_id, score DESC, entry_id
)
SELECT
    affected.*,
    entry_id,
    score AS similarity,
    CASE WHEN score >= 0.45 THEN 'RAG_MATCH' ELSE 'LLM_ESCALATION' END AS detection_status,
    CASE WHEN score >= 0.45 THEN typology END AS typology,
    CASE WHEN score >= 0.45 THEN risk_level END AS risk_level
FROM affected
LEFT JOIN nearest_remaining USING (txn_id)
LEFT JOIN kb_entries USING (entry_id)
