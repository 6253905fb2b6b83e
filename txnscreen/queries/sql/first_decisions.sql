-- uses: rule_cascade, match_typologies
SELECT txn_id, detection_status, typology, risk_level, 1e0 AS similarity, rule_triggered, 0 AS escalated_to_llm
FROM rule_cascade
WHERE rule_no IS NOT NULL
UNION ALL
SELECT txn_id, detection_status, typology, risk_level, similarity, NULL, escalated_to_llm
FROM match_typologies
