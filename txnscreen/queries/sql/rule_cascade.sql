-- uses: rule_conditions
SELECT txn_id, same_account, same_bank, cross_currency, rules.*
FROM rule_conditions
LEFT JOIN (
    VALUES
        (1, 'CLEAN', 'Self-Transfer', 'Low', 'Self-transfer: same account and bank'),
        (2, 'RAG_MATCH', 'Fan-Out Micro', 'High', 'Structuring: amount between 9000-9999 cross-bank'),
        (3, 'RAG_MATCH', 'Stack', 'High', 'Cross-currency large transfer above 10000'),
        (4, 'RAG_MATCH', 'Cycle', 'Medium', 'Cross-currency transaction')
) AS rules (rule_no, detection_status, typology, risk_level, rule_triggered)
    ON rule_no = list_position(holds, true)
