SELECT
    result_id, ts, from_bank, from_account, to_bank, to_account, amount_paid, payment_currency,
    payment_format, detection_status, risk_level, typology, similarity, rule_triggered, escalated_to_llm
FROM transaction_results
WHERE risk_level IN ('High', 'Critical') AND detection_status IN ('RAG_MATCH', 'LLM_ANALYZED')
