SELECT
    result_id,
    txn_id,
    detection_status,
    coalesce(nullif(llm_reasoning, ''), 'No reasoning recorded.') AS reasoning
FROM transaction_results
WHERE escalated_to_llm = 1
