SELECT
    filter_id,
    result_id,
    txn_id,
    detection_status,
    coalesce(nullif(llm_reasoning, ''), 'No reasoning recorded.') AS reasoning
FROM explorer_filters
JOIN transaction_results
    ON (coalesce(len(risk_levels), 0) = 0 OR list_contains(risk_levels, risk_level))
    AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, detection_status))
    AND (coalesce(len(typology_names), 0) = 0 OR list_contains(typology_names, typology))
WHERE escalated_to_llm = 1
