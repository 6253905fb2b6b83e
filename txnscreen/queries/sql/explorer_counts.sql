SELECT
    filter_id,
    count(result_id) AS shown,
    count(*) FILTER (escalated_to_llm = 1) AS shown_escalated,
    (SELECT count(*) FROM transaction_results) AS total
FROM explorer_filters
LEFT JOIN transaction_results
    ON (coalesce(len(risk_levels), 0) = 0 OR list_contains(risk_levels, risk_level))
    AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, detection_status))
    AND (coalesce(len(typology_names), 0) = 0 OR list_contains(typology_names, typology))
    AND (llm_only IS NOT TRUE OR escalated_to_llm = 1)
GROUP BY filter_id
