SELECT
    run_id,
    CASE
        WHEN rule_triggered IS NOT NULL THEN 'rule'
        WHEN upper(detection_status) = 'RAG_MATCH' THEN 'vector'
        WHEN upper(detection_status) = 'LLM_ANALYZED' THEN 'model'
        WHEN upper(detection_status) = 'LLM_ERROR' THEN 'model_failed'
        WHEN upper(detection_status) = 'LLM_ESCALATION' THEN 'over_cap'
        ELSE 'other'
    END AS route,
    count(*) AS result_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS pct
FROM transaction_results
GROUP BY run_id, route
