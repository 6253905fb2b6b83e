-- uses: screen_frozen
SELECT
    CASE
        WHEN rule_no IS NOT NULL THEN 'rule_' || rule_no
        WHEN s.detection_status = 'RAG_MATCH' THEN 'vector'
        WHEN s.detection_status = 'LLM_ANALYZED' THEN 'model'
        WHEN s.detection_status = 'LLM_ERROR' THEN 'model_failed'
        ELSE 'over_cap'
    END AS route,
    count(*) AS transfer_count,
    count(*) FILTER (is_laundering IN (0, 1)) AS labelled,
    count(*) FILTER (is_laundering = 1) AS laundering,
    laundering / nullif(labelled, 0) AS hit_rate,
    laundering / (SELECT nullif(count(*), 0) FROM transfers WHERE is_laundering = 1) AS recall_share
FROM screen_frozen AS s
JOIN rule_cascade USING (txn_id)
JOIN transfers USING (txn_id)
GROUP BY route
