SELECT
    CASE lower(risk_level) WHEN 'critical' THEN 'CRITICAL' WHEN 'high' THEN 'HIGH' ELSE 'LOW' END AS badge,
    (row_number() OVER (PARTITION BY badge ORDER BY ts DESC NULLS LAST, result_id DESC))::INTEGER
        AS recency_rank,
    result_id, txn_id, ts, typology, risk_level
FROM transaction_results
WHERE lower(detection_status) IS DISTINCT FROM 'clean'
QUALIFY recency_rank <= 20
