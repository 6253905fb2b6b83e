-- uses: current_decisions
SELECT
    txn_id,
    times_stored,
    upper(f.detection_status) AS first_status,
    f.typology AS first_typology,
    f.risk_level AS first_risk_level,
    upper(l.detection_status) AS latest_status,
    l.typology AS latest_typology,
    l.risk_level AS latest_risk_level,
    first_status IS DISTINCT FROM 'CLEAN' AND latest_status IS NOT DISTINCT FROM 'CLEAN' AS cleared
FROM (
    SELECT DISTINCT ON (txn_id) *, count(*) OVER (PARTITION BY txn_id) AS times_stored
    FROM transaction_results
    ORDER BY txn_id, result_id
) AS f
JOIN current_decisions AS l USING (txn_id)
WHERE first_status IS DISTINCT FROM latest_status
    OR first_typology IS DISTINCT FROM latest_typology
    OR first_risk_level IS DISTINCT FROM latest_risk_level
