-- uses: rule_cascade
SELECT date_trunc('hour', ts) AS hour_start, typology, count(*) AS alert_count, min(txn_id) AS first_txn_id
FROM transfers
JOIN rule_cascade USING (txn_id)
WHERE rule_no > 1 AND ts IS NOT NULL
GROUP BY ALL
