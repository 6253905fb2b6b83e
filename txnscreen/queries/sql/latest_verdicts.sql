-- uses: parse_replies
SELECT DISTINCT ON (txn_id)
    txn_id, from_bank, from_account, ts,
    count(*) OVER (PARTITION BY txn_id) AS call_count,
    call_id, detection_status, typology, risk_level
FROM distinct_calls
JOIN parse_replies USING (call_id, txn_id)
JOIN transfers USING (txn_id)
ORDER BY txn_id, reply IS NULL, called_at DESC, call_id DESC
